"""Sketch-based approximations for queries whose exact answer would shuffle a whole table."""
