"""Identifier and profile matching for links that a run's exact-match lookup misses."""
