"""Batch jobs that write data: the monthly run, its standalone steps, and table maintenance."""
