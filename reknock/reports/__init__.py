"""Read-only reports on the backlog and retry effectiveness."""
