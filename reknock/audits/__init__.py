"""Read-only audits for problems that runs cause or cannot detect."""
