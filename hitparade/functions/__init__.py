"""Column expressions for times, URLs, statuses and log lines."""
