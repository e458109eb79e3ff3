"""End-to-end jobs that connect a source, operators and a sink. Paths are passed as arguments."""
