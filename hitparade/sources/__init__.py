"""Data sources and sinks: tables, text files, topics and search indexes."""
