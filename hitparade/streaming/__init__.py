"""Stateful Structured Streaming operators, and helpers to start and await streaming queries."""
