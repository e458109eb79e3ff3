"""Batch operators: DataFrame-to-DataFrame transformations."""
