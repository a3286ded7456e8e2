"""Readers for landed tables, raw feed lines and search responses."""
