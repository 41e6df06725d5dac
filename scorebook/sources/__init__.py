"""Readers and writers for CSV exports, datasets and stored tables, and the data lake layout."""
