"""Batch jobs that read from and write to a data lake."""
