"""Batch jobs that read from and write to paths given by the caller."""
