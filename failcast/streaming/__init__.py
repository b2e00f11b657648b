"""Incremental and streaming maintenance of job profiles."""
