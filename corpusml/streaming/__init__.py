"""Incremental jobs that keep a table up to date and resume on restart."""
