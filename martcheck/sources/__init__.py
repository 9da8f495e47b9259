"""Readers and writers: delimited text, check-suite files and the session catalog."""
