"""Readers and writers.  Files that do not split (a JSON array, a log file,
an image record) are one task each; scale comes from many files."""
