"""Readers and parsers for raw inputs: JSON log lines, song files, event CSV
files, SAS value labels, city CSV text and SAS data files."""
