"""Readers and writers for input tables, run folders, log text, workbooks and stored results."""
