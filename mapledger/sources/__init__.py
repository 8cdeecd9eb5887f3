"""Readers and writers: extract tables, XML documents and CSV files."""
