"""Readers and writers for tables, delimited text, image directories and point-set problems."""
