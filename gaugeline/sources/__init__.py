"""Readers and writers for tables, text files, message topics and databases."""
