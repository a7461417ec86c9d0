"""Readers and writers for tables, topics, catalogs, text files and the shared workspace."""
