"""Readers and writers for files, folders and SQL databases."""
