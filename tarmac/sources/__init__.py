"""Readers and writers: delivery files, the airport reference, tables, files, databases."""
