"""Readers and writers for tables, CSV files, web pages, the stored catalog and databases."""
