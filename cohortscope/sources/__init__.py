"""Readers for delimited files and tables, and writers for tables and reports."""
