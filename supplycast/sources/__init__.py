"""Readers for source exports and writers for tables, forecast files and reports."""
