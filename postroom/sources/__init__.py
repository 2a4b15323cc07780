"""Readers and writers for landed responses, stored tables and CSV files."""
