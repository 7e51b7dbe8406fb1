"""Readers and writers: tables, landing CSV files, the response archive and fetches."""
