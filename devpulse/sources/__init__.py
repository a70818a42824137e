"""Readers and writers: raw landing tables, the API response archive, published tables."""
