"""Readers for external sources: ticker directories, company documents, quotes, mappings and files."""
