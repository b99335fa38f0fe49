"""Readers and writers for tables, files, uploads and the product feed."""
