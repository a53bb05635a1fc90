"""Readers and writers: text and JSON files, Parquet tables, updatable tables and models."""
