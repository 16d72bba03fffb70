"""Readers and writers: input tables, Parquet outputs, JSON documents, CSV, the site and databases."""
