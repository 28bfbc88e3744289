"""Readers and writers: Parquet tables, header CSV, stored search pages."""
