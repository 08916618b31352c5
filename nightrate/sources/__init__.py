"""Readers and writers: typed tables, published versions, result files and documents."""
