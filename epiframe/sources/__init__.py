"""Readers and writers: landed tables, CSV text, typed CSV, publication."""
