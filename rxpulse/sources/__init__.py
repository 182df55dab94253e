"""Readers and writers: raw tables, CSV and JSON files, drug label pages,
wide sales, external feeds and warehouse tables."""
