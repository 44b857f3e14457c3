"""Readers and writers: table schemas, the JSON feed, CSV, model persistence."""
