"""Structured Streaming versions of the ingest and count jobs.

Each job reads an append-only stream of deliveries, processes it in
micro-batches and keeps its output and progress under a checkpoint, so a
stopped job resumes where it left off without losing or repeating a
batch."""
