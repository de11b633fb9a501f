"""Batch jobs that read and write files: the text pipeline, ingestion, store maintenance and serving."""
