"""Structured Streaming jobs. Each maintains tables in a store and can be stopped safely at any time."""
