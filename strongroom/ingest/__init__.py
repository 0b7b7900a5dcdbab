"""Ingest JSON messages and producer records into the raw table, and republish to the topic."""
