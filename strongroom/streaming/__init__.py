"""Structured Streaming jobs. Each resumes from its checkpoint and tolerates replayed batches."""
