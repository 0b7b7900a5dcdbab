"""Data sources and sinks: topics, Parquet tables, the warehouse and scratch space."""
