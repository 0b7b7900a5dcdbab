"""Approximate queries using sketches that stay compact as the data grows."""
