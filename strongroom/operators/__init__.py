"""Operators that Spark lacks, and skew-safe versions of those that send a hot key to one task."""
