"""Load card payments from a message topic into a data vault, with marts and analytics on top."""

__version__ = "0.1.0"
