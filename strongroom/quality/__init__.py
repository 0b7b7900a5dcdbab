"""Data tests, audits and profiles of the topic, the raw table and the vault."""
