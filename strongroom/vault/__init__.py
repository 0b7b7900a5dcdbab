"""Data Vault hubs, link and satellites, with their load logic and derived tables."""
