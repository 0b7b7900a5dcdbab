"""Gold layer: data marts built from the persisted Data Vault."""
