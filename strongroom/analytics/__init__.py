"""Payment reports. A payment is the latest state of a transaction."""
