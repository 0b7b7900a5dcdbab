"""Rule-based fraud and risk signals derived from payments."""
