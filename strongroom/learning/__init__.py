"""Machine learning models for payment data, trained and applied on Spark."""
