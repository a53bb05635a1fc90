"""Domain-specific features, labels and models for each record type."""
