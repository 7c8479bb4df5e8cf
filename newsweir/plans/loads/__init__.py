"""Feed ingestion into the store, and load monitoring."""
