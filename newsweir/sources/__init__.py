"""Schema definitions and the table readers and writers that use them."""
