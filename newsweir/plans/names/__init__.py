"""Entity resolution jobs that match spelling variants of free-text names."""
