"""Content-based article search."""
