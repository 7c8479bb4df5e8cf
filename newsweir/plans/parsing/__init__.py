"""Conversions between raw feed text, the store's data types and JSON."""
