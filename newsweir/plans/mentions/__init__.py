"""Mention-level analyses of locations and amounts."""
