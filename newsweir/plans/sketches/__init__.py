"""Approximate aggregations using fixed-size, mergeable sketches, where exact results would require a full shuffle."""
