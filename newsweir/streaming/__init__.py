"""Structured Streaming versions of the load job and selected reports.

Duplicates and late articles can arrive years after publication, so these streams use no watermarks and never drop
late data. Each ``start_`` function takes a streaming DataFrame and a checkpoint directory to resume from.
"""
