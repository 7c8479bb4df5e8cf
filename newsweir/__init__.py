"""Spark library for ingesting a raw news-metadata feed into a clean article store and analyzing it."""
