"""Matching of carrier records to snapshot rows."""
