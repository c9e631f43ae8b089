"""Readers of source tables, lake tables with keyed upserts, and the topic sink."""
