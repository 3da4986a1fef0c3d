"""Readers and writers: raw feeds, landed API pages and published tables."""
