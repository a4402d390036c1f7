"""Readers for stored tables, ``::``-delimited text files, zip archives and the streaming feed."""
