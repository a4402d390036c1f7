"""Reusable DataFrame transformations: joins, splits, summaries, trends and graphs."""
