"""Top-k recommendations, movie similarity and ranking metrics."""
