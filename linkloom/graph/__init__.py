"""Search algorithms and metrics for the article graph."""
