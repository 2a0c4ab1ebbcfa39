"""Models trained on the wiki: link prediction, page embeddings, title matching and distance estimation."""
