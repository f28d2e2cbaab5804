"""Models trained on event data: predictions, segments, embeddings and forecasts."""
