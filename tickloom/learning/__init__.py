"""Model training, persistence and evaluation on held-out data."""
