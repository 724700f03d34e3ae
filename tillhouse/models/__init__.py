"""Models trained on purchase history, and their evaluation metrics."""
