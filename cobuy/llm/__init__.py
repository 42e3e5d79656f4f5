"""Text operations for preparing training data at scale."""
