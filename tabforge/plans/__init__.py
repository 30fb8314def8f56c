"""Model training and the end-to-end jobs of each prediction task."""
