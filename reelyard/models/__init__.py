"""Models trained on the stored catalog."""
