"""Models trained on sensor readings and food data."""
