"""Models trained on ratings or viewing history."""
