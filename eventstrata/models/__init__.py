"""Models trained on event history."""
