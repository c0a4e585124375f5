"""Models trained on the quote history."""
