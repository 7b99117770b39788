"""Structured Streaming jobs over the purchase feed and score look-ups."""
