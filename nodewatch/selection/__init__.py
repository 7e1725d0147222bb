"""Feature selectors that need more than one pass of statistics."""
