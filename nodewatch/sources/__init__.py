"""Table and topic sources."""
