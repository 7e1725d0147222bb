"""Distributed model families, fitting, scoring and persistence."""
