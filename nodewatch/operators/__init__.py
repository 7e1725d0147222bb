"""Relational operators of the detection pipeline, written as DataFrame plans."""
