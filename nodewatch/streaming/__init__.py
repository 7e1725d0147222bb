"""Structured Streaming jobs: the batch operators run per micro-batch.

State that must survive restarts (unfinished windows, training buffers,
archive ids) is written per batch id under a state folder, and each batch
reads only the state of earlier batch ids, so a replayed batch after a
failure rewrites the same output instead of double counting.
"""
