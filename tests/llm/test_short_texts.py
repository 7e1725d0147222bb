"""Fingerprints of short texts against the exact similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from nodewatch.llm import fingerprints
from tests.llm.test_corpus_operators import prose


def test_likeness_of_short_edited_texts_is_near_the_exact_value():
    texts = [" ".join(prose(i, 25))[:150] for i in range(200)]
    edited = [a[:113] + b[:37] for a, b in zip(texts, texts[1:] + texts[:1])]
    exact = []
    for a, b in zip(texts, edited):
        x, y = ({t[i : i + 24] for i in range(len(t) - 23)} for t in (a, b))
        exact.append(len(x & y) / len(x | y))
    sketches = [fingerprints.sketches(pa.array(t)) for t in (texts, edited)]
    error = np.abs([fingerprints.likeness(a, b) - e for a, b, e in zip(*sketches, exact)])
    assert min(exact) > 0.4 and error.mean() < 0.08 and np.mean(error > 0.2) < 0.05
