"""The index of very large shingle sets."""

from __future__ import annotations

import numpy as np

from nodewatch.llm import jaccard
from nodewatch.llm.shingles import HASH_BITS


def test_segments_of_large_sets_rise_and_keep_links():
    draw = np.random.default_rng(5)
    values = np.unique(draw.integers(0, 1 << HASH_BITS, 112_000, np.uint64))
    draw.shuffle(values)
    # Of 111,110 shingles, the sets of 100,000 share 88,890: just over 80 %.
    common, own, other = values[:88_890], values[88_890:100_000], values[100_000:111_110]
    a, b = np.sort(np.concatenate([common, own])), np.sort(np.concatenate([common, other]))
    most, m = jaccard.band_plan(jaccard.band_of(100_000), 80)
    assert m > 4096 and len(own) + len(other) <= most
    entries, rows = jaccard.index_entries(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), 80)
    assert len(np.intersect1d(entries[rows == 0], entries[rows == 1]))
    # Without one shingle, a set differs from itself in one segment: all other entries of subsets stay.
    parts = most // 2 + 1
    whole, less = (jaccard._neighbourhoods(s, most, 3)[:parts] for s in (a, np.delete(a, 50_000)))
    assert (whole != less).sum() == 1 and len(np.unique(whole)) == parts
    counts = np.bincount([int(v) * parts >> HASH_BITS for v in a], minlength=parts)
    changed = np.flatnonzero(whole != less)[0]
    assert counts.sum() == len(a) and changed == int(a[50_000]) * parts >> HASH_BITS
