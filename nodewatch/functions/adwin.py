"""ADWIN change detector (Bifet and Gavaldà, 2007) for one numeric series.

The window is kept as an exponential histogram of buckets (count, sum and
variance per bucket, at most ``max_buckets`` per size), so state grows only
logarithmically with the window.  Every ``clock`` insertions the detector
compares every split of the window into an older and a newer part and drops
the older part while their means differ by more than the variance-based cut
of the test with confidence ``delta``.  The test is stated for values from 0 to
1; for other series, the cut is scaled by the range of the values seen so far.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field


@dataclass
class Adwin:
    delta: float = 0.002
    clock: int = 32
    max_buckets: int = 5
    min_window: int = 5
    rows: list = field(default_factory=list)  # per level: list of [count, total, variance], oldest first
    width: int = 0
    total: float = 0.0
    variance: float = 0.0
    ticks: int = 0
    low: float = math.inf
    high: float = -math.inf

    def update(self, x: float) -> bool:
        """Add a value; True when a change was detected (the window shrank)."""
        self._insert(x)
        self.low, self.high = min(self.low, x), max(self.high, x)
        self.ticks += 1
        if self.ticks % self.clock == 0 and self.width > self.min_window:
            return self._detect()
        return False

    def _insert(self, x: float) -> None:
        if not self.rows:
            self.rows.append([])
        self.rows[0].append([1, x, 0.0])
        if self.width > 0:
            mean = self.total / self.width
            self.variance += self.width * (x - mean) ** 2 / (self.width + 1)
        self.width += 1
        self.total += x
        self._compress()

    def _compress(self) -> None:
        level = 0
        while level < len(self.rows):
            row = self.rows[level]
            if len(row) <= self.max_buckets:
                break
            a, b = row.pop(0), row.pop(0)
            n = a[0] + b[0]
            ma, mb = a[1] / a[0], b[1] / b[0]
            var = a[2] + b[2] + a[0] * b[0] * (ma - mb) ** 2 / n
            if level + 1 == len(self.rows):
                self.rows.append([])
            self.rows[level + 1].append([n, a[1] + b[1], var])
            level += 1

    def _buckets_oldest_first(self):
        for level in range(len(self.rows) - 1, -1, -1):
            for b in self.rows[level]:
                yield level, b

    def _detect(self) -> bool:
        changed = False
        while True:
            cut = False
            n0, s0 = 0, 0.0
            v = self.variance / self.width if self.width else 0.0
            for _, b in self._buckets_oldest_first():
                n0 += b[0]
                s0 += b[1]
                n1 = self.width - n0
                if n1 < self.min_window or n0 < self.min_window:
                    continue
                m0, m1 = s0 / n0, (self.total - s0) / n1
                m = 1.0 / (1.0 / n0 + 1.0 / n1)
                dd = math.log(2 * math.log(self.width) / self.delta)
                eps = math.sqrt(2 * v * dd / m) + 2.0 / (3 * m) * dd * (self.high - self.low)
                if abs(m0 - m1) > eps:
                    cut = True
                    break
            if not cut:
                return changed
            changed = True
            self._drop_oldest()
            if self.width <= self.min_window:
                return changed

    def _drop_oldest(self) -> None:
        level = len(self.rows) - 1
        while level >= 0 and not self.rows[level]:
            level -= 1
        b = self.rows[level].pop(0)
        n = b[0]
        if self.width - n > 0:
            mean_b = b[1] / n
            mean_rest = (self.total - b[1]) / (self.width - n)
            self.variance -= b[2] + n * (self.width - n) * (mean_b - mean_rest) ** 2 / self.width
            self.variance = max(self.variance, 0.0)
        else:
            self.variance = 0.0
        self.width -= n
        self.total -= b[1]
        while self.rows and not self.rows[-1]:
            self.rows.pop()
