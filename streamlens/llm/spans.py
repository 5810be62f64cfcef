"""Compare spans of texts by prefix polynomial hashes, and fingerprint whole texts with them.

One array of modular prefix sums per text gives the hash of any of its spans at once.  Equal spans
of two texts are found without looking at the characters again, and the longest common extension of
two places by binary search.
"""

from __future__ import annotations

import numpy as np

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 69_621_907)  # of the main hash and of the second one, for whole texts
SPAN = 16  # characters of the spans that a fingerprint samples
SHORTER = (1, 2, 4, 8)  # also sampled in texts of fewer than 2 * SPAN characters, half of which may hold no span
SAMPLES = 64
_powers = [np.ones(1, dtype=np.uint64) for _ in BASES]


def powers(n: int, base: int) -> np.ndarray:
    """The first n powers of a base, kept and doubled as longer texts come."""
    known = _powers[base]
    while len(known) < n:
        step = np.uint64(pow(BASES[base], len(known), PRIME))
        known = _powers[base] = np.concatenate([known, known * step % np.uint64(PRIME)])
    return known[:n]


def code_points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le"), dtype="<u4")


class PrefixHashes:
    """Prefix hashes of a text's code points: sums of (point + 1) · base^position, modulo a prime."""

    def __init__(self, points: np.ndarray, base: int = 0, before: PrefixHashes | None = None, kept: int = 0):
        """`before` and `kept`: hashes of a text that begins with the same `kept` points."""
        self.base, self.n = base, len(points)
        terms = (points[kept:].astype(np.uint64) + np.uint64(1)) * powers(self.n, base)[kept:] % np.uint64(PRIME)
        start = before.sums[: kept + 1] if before else np.zeros(1, dtype=np.uint64)
        self.sums = np.concatenate([start, (start[-1] + np.cumsum(terms)) % np.uint64(PRIME)])

    def span(self, start: int, length: int) -> int:
        """Hash of a span, times the power of its start."""
        return int(self.sums[start + length] + np.uint64(PRIME) - self.sums[start]) % PRIME

    def equal(self, start: int, other: PrefixHashes, at: int, length: int) -> bool:
        """Whether the span from `start` equals the one of the other text from `at`."""
        return (self.span(start, length) * pow(BASES[self.base], at, PRIME) % PRIME
                == other.span(at, length) * pow(BASES[self.base], start, PRIME) % PRIME)

    def common_extension(self, start: int, other: PrefixHashes, at: int) -> int:
        """How many characters from `start` on equal those of the other text from `at` on."""
        low, high = 0, min(self.n - start, other.n - at)
        while low < high:
            mid = (low + high + 1) // 2
            if self.equal(start + low, other, at + low, mid - low):
                low = mid
            else:
                high = mid - 1
        return low

    def spans(self, size: int) -> np.ndarray:
        """Hashes of all spans of `size` characters, equal for equal spans wherever they lie."""
        prime = np.uint64(PRIME)
        spans = (self.sums[size:] + prime - self.sums[:-size]) % prime
        # bring all spans to one power, so that equal spans get equal hashes wherever they lie
        inverse = pow(BASES[self.base], -(len(spans) - 1), PRIME) if len(spans) > 1 else 1
        return spans * powers(len(spans), self.base)[::-1] % prime * np.uint64(inverse) % prime

    def sampled_spans(self) -> np.ndarray:
        """The lowest distinct hashes over all spans of SPAN characters (or the whole shorter text)."""
        if not self.n:
            return np.empty(0, dtype=np.uint64)
        spans = self.spans(min(SPAN, self.n))
        few = np.unique(np.partition(spans, 4 * SAMPLES)[: 4 * SAMPLES]) if len(spans) > 4 * SAMPLES else np.unique(spans)
        return (few if len(few) >= SAMPLES or len(spans) <= 4 * SAMPLES else np.unique(spans))[:SAMPLES]

    def sampled_shorter_spans(self) -> np.ndarray:
        """The lowest distinct hashes over all spans of the lengths SHORTER; none for longer texts."""
        if not 0 < self.n < 2 * SPAN:
            return np.empty(0, dtype=np.uint64)
        return np.unique(np.concatenate([self.spans(size) for size in SHORTER if size <= self.n]))[:SAMPLES]


def fingerprint(points: np.ndarray, hashes: PrefixHashes) -> str:
    """Hex digits: length and two hashes of the whole text, then the sampled spans in ascending order.

    Short texts add a dash and their sampled shorter spans.
    Equal texts have equal fingerprints, and different texts different ones but for a chance of
    about one in 2^62.
    """
    second = np.sum((points.astype(np.uint64) + np.uint64(1)) * powers(len(points), 1) % np.uint64(PRIME)) % np.uint64(PRIME)
    digits = lambda spans: "".join(f"{x:08x}" for x in spans.tolist())
    shorter = digits(hashes.sampled_shorter_spans())
    return f"{len(points):08x}{hashes.span(0, hashes.n):08x}{int(second):08x}" + digits(hashes.sampled_spans()) + (shorter and "-" + shorter)


def likeness(a: str, b: str) -> float:
    """Estimated share of spans that two fingerprinted texts have in common, from 0 to 1.

    The lowest hashes of both texts together are a random sample of their spans; the share of it
    that lies in both gives the estimate.  Two short texts are compared by their shorter spans.  Equal texts have 1, an empty and another text 0.
    """
    if a == b:
        return 1.0
    spans = [p[24:].split("-") for p in (a, b)]
    kind = min(map(len, spans)) - 1
    x, y = ({s[kind][i:i + 8] for i in range(0, len(s[kind]), 8)} for s in spans)
    sample = sorted(x | y)[:SAMPLES]
    both = sum(s in x and s in y for s in sample)
    return 2 * both / (len(sample) + both) if sample else 0.0
