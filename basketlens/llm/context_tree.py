"""Context-tree weighting over bytes, trained on a corpus.

The probability of a byte given the bytes before it is a mix of estimates at
all context depths. A byte is coded as a series of binary decisions, and every
context keeps a Krichevsky-Trofimov estimate for each decision. How much a
context's own estimate counts against those of its longer contexts follows
from how well either would have coded the training text: the two are mixed
with even prior odds at every node of the tree. A context in which the training
text never met a decision has no say in it; the shorter ones share its weight.

The tree may have any size: contexts that end in the same ``ROOT`` bytes are one
branch, which is weighed apart from all others, and only the contexts shorter
than that are held in one place.
"""

from __future__ import annotations

import heapq

import numpy as np

#: Bytes of context. A context and the next byte together fit a 64-bit number.
DEPTH = 6
_PAD = b"\n" * DEPTH
#: Last bytes that the contexts of one branch share.
ROOT = 3
#: Counts whose log gamma values are looked up.
_SMALL = 1 << 12


def gram_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One number per byte: its context of ``DEPTH`` bytes, the last one first,
    and itself in the lowest byte; and the number of bytes per text. Texts start
    after newlines."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    flat = np.frombuffer(b"".join(x for t in texts for x in (_PAD, t)), np.uint8)
    codes = np.zeros(max(0, len(flat) - DEPTH), np.uint64)
    for back in (*range(1, DEPTH + 1), 0):
        codes <<= np.uint64(8)
        codes |= flat[DEPTH - back : len(flat) - back]
    if len(texts) > 1:  # the padding between two texts isn't coded
        first = (sizes + DEPTH).cumsum()[:-1] - DEPTH
        codes = np.delete(codes, (first[:, None] + np.arange(DEPTH)).ravel())
    return codes, sizes


def branch_of(grams: np.ndarray) -> np.ndarray:
    """The last ``ROOT`` bytes of every gram's context, as a number."""
    return grams >> np.uint64(8 * (DEPTH - ROOT + 1))


def starts(numbers: np.ndarray) -> np.ndarray:
    """Where each run of equal numbers starts."""
    return np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1])[: len(numbers)])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5 (Stirling's series)."""
    y = x + 4
    series = (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3))


_HALVES, _WHOLES = _log_gamma(np.arange(_SMALL) + 0.5), _log_gamma(np.arange(_SMALL) + 1.0)


def _kt(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Log probability the estimator gives to ``a`` zeros and ``b`` ones."""
    n = a + b
    out = _HALVES[np.minimum(a, _SMALL - 1)] + _HALVES[np.minimum(b, _SMALL - 1)] - _WHOLES[np.minimum(n, _SMALL - 1)]
    large = np.flatnonzero(n >= _SMALL)
    out[large] = _log_gamma(a[large] + 0.5) + _log_gamma(b[large] + 0.5) - _log_gamma(n[large] + 1.0)
    return out - np.log(np.pi)


def huffman_paths(weights: list[int]) -> list[list[tuple[int, int]]]:
    """The decisions, each with the side taken, that lead to every symbol;
    frequent symbols take few."""
    paths: list[list[tuple[int, int]]] = [[] for _ in weights]
    heap = [(w, [i]) for i, w in enumerate(weights)]
    heapq.heapify(heap)
    for decision in range(len(weights) - 1):
        sides = heapq.heappop(heap), heapq.heappop(heap)
        for side, (_, symbols) in enumerate(sides):
            for s in symbols:
                paths[s].append((decision, side))
        heapq.heappush(heap, (sides[0][0] + sides[1][0], sides[0][1] + sides[1][1]))
    return paths


class Places:
    """Finds numbers' places in a list of distinct ones. Each table of slots
    takes the numbers that hash to a free slot, the next table the rest."""

    def __init__(self, numbers: np.ndarray) -> None:
        self.numbers, self.tables = numbers, []
        self.bits = max(8, int(len(numbers)).bit_length() + 4)
        left, factor = np.arange(len(numbers)), 0x9E3779B97F4A7C15
        while len(left):
            slots = np.full(1 << self.bits, -1, np.int32)
            at = self._slot(numbers[left], factor)
            slots[at] = left
            self.tables.append((factor, slots))
            left = left[slots[at] != left]
            factor = (factor * 0xD1342543DE82EF95 + 2) % (1 << 64) | 1

    def _slot(self, numbers: np.ndarray, factor: int) -> np.ndarray:
        return ((numbers * np.uint64(factor)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each number, -1 where it isn't in the list."""
        out, open_ = np.full(len(wanted), -1, np.int32), None
        for factor, slots in self.tables:
            numbers = wanted if open_ is None else wanted[open_]
            place = slots[self._slot(numbers, factor)]
            right = (place >= 0) & (self.numbers[place] == numbers)
            if open_ is None:
                out[right] = place[right]
                open_ = np.flatnonzero(~right & (place >= 0))
            else:
                out[open_[right]] = place[right]
                open_ = open_[~right & (place >= 0)]
        return out


class _Branch:
    """Counts and weights of the contexts of ``first`` to ``last`` bytes, one
    decision after another. ``nodes`` are decisions with contexts of ``DEPTH``
    bytes, in rising order; ``longer`` is the log probability of what follows
    contexts of ``last`` bytes under their longer ones, if there are any."""

    def __init__(self, nodes: np.ndarray, low: np.ndarray, high: np.ndarray, first: int, last: int, longer: np.ndarray | None = None) -> None:
        self.depths = range(first, last + 1)
        self.starts, self.ones, self.own = {}, {}, {}
        for d in reversed(self.depths):
            self.starts[d] = starts(nodes >> np.uint64(8 * (DEPTH - d)))
            at = self.starts[d] if d == last else np.searchsorted(self.starts[d + 1], self.starts[d])
            low, high = np.add.reduceat(low, at), np.add.reduceat(high, at)
            if d < last:
                longer = np.add.reduceat(self.below, at)
            estimate = _kt(low, high)
            self.below = estimate if longer is None else np.log(0.5) + np.logaddexp(estimate, longer)
            own = 1.0 if longer is None else np.exp(np.log(0.5) + estimate - self.below)
            self.own[d] = np.where(low + high > 0, own, 0.0)
            self.ones[d] = (high + 0.5) / (low + high + 1)
            if d == first:
                self.low, self.high = low, high

    def mix(self, mixed: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weighted probability of the high sides at ``last`` bytes and the
        weight left for longer contexts, given both from above."""
        for d in self.depths:
            if d > self.depths[0]:
                parent = np.searchsorted(self.starts[d - 1], self.starts[d], "right") - 1
                mixed, left = mixed[parent], left[parent]
            share = left * self.own[d]
            mixed, left = mixed + share * self.ones[d], left - share
        return mixed, left


class ContextTree:
    """A tree of all contexts, whose branches are weighed one after another.

    First ``weigh`` every branch, then ``join`` the sums, then ask for
    ``log10``. A gram is a context and the next byte, as ``gram_codes`` numbers
    them; both methods take distinct ones in rising order, and whole branches.
    Grams to be scored that the training texts don't hold count 0 times.
    """

    def __init__(self, of_byte: np.ndarray) -> None:
        """``of_byte``: how often each byte value stands in the training texts."""
        seen = np.flatnonzero(of_byte)
        self.unseen = 256 - len(seen)
        # Bytes that never occur share one symbol more.
        symbol = np.full(256, len(seen))
        symbol[seen] = np.arange(len(seen))
        self.paths = huffman_paths([*of_byte[seen].tolist(), 0][: len(seen) + (self.unseen > 0)])
        self.paths = [self.paths[s] for s in symbol]
        self.foreign = np.where(of_byte > 0, 0.0, -np.log10(max(1, self.unseen)))
        self.size = np.fromiter(map(len, self.paths), np.int64, 256)
        flat = np.array([x for p in self.paths for x in p], np.int64).reshape(-1, 2)
        self.decision, self.side = flat[:, 0].astype(np.uint8), flat[:, 1]

    def _decisions(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every decision of every gram with its context, in rising order; the
        side taken; and the gram's place."""
        byte = (grams & np.uint64(255)).astype(np.int64)
        size = self.size[byte]
        place = np.repeat(np.arange(len(grams)), size)
        at = np.arange(len(place)) + np.repeat((self.size.cumsum() - self.size)[byte] - (size.cumsum() - size), size)
        order = np.argsort(self.decision[at], kind="stable")
        place, at = place[order], at[order]
        return (self.decision[at].astype(np.uint64) << np.uint64(8 * DEPTH)) | (grams >> np.uint64(8))[place], self.side[at], place

    def weigh(self, grams: np.ndarray, n: np.ndarray) -> dict[str, np.ndarray]:
        """What ``join`` needs of some branches. For each ``node``, a decision
        and a context of ``ROOT - 1`` bytes: how often either side was taken
        (``low``, ``high``) and the log probability of that (``total``). Those
        of several calls add up."""
        nodes, side, place = self._decisions(grams)
        if not len(nodes):
            return {"node": np.empty(0, np.int64), "low": place, "high": place, "total": np.empty(0)}
        branch = _Branch(nodes, n[place] * (1 - side), n[place] * side, ROOT, DEPTH)
        short = nodes[branch.starts[ROOT]] >> np.uint64(8 * (DEPTH - ROOT + 1))
        at = starts(short)
        sums = {"low": branch.low, "high": branch.high, "total": branch.below}
        return {"node": short[at].astype(np.int64), **{k: np.add.reduceat(v, at) for k, v in sums.items()}}

    def join(self, node: np.ndarray, low: np.ndarray, high: np.ndarray, total: np.ndarray) -> None:
        """Weigh the short contexts, given the sums of all branches."""
        order = np.argsort(node)
        self.nodes = node[order].astype(np.uint64)
        if len(order):
            whole = self.nodes << np.uint64(8 * (DEPTH - ROOT + 1))
            branch = _Branch(whole, low[order], high[order], 0, ROOT - 1, longer=total[order])
            top = len(branch.starts[0])
            self.mixed, self.left = branch.mix(np.zeros(top), np.ones(top))

    def log10(self, grams: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Log10 probability of each gram's last byte."""
        logs = self.foreign[(grams & np.uint64(255)).astype(np.int64)]
        nodes, side, place = self._decisions(grams)
        if not len(nodes):
            return logs
        branch = _Branch(nodes, n[place] * (1 - side), n[place] * side, ROOT, DEPTH)
        above = np.searchsorted(self.nodes, nodes[branch.starts[ROOT]] >> np.uint64(8 * (DEPTH - ROOT + 1)))
        high, left = branch.mix(self.mixed[above], self.left[above])
        # What no context has a say in is even; sure sides would round to 1.
        high = np.where(left < 1, high / np.where(left < 1, 1 - left, 1), 0.5).clip(1e-7, 1 - 1e-7)
        chance = np.repeat(high, np.diff(np.append(branch.starts[DEPTH], len(nodes))))
        return logs + np.bincount(place, np.log10(np.where(side == 1, chance, 1 - chance)), len(grams))
