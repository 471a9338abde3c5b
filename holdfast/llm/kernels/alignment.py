"""Align an item's tokens one-to-one with a document's tokens, based on their matching windows."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple


class Occurrence(NamedTuple):
    """The character span of an item within a document, and the number of item tokens it covers."""

    start: int
    end: int
    covered: int


class _TokenPair(NamedTuple):
    """An aligned token: its document position, the item's and document's slot values, and its document window."""

    position: int
    asked: int
    found: int
    window: dict


class _slot_consistency:
    """Finds the occurrences of one item in one document.

    Both ``item_windows`` and ``doc_windows`` have a ``hash``, a ``position`` and ``slots``; document
    windows also have a ``start`` and an ``end``. The *shift* of two matching windows is the difference
    between their positions. Each insertion or deletion of words may change it by at most ``max_gap``.
    """

    def __init__(
        self, item_windows: Sequence[dict], doc_windows: Sequence[dict], max_gap: int
    ):
        self._asked = sorted(item_windows, key=lambda window: window["position"])
        self._reach = max_gap
        self._free = {window["position"]: window for window in doc_windows}

    def occurrences(
        self, meets_threshold: Callable[[int, int], bool], min_consistency: float
    ) -> Iterator[Occurrence]:
        """Yield the consistent occurrences whose token count and non-slot word count satisfy ``meets_threshold``.

        Shifts are tried in descending order of matching windows. Each is evaluated alone, then again whenever
        a nearby shift extends it. The last alignment that passes is yielded, and its tokens cannot be reused.
        """
        slots = {
            pos: slot
            for window in self._asked
            for pos, slot in enumerate(window["slots"], window["position"])
        }
        if not meets_threshold(len(slots), sum(not slot for slot in slots.values())):
            return
        for shift in self._shifts():
            accepted_pairs = []
            for pairs in self._grown(shift):
                n_words = sum(not pair.asked for pair in pairs)
                if (
                    meets_threshold(len(pairs), n_words)
                    and _consistency(pairs) >= min_consistency
                ):
                    accepted_pairs = pairs
            if accepted_pairs:
                yield self._take(accepted_pairs)

    def _shifts(self) -> list[int]:
        positions_by_hash = defaultdict(list)
        for window in self._asked:
            positions_by_hash[window["hash"]].append(window["position"])
        counts = Counter(
            doc_pos - item_pos
            for doc_pos, window in self._free.items()
            for item_pos in positions_by_hash[window["hash"]]
        )
        return sorted(counts, key=lambda shift: (-counts[shift], shift))

    def _pairs_at(self, shift: int) -> dict[int, _TokenPair]:
        pairs = {}
        for item_window in self._asked:
            doc_window = self._free.get(item_window["position"] + shift)
            if doc_window and doc_window["hash"] == item_window["hash"]:
                for pos, slot_values in enumerate(
                    zip(item_window["slots"], doc_window["slots"]),
                    item_window["position"],
                ):
                    if pos not in pairs:
                        pairs[pos] = _TokenPair(pos + shift, *slot_values, doc_window)
        return pairs

    def _grown(self, seed_shift: int) -> Iterator[list[_TokenPair]]:
        """Yield the alignment at ``seed_shift``, then each greedy extension by the nearby shift adding most pairs."""
        alignment, candidates, shift = (
            {},
            {seed_shift: self._pairs_at(seed_shift)},
            seed_shift,
        )
        while candidates[shift]:
            alignment |= candidates[shift]
            yield list(alignment.values())
            nearby_shifts = range(shift - self._reach, shift + self._reach + 1)
            candidates |= {
                other: self._pairs_at(other)
                for other in nearby_shifts
                if other not in candidates
            }
            used_positions = {pair.position for pair in alignment.values()}
            candidates = {
                other: {
                    pos: pair
                    for pos, pair in pairs.items()
                    if pos not in alignment and pair.position not in used_positions
                }
                for other, pairs in candidates.items()
            }
            shift = min(
                candidates,
                key=lambda other: (
                    -len(candidates[other]),
                    abs(other - seed_shift),
                    other,
                ),
            )

    def _take(self, pairs: Sequence[_TokenPair]) -> Occurrence:
        for pair in pairs:
            for offset in range(len(pair.window["slots"])):
                self._free.pop(pair.position - offset, None)
        start = min(pair.window["start"] for pair in pairs)
        end = max(pair.window["end"] for pair in pairs)
        return Occurrence(start, end, len(pairs))


def _consistency(pairs: Sequence[_TokenPair]) -> float:
    slot_pairs = {(pair.asked, pair.found) for pair in pairs if pair.asked}
    return (
        min(len(set(side)) for side in zip(*slot_pairs)) / len(slot_pairs)
        if slot_pairs
        else 1.0
    )
