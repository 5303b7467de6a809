"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008): find the sets containing at least T query elements."""

import heapq
import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np

from tallyhouse.llm.text_arrays import lengths_to_offsets, parent_indices

# Cost ratio from the paper. Controls how many of the longest posting lists are probed instead of merged.
_MU = 0.0085

Runs = tuple[list[int], list[int]]


class InvertedIndex:
    """Maps each element to a posting list of the ids of the sets that contain it.

    Posting lists are stored as runs of consecutive ids. With near-duplicates, almost every set appears in almost every
    list, so the merge can advance a whole run at a time.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        elements = elements[order]
        set_ids = parent_indices(
            lengths_to_offsets(np.fromiter(map(len, sets), np.int64))
        )[order]
        is_list_start = np.append(True, elements[1:] != elements[:-1])
        is_run_start = is_list_start | np.append(True, set_ids[1:] != set_ids[:-1] + 1)
        self._elements = elements[is_list_start]
        self._lengths = np.diff(np.append(np.flatnonzero(is_list_start), len(elements)))
        self._run_starts = set_ids[is_run_start]
        self._run_stops = set_ids[np.append(is_run_start[1:], True)] + 1
        self._first_runs = np.append(
            np.flatnonzero(is_list_start[is_run_start]), len(self._run_starts)
        )
        # Offset each posting list into its own range so that all binary searches can use a single sorted array.
        self._stride = len(sets)
        offsets = parent_indices(self._first_runs) * self._stride
        self._axis_starts = np.append(
            offsets + self._run_starts, np.iinfo(np.int64).max
        )
        self._axis_stops = offsets + self._run_stops

    def search(
        self, query: np.ndarray, min_overlap: int, id_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlap counts of sets in ``id_range`` with at least ``min_overlap`` query elements.

        The longest posting lists are excluded from the merge. Even a set that is in all of them needs the rest of its
        overlap from the short lists, so a heap merge of those generates the candidates. Only candidates are probed.
        """
        positions = self._elements.searchsorted(query).clip(max=len(self._elements) - 1)
        list_ids = positions[self._elements[positions] == query]
        if len(list_ids) < min_overlap:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (_MU * math.log2(self._lengths[list_ids[0]]) + 1)),
        )
        short_lists = [self._runs(list_id) for list_id in list_ids[n_long:].tolist()]
        candidates = np.array(
            [
                set_id
                for run in merge_skip(short_lists, min_overlap - n_long, id_range)
                for set_id in run
            ],
            np.int64,
        )
        overlaps = self._probe(list_ids, candidates)
        return candidates[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]

    def _runs(self, list_id: int) -> Runs:
        run_slice = slice(self._first_runs[list_id], self._first_runs[list_id + 1])
        return self._run_starts[run_slice].tolist(), self._run_stops[run_slice].tolist()

    def _probe(self, list_ids: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count how many of the given posting lists contain each candidate, using binary search."""
        search_keys = list_ids[:, None] * self._stride + candidates
        return (
            self._axis_starts[self._axis_stops.searchsorted(search_keys, "right")]
            <= search_keys
        ).sum(axis=0)


def merge_skip(
    posting_lists: Sequence[Runs], min_overlap: int, id_range: range
) -> Iterator[range]:
    """Yield ascending ranges of the ids in ``id_range`` that appear in at least ``min_overlap`` posting lists.

    No id below the ``min_overlap``-th smallest list head can be in enough lists, so all smaller heads skip ahead to it.
    """
    heap = [
        (starts[0], stops[0], list_id)
        for list_id, (starts, stops) in enumerate(posting_lists)
    ]
    heapq.heapify(heap)
    position = id_range.start
    while len(heap) >= min_overlap and position < id_range.stop:
        smallest = [heapq.heappop(heap) for _ in range(min_overlap)]
        position = max(position, smallest[-1][0])
        overlap_stop = min(id_range.stop, *(stop for _, stop, _ in smallest))
        if overlap_stop > position:
            yield range(position, overlap_stop)
            position = overlap_stop
        for _, _, list_id in smallest:
            starts, stops = posting_lists[list_id]
            run = bisect_right(stops, position)
            if run < len(stops):
                heapq.heappush(heap, (starts[run], stops[run], list_id))
