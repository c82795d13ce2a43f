"""T-occurrence search on inverted lists using DivideSkip (Li, Lu and Lu, 2008)."""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice

import numpy as np

from stridebook.llm.batches import sizes_to_offsets, segment_ids

# The paper's coefficient for choosing how many lists to treat as long.
_MU = 0.0085
_PROBE_BATCH_SIZE = 4096


class InvertedIndex:
    """An index from each element to its posting list: the sorted IDs of the sets containing it."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        self._elements, list_ids = np.unique(elements, return_inverse=True)
        self._stride = len(offsets)
        self._postings = np.sort(list_ids * self._stride + segment_ids(offsets))
        self._holders = memoryview(self._postings % self._stride)
        self._lengths = np.bincount(list_ids)
        self._bounds = sizes_to_offsets(self._lengths)

    def reaching(
        self, query: np.ndarray, eligible_ids: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for each eligible set that meets its overlap threshold.

        Posting lists are split into short and long, with fewer long lists than the lowest
        threshold. Merging the short lists therefore yields a superset of the matches, and only
        those candidates are probed in the long lists.
        """
        list_ids = self._lists_of(query)
        min_overlap = int(thresholds[eligible_ids].min())
        if len(list_ids) < min_overlap:
            return
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (_MU * math.log2(self._lengths[list_ids[-1]]) + 1)),
        )
        short_lists, long_lists = np.split(list_ids, [len(list_ids) - n_long])
        candidates = self._merge_skip(
            short_lists, min_overlap - n_long, eligible_ids.tolist()
        )
        batch_size = 1
        while batch := list(islice(candidates, batch_size)):
            set_ids, counts = np.array(batch).T
            set_ids, slack = self._probe(
                long_lists, set_ids, counts + n_long - thresholds[set_ids]
            )
            yield from zip(set_ids.tolist(), (thresholds[set_ids] + slack).tolist())
            batch_size *= 8

    def _lists_of(self, query: np.ndarray) -> np.ndarray:
        """Return the IDs of the query's posting lists, shortest list first."""
        list_ids = np.searchsorted(self._elements, query)
        list_ids = list_ids[self._elements.take(list_ids, mode="clip") == query]
        return list_ids[np.argsort(self._lengths[list_ids])]

    def _merge_skip(
        self, list_ids: np.ndarray, min_count: int, eligible_ids: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, count)`` for each eligible set in at least ``min_count`` lists."""
        set_ids, heap, target_id = self._holders, [], 0
        to_advance = list(
            zip(self._bounds[list_ids].tolist(), self._bounds[list_ids + 1].tolist())
        )
        while (next_idx := bisect_left(eligible_ids, target_id)) < len(eligible_ids):
            for cursor, stop in to_advance:
                cursor = bisect_left(set_ids, eligible_ids[next_idx], cursor, stop)
                if cursor < stop:
                    heappush(heap, (set_ids[cursor], cursor, stop))
            if len(heap) < min_count:
                return
            top_id, to_advance = heap[0][0], []
            while heap and heap[0][0] == top_id:
                to_advance.append(heappop(heap)[1:])
            if len(to_advance) < min_count:
                # Skip to the new top of the heap: no smaller set ID can occur in enough lists.
                to_advance += [
                    heappop(heap)[1:] for _ in range(min_count - 1 - len(to_advance))
                ]
                target_id = heap[0][0]
            else:
                target_id = top_id + 1
                if bisect_left(eligible_ids, top_id) < bisect_left(
                    eligible_ids, target_id
                ):
                    yield top_id, len(to_advance)

    def _probe(
        self, list_ids: np.ndarray, set_ids: np.ndarray, miss_budget: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search the lists; return the sets within ``miss_budget`` and their budget left."""
        while True:
            set_ids = set_ids[miss_budget >= 0]
            miss_budget = miss_budget[miss_budget >= 0]
            if not (list_ids.size and set_ids.size):
                return set_ids, miss_budget
            batch, list_ids = np.split(
                list_ids, [1 + _PROBE_BATCH_SIZE // len(set_ids)]
            )
            keys = batch[:, None] * self._stride + set_ids
            found_keys = self._postings.take(
                np.searchsorted(self._postings, keys), mode="clip"
            )
            miss_budget = miss_budget - np.count_nonzero(found_keys != keys, axis=0)
