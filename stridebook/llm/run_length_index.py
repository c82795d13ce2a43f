"""A run-length Burrows-Wheeler transform (BWT) index with streaming matching statistics.

The index follows Gagie, Navarro and Prezza (2018). The matching statistics follow Bannai, Gagie and
I (2020) and Boucher et al. (2021). Queries advance in lockstep using vectorized NumPy operations.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stridebook.llm.batches import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)

# Byte symbols sort after the terminator and separator. The query end matches no indexed symbol.
_QUERY_END = -1
_TERMINATOR = 0
_SEPARATOR = 1
_FIRST_BYTE = 2
_SYMBOL_BITS = 9
_LANE_BYTES = 512


class RunLengthIndex:
    """A run-length encoded BWT of a set of texts, with suffix array samples at run boundaries.

    Runs are sorted by symbol, then row. This is also the order of their target rows under the
    LF mapping, so a backward step shifts all rows of a run by the same amount. A binary search is
    needed only when the query symbol differs from the symbol of the current run.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._text = np.append(
            _symbols(data, offsets, _SEPARATOR), np.int16(_TERMINATOR)
        )
        suffixes = suffix_array(self._text)
        bwt = self._text[suffixes - 1]
        boundaries = run_offsets(bwt)
        by_symbol = np.argsort(bwt[boundaries[:-1]], kind="stable")
        heads = boundaries[:-1][by_symbol]
        self._lengths = np.diff(boundaries)[by_symbol]
        # Append a sentinel run with an out-of-range symbol so every real run has a successor.
        self._symbols = np.append(bwt[heads], np.int16(1 << _SYMBOL_BITS))
        self._keys = self._symbols * np.int64(len(self._text)) + np.append(heads, 0)
        self._targets = sizes_to_offsets(self._lengths)
        self._head_samples = np.append(suffixes[heads], 0)
        self._tail_samples = suffixes[heads + self._lengths - 1]
        self._shifts = self._targets[:-1] - heads
        run_ids = np.empty(len(heads), np.int32)
        run_ids[by_symbol] = np.arange(len(heads))
        self._run_of_row = np.repeat(run_ids, np.diff(boundaries))

    @property
    def runs(self) -> int:
        """The number of BWT runs, which grows with distinct content rather than text length."""
        return len(self._lengths)

    def matching_statistics(
        self, data: np.ndarray, offsets: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the length of the longest indexed substring starting at each query byte.

        Lengths are capped at ``max_length``, so long queries can be split into overlapping lanes.
        """
        query = _symbols(data, offsets, _QUERY_END)
        query_windows = _lookahead(query, max_length + 1, _QUERY_END)
        text_windows = _lookahead(self._text, max_length, _TERMINATOR)

        def get_match_lengths(
            runs: np.ndarray, samples: np.ndarray, patterns: np.ndarray
        ) -> np.ndarray:
            differs = text_windows[samples[runs]] != patterns[:, 1:]
            differs[:, -1] = True
            return np.where(
                self._symbols[runs] == patterns[:, 0], differs.argmax(axis=1) + 1, 0
            )

        stops, lane_sizes = _plan_lanes(offsets, max_length)
        match_lengths = np.zeros(len(query), np.int32)
        size = np.int64(len(self._text))
        row = np.zeros_like(stops)
        length = np.zeros(len(stops), np.int32)
        active_counts = len(lane_sizes) - np.cumsum(np.bincount(lane_sizes))[:-1]
        for step, n_active in enumerate(active_counts.tolist(), 1):
            positions = stops[:n_active] - step
            prev_row = row[:n_active]
            symbol = query.take(positions)
            run = self._run_of_row.take(prev_row)
            row = prev_row + self._shifts.take(run)
            length = length[:n_active] + 1
            misses = np.flatnonzero(self._symbols.take(run) != symbol)
            if misses.size:
                # The best match is at the nearest run boundary for this symbol, above or below.
                run_above = (
                    np.searchsorted(
                        self._keys, symbol[misses] * size + prev_row[misses]
                    )
                    - 1
                )
                patterns = query_windows[positions[misses]]
                length_above = get_match_lengths(
                    run_above, self._tail_samples, patterns
                )
                length_below = get_match_lengths(
                    run_above + 1, self._head_samples, patterns
                )
                row[misses] = self._targets[run_above + 1] - (
                    length_above >= length_below
                )
                length[misses] = np.maximum(length_above, length_below)
            match_lengths[positions] = length
        return np.minimum(match_lengths[query != _QUERY_END], max_length)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. ``text`` must end in a unique 0."""
    size = len(text)
    prefix_length = 63 // _SYMBOL_BITS
    padded = np.append(text, np.zeros(prefix_length, text.dtype))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= _SYMBOL_BITS
        keys |= padded[shift : shift + size]
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while rows.size:
        by_key = np.argsort(keys)
        suffixes = suffixes[by_key]
        boundaries = run_offsets(keys[by_key])
        sizes = np.diff(boundaries)
        order[rows] = suffixes
        rank[suffixes] = np.repeat(rows[boundaries[:-1]], sizes)
        tied = np.repeat(sizes > 1, sizes)
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


def _symbols(data: np.ndarray, offsets: np.ndarray, end_symbol: int) -> np.ndarray:
    return np.insert(data.astype(np.int16) + _FIRST_BYTE, offsets[1:], end_symbol)


def _lookahead(symbols: np.ndarray, width: int, fill_value: int) -> np.ndarray:
    return sliding_window_view(
        np.append(symbols, np.full(width, fill_value, symbols.dtype)), width
    )


def _plan_lanes(offsets: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each lane's stop offset in the query symbols and its length, longest lane first."""
    counts = -(-np.diff(offsets) // _LANE_BYTES)
    query_ids = segment_ids(sizes_to_offsets(counts))
    starts = (
        offsets[query_ids] + concat_ranges(np.zeros_like(counts), counts) * _LANE_BYTES
    )
    stops = np.minimum(starts + _LANE_BYTES + max_length - 1, offsets[query_ids + 1])
    order = np.argsort(starts - stops)
    return (stops + query_ids)[order], (stops - starts)[order]
