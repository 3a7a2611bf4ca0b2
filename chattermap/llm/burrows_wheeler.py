"""Find repeated substrings in a block of strings with a suffix array and Burrows-Wheeler transform.

Longest common prefix (LCP) values are computed in increasing order by breadth-first backward
extension of suffix array intervals (Beller et al., 2013). This needs no string comparisons, and
the search stops at the minimum repeat length regardless of how long the repeats actually are.
"""

import numpy as np

from chattermap.llm.arrays import RaggedArray, run_starts


def repeated_spans(
    strings: RaggedArray, counts: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the string index, start and end of each run of repeated ``length``-byte windows.

    ``counts`` gives the number of occurrences of each string.
    """
    terminated = RaggedArray.from_sizes(
        concat_with_sentinels(strings), strings.sizes + 1
    )
    suffix_array = build_suffix_array(terminated.values)
    lcp = compute_lcp_array(terminated.values[suffix_array - 1], length)

    string_ids = terminated.owners
    positions = terminated.places
    weights = np.where(
        positions + length <= strings.sizes[string_ids], counts[string_ids], 0
    )
    interval_ids = np.cumsum(lcp < length)
    is_repeated = np.empty(len(suffix_array), bool)
    is_repeated[suffix_array] = (np.bincount(interval_ids, weights[suffix_array]) > 1)[
        interval_ids
    ]
    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    return string_ids[starts], positions[starts], positions[stops - 1] + length


def concat_with_sentinels(strings: RaggedArray) -> np.ndarray:
    """Concatenate the strings, ending each with a unique sentinel that no match can cross."""
    symbols = strings.values.astype(np.min_scalar_type(256 + len(strings)))
    return np.insert(symbols, strings.offsets[1:], 256 + np.arange(len(strings)))


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique."""
    # Pack as many symbols as fit in an int64 into the initial sort key.
    bits = int(symbols.max()).bit_length()
    keys = np.zeros(len(symbols), np.int64)
    depth = 63 // bits
    for offset in range(depth):
        keys = keys << bits | np.roll(symbols, -offset)
    suffix_array = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    rows = np.arange(len(suffix_array))
    tied = suffix_array
    keys = keys[suffix_array]
    while len(rows):
        is_start = run_starts(keys)
        ranks[tied] = np.maximum.accumulate(rows * is_start)
        still_tied = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
        rows = rows.take(still_tied)
        tied = tied.take(still_tied)
        keys = ranks.take(tied) * len(suffix_array) + ranks.take(tied + depth)
        order = np.argsort(keys, kind="stable")
        tied = tied.take(order)
        keys = keys.take(order)
        depth = 2 * depth
        suffix_array[rows] = tied
    return suffix_array


def compute_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the LCP length of each sorted suffix and its predecessor, capped at ``limit``.

    ``bwt`` holds the symbol preceding each suffix. Suffixes that share a prefix form an interval,
    and each symbol in that range of the BWT maps to the interval of a prefix one symbol longer.
    The first interval to end at a boundary determines the LCP value there, and only those
    intervals need to be extended.
    """
    size = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable").astype(np.int32)
    indices = np.arange(size)
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[by_symbol] = indices
    is_start = run_starts(bwt[by_symbol])
    prev_occurrence = np.where(is_start, -1, np.roll(by_symbol, 1))[lf_mapping]
    next_occurrence = np.where(np.roll(is_start, -1), size, np.roll(by_symbol, -1))[
        lf_mapping
    ]

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    lows, highs = np.array([[0], [size]], np.int32)
    for length in range(limit):
        sizes = highs - lows
        rows = (highs - sizes.cumsum()).repeat(sizes)
        rows += indices[: len(rows)]
        first_rows = rows.compress(prev_occurrence.take(rows) < lows.repeat(sizes))
        last_rows = rows.compress(next_occurrence.take(rows) >= highs.repeat(sizes))
        # Intervals of equal-length prefixes are disjoint, so sorting pairs up their endpoints.
        lows = np.sort(lf_mapping.take(first_rows))
        highs = np.sort(lf_mapping.take(last_rows)) + 1
        unvisited = np.flatnonzero(lcp.take(highs) == limit)
        if not len(unvisited):
            break
        lows = lows.take(unvisited)
        highs = highs.take(unvisited)
        lcp[highs] = length
    return lcp[:-1]
