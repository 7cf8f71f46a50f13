"""Per-task suffix array construction using the two-stage sort of Itoh and Tanaka (1999).

Both the suffix array and the longest common prefix (LCP) array compare at most `depth` bytes per
suffix. This is enough to find repeats of that length and keeps the cost independent of how long the
repeats are.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fleetsentry.llm.arrays import lengths_to_offsets, ranges, runs

_BYTE_VALUES = 256
_PAIRS_PER_BATCH = 2**14


def _prefix_view(text: np.ndarray, depth: int) -> np.ndarray:
    """Return a view with one row per suffix, holding its first `depth` bytes, zero-padded."""
    return sliding_window_view(np.concatenate((text, np.zeros(depth, np.uint8))), depth)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the byte offsets of all suffixes of `text`, sorted by their first `depth` bytes.

    Only S-type suffixes (smaller than their successors) are sorted directly. L-type suffixes are
    placed by induced sorting: first-byte buckets are scanned in order, and each suffix's
    predecessor, if larger, is written to the next free slot at the head of its own bucket.
    """
    size = len(text)
    if not size:
        return np.zeros(0, np.int64)
    run_starts, run_lengths = runs(text)
    is_s_type_run = np.append(text[run_starts[:-1]] < text[run_starts[1:]], False)
    is_s_type = np.repeat(is_s_type_run, run_lengths)
    offset_in_run = np.arange(size) - np.repeat(run_starts, run_lengths)

    order = np.empty(size, np.int64)
    bucket_bounds = lengths_to_offsets(np.bincount(text, minlength=_BYTE_VALUES))
    # Reverse so the stable sort puts a zero-padded suffix before longer ones with the same key.
    s_suffixes = np.flatnonzero(is_s_type)[::-1]
    sort_keys = _prefix_view(text, depth)[s_suffixes].view(f"S{depth}").ravel()
    counts = np.bincount(text[s_suffixes], minlength=_BYTE_VALUES)
    order[ranges(bucket_bounds[1:] - counts, counts)] = s_suffixes[
        np.argsort(sort_keys, kind="stable")
    ]

    bucket_heads = bucket_bounds[:-1].copy()
    order[bucket_heads[text[-1]]] = size - 1
    bucket_heads[text[-1]] += 1
    for byte in np.flatnonzero(np.diff(bucket_bounds)):
        # Runs of this byte induce suffixes into the same bucket, ordered by distance from the run end.
        run_ends = order[bucket_bounds[byte] : bucket_heads[byte]]
        distances = ranges(np.ones_like(run_ends), offset_in_run[run_ends])
        induced = np.repeat(run_ends, offset_in_run[run_ends]) - distances
        order[bucket_heads[byte] : bucket_heads[byte] + len(induced)] = induced[
            np.argsort(distances, kind="stable")
        ]

        predecessors = order[bucket_bounds[byte] : bucket_bounds[byte + 1]] - 1
        predecessors = predecessors[(predecessors >= 0) & (text[predecessors] > byte)]
        counts = np.bincount(text[predecessors], minlength=_BYTE_VALUES)
        order[ranges(bucket_heads, counts)] = predecessors[
            np.argsort(text[predecessors], kind="stable")
        ]
        bucket_heads += counts
    return order


def compute_lcp_array(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each suffix in `order` and the previous one, capped at `depth`."""
    prefixes = _prefix_view(text, depth + 1)
    lcp = np.zeros(len(order), np.int64)
    for start in range(0, len(order) - 1, _PAIRS_PER_BATCH):
        suffixes = order[start : start + _PAIRS_PER_BATCH + 1]
        batch_prefixes = prefixes[suffixes]
        mismatches = batch_prefixes[1:] != batch_prefixes[:-1]
        mismatches[:, depth] = True
        min_lengths = len(text) - np.maximum(suffixes[1:], suffixes[:-1])
        lcp[start + 1 : start + len(suffixes)] = np.minimum(
            mismatches.argmax(axis=1), min_lengths
        )
    return lcp
