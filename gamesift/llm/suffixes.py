"""Suffix arrays, longest previous factors (Crochemore and Ilie, 2008) and anchors for partitioning suffixes."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gamesift.llm.arrays import changes, mix_bits

SUFFIXES_PER_COMPARISON = 1 << 14
POSITION_MASK = np.uint64((1 << 24) - 1)


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with any earlier suffix, capped at `depth` bytes.

    The suffixes begin at `starts` in `data` and must have at least `depth` bytes. The best match is always the
    nearest suffix with a smaller position on either side in the suffix array.
    """
    # Shuffle first: if ties stayed in position order, the search for a smaller position would scan them linearly.
    permutation = np.random.default_rng(0).permutation(len(starts))
    order, lcp = suffix_array(data, starts[permutation], depth)
    order = permutation[order]
    ordered_positions = positions[order]
    previous_lcp = _lcp_with_previous_smaller(ordered_positions, lcp)
    next_lcp = _lcp_with_previous_smaller(
        ordered_positions[::-1], np.append(0, lcp[:0:-1])
    )[::-1]
    factors = np.empty(len(starts), np.int64)
    factors[order] = np.maximum(previous_lcp, next_lcp)
    return factors


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix sort order and each suffix's LCP length with its predecessor, using the first `depth` bytes."""
    prefixes = sliding_window_view(data, depth)[starts]
    order = prefixes.view(f"S{depth}").ravel().argsort()
    lcp = np.zeros(len(starts), np.int64)
    for offset in range(1, len(starts), SUFFIXES_PER_COMPARISON):
        neighbors = prefixes[order[offset - 1 : offset + SUFFIXES_PER_COMPARISON]]
        differs = neighbors[1:] != neighbors[:-1]
        lcp[offset : offset + SUFFIXES_PER_COMPARISON] = np.where(
            differs.any(axis=1), differs.argmax(axis=1), depth
        )
    return order, lcp


def find_anchor_changes(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of the `window_size`-byte windows where the anchor changes, and each new anchor.

    A window's anchor is its minimizer (Roberts et al., 2004): the minimum hash of its k-grams, where k is about a
    third of the window size. Identical windows have the same anchor, and adjacent windows usually do too.
    """
    uint64_windows = np.ascontiguousarray(
        sliding_window_view(data, 8).view("<u8")[:, 0]
    )
    kgram_size = max(window_size // 24, 1) * 8
    hashes = np.zeros(len(data) - kgram_size + 1, np.uint64)
    for offset in range(0, kgram_size, 8):
        hashes += uint64_windows[offset : offset + len(hashes)]
        mix_bits(hashes)
    minimizers = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    kgrams_per_window = window_size - kgram_size + 1
    while covered < kgrams_per_window:
        step = min(covered, kgrams_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    starts = np.flatnonzero(changes(minimizers))
    return starts, hashes[minimizers[starts] & POSITION_MASK].view(np.int64)


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the minimum `lcp` between each entry and its previous smaller position, found by pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    lcp = lcp.copy()
    active = np.arange(len(positions))
    while len(
        active := active[
            (lcp[active] > 0) & (positions[pointers[active]] >= positions[active])
        ]
    ):
        skipped = pointers[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        pointers[active] = pointers[skipped]
    return lcp
