"""Levenshtein distance for long, nearly identical strings."""

from collections.abc import Sequence
from math import inf
from os.path import commonprefix

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starcast.llm.arrays import group_indices, slices_by_size

# Number of words to skip in each string to realign after a mismatch, tried in order.
_RESYNC_OFFSETS = ((1, 1), (1, 0), (0, 1), (2, 2), (2, 0), (0, 2), (2, 1), (1, 2))
# Batch sizes: characters in the pairs compared in parallel, and DP table cells prepared at once.
_CHARS_PER_BATCH = 1 << 18
_CELLS_PER_BATCH = 1 << 19
# Unless more edits than this are allowed, the word diff is only worthwhile while its cost is small.
_WIDE_BAND_THRESHOLD = 300
_SMALL_COST_THRESHOLD = 32


def is_within_distance(first: str, second: str, max_edits: float) -> bool:
    """Check whether the edit distance is at most ``max_edits``. Cheap bounds resolve most cases."""
    if abs(len(first) - len(second)) > max_edits:
        return False
    if _word_diff_upper_bound(first, second, max_edits) <= max_edits:
        return True
    return edit_distance(first, second, max_edits) <= max_edits


def are_within_tolerance(
    pairs: Sequence[Sequence[str]], tolerance: float
) -> list[bool]:
    """Check whether each pair's edit distance is at most ``tolerance`` times the longer length."""
    lengths = np.array([max(map(len, pair)) for pair in pairs], np.int64)
    max_edits = (tolerance * lengths).astype(np.int64)
    limits = np.where(
        max_edits > _WIDE_BAND_THRESHOLD,
        max_edits,
        np.minimum(max_edits, _SMALL_COST_THRESHOLD),
    ).tolist()
    is_match = np.array(
        [_word_diff_upper_bound(*pair, n) <= n for pair, n in zip(pairs, limits)], bool
    )
    for _, bucket in group_indices((2 * np.log2(lengths + 1)).astype(np.int64)):
        pending = bucket[~is_match[bucket]]
        for batch in (
            pending[chunk]
            for chunk in slices_by_size(lengths[pending], _CHARS_PER_BATCH)
        ):
            shorter, longer = zip(*(sorted(pairs[idx], key=len) for idx in batch))
            is_match[batch] = (
                _banded_distances(shorter, longer, max_edits[batch]) <= max_edits[batch]
            )
    return is_match.tolist()


def edit_distance(first: str, second: str, limit: float = inf) -> int:
    """Return the minimum number of insertions, deletions and substitutions between two strings.

    Strips the common prefix and suffix, then applies the algorithm from Myers, "A fast
    bit-vector algorithm for approximate string matching based on dynamic programming", 1999.
    If the distance exceeds ``limit``, the result may be any lower bound that also exceeds it.
    """
    for _ in range(2):
        prefix_len = len(commonprefix([first, second]))
        first = first[prefix_len:][::-1]
        second = second[prefix_len:][::-1]
    char_masks: dict[str, int] = {}
    for position, character in enumerate(first):
        char_masks[character] = char_masks.get(character, 0) | 1 << position

    # Bit i of v_pos / v_neg marks a +1 / -1 vertical delta below row i of the current DP column.
    row_mask = (1 << len(first)) - 1
    v_pos, v_neg = row_mask, 0
    for column, character in enumerate(second, 1):
        match_mask = char_masks.get(character, 0)
        diagonal = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = (v_neg | ~(diagonal | v_pos)) << 1 | 1
        h_neg = (v_pos & diagonal) << 1
        v_pos = (h_neg | ~(diagonal | h_pos)) & row_mask
        v_neg = h_pos & diagonal & row_mask
        # Early exit is safe: distances never decrease along the diagonal ending in the last cell.
        if column % 16 == 0 and (row := column + len(first) - len(second)) >= 0:
            prefix_mask = (1 << row) - 1
            lower_bound = (
                column
                + (v_pos & prefix_mask).bit_count()
                - (v_neg & prefix_mask).bit_count()
            )
            if lower_bound > limit:
                return lower_bound
    return len(second) + v_pos.bit_count() - v_neg.bit_count()


def _banded_distances(
    shorter: Sequence[str], longer: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Compute each pair's edit distance. Distances above their limit may be overestimated.

    Only the diagonals reachable within the limit are computed, as in Hyyrö, "A
    bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003. Each pair
    occupies a bit lane in one large integer, so every operation advances all pairs.
    """
    length_diffs = np.array(
        [len(second) - len(first) for first, second in zip(shorter, longer)]
    )
    margins = np.maximum(limits - length_diffs, 0) // 2
    num_cols = max(map(len, shorter))
    # Each lane also reserves space for a column counter and a final carry bit.
    lane_width = (
        (int((length_diffs + 2 * margins).max()) + num_cols.bit_length() + 9) // 8 * 8
    )
    col_codes = _encode_padded(shorter, np.zeros_like(margins), num_cols)
    row_codes = _encode_padded(longer, margins, num_cols + lane_width)
    is_present = np.bincount(np.r_[col_codes.ravel(), row_codes.ravel()]) > 0
    dense_codes = np.cumsum(is_present).astype(np.min_scalar_type(is_present.sum()))
    col_codes = dense_codes.take(col_codes).T[..., None]
    row_codes = sliding_window_view(
        dense_codes.take(row_codes), lane_width, axis=1
    ).swapaxes(0, 1)

    def pack_lanes(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    bit_idx = np.tile(np.arange(lane_width), (len(length_diffs), 1))
    band = pack_lanes(bit_idx < lane_width - 1)
    last_diagonal = pack_lanes(bit_idx == (margins + length_diffs)[:, None])
    v_neg = pack_lanes(bit_idx < margins[:, None])
    v_pos, zero_cost_steps, batch_size = (
        band ^ v_neg,
        0,
        max(_CELLS_PER_BATCH // bit_idx.size, 1),
    )
    for start in range(0, num_cols, batch_size):
        batch = slice(start, min(start + batch_size, num_cols))
        matches = np.packbits(
            np.equal(row_codes[batch], col_codes[batch], order="C"), bitorder="little"
        )
        for column in matches.reshape(-1, bit_idx.size // 8):
            match_mask = int.from_bytes(column.tobytes(), "little")
            diagonal = (
                (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
            ) & band
            zero_cost_steps += diagonal & last_diagonal
            h_pos = v_neg | ((diagonal | v_pos) ^ band)
            shifted_diagonal = (diagonal >> 1) & band
            v_pos = (v_pos & diagonal) | ((shifted_diagonal | h_pos) ^ band)
            v_neg = shifted_diagonal & h_pos
    count_offsets = (
        lane_width * np.arange(len(length_diffs)) + margins + length_diffs
    ).tolist()
    count_mask = (1 << num_cols.bit_length()) - 1
    return (
        length_diffs
        + num_cols
        - [zero_cost_steps >> offset & count_mask for offset in count_offsets]
    )


def _encode_padded(texts: Sequence[str], offsets: np.ndarray, width: int) -> np.ndarray:
    """Encode texts as rows of character codes, left-padded with 0 and right-padded with 1.

    Padding shared by both strings does not add to their edit distance.
    """
    rows = (np.arange(width) >= offsets[:, None]).astype(np.int32)
    for row, text, offset in zip(rows, texts, offsets.tolist()):
        row[offset : offset + len(text)] = (
            np.frombuffer(text.encode("utf-32-le"), "<i4") + 2
        )
    return rows


def _word_diff_upper_bound(first: str, second: str, limit: float) -> float:
    """Return an upper bound on the edit distance: the cost of replacing the words that differ."""
    old, new = first.split(" "), second.split(" ")
    i = j = cost = 0
    while i < len(old) or j < len(new):
        if i < len(old) and j < len(new) and old[i] == new[j]:
            i, j = i + 1, j + 1
            continue
        alignments = (
            (a, b)
            for a, b in _RESYNC_OFFSETS
            if old[i + a : i + a + 2] == new[j + b : j + b + 2]
        )
        a, b = next(alignments, _RESYNC_OFFSETS[0])
        cost += max(
            sum(map(len, words)) + len(words)
            for words in (old[i : i + a], new[j : j + b])
        )
        if cost > limit:
            return inf
        i, j = i + a, j + b
    return cost
