"""An n-gram prefilter for line edit distance, with no false negatives.

One line is split into non-overlapping n-grams. Each edit breaks at most one of them, and all allowed
edits together shift the rest by at most ``tolerance`` of the line's length. For a matching pair, the
number of n-grams missing near the same position in the other line therefore cannot exceed the
maximum edit distance.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from starcast.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges

_NGRAM_SIZE = 4
# Each line is divided into eight regions so that a region bitmask fits in one byte.
_NUM_REGIONS = 8
_MAX_BIN_BITS = 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EPSILON = 1e-9


class Probe(NamedTuple):
    """A line's edit limit, disjoint n-gram hashes, and a column vector of nearby-region bitmasks."""

    allowed: int
    grams: np.ndarray
    nearby: np.ndarray


def build_probes(lines: Sequence[bytes], tolerance: float) -> Iterator[Probe]:
    """Yield a probe per UTF-8 line, allowing edits to a ``tolerance`` fraction of its characters."""
    lengths, ngrams = _extract_ngrams(lines)
    counts = lengths // _NGRAM_SIZE
    positions = _NGRAM_SIZE * concat_ranges(0, counts)
    hashes = (
        ngrams[positions + np.repeat(sizes_to_offsets(lengths)[:-1], counts)]
        * _HASH_MULTIPLIER
    )
    region = _NUM_REGIONS * positions / np.repeat(lengths, counts)
    max_shift = _NUM_REGIONS * tolerance + _EPSILON
    first, last = (
        (region + x).clip(0, _NUM_REGIONS - 1).astype(np.int16)
        for x in (-max_shift, max_shift)
    )
    region_masks = ((2 << last) - (1 << first)).astype(np.uint8)[:, None]
    for length, (start, end) in zip(
        lengths.tolist(), pairwise(sizes_to_offsets(counts).tolist())
    ):
        yield Probe(int(tolerance * length), hashes[start:end], region_masks[start:end])


class NgramFilter:
    """A lookup table from (n-gram hash bin, line) to a bitmask of the regions with such an n-gram.

    Each bin's entries are contiguous in memory, so a probe is checked against many lines at once.
    """

    def __init__(self, lines: Sequence[bytes], tolerance: float) -> None:
        lengths, ngrams = _extract_ngrams(lines)
        self._allowed = (tolerance * lengths).astype(np.int64)
        typical_length = int(np.average(lengths, weights=lengths + 1))
        bin_bits = min((256 + 4 * typical_length).bit_length(), _MAX_BIN_BITS)
        self._shift = np.uint32(32 - bin_bits)

        cells = (ngrams * _HASH_MULTIPLIER >> self._shift) * len(lines) + segment_ids(
            lengths
        )
        region_offsets = -(
            -lengths[:, None] * np.arange(_NUM_REGIONS + 1) // _NUM_REGIONS
        )
        region_bits = np.tile(1 << np.arange(_NUM_REGIONS, dtype=np.uint8), len(lines))
        bits = np.repeat(region_bits, np.diff(region_offsets).ravel())
        table = np.zeros(len(lines) << bin_bits, np.uint8)
        table[cells] = bits
        # NumPy keeps only one write per repeated index, so retry until every bit is set.
        while len(lost_writes := np.flatnonzero(table.take(cells) & bits == 0)):
            cells = cells.take(lost_writes)
            bits = bits.take(lost_writes)
            table[cells] |= bits
        self._table = table.reshape(-1, len(lines))

    def passing(
        self, probe: Probe, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the positions in ``[start, end)`` of the lines that may match the probe."""
        missing = self._table[probe.grams >> self._shift, start:end] & probe.nearby == 0
        miss_counts = np.add.reduce(
            missing.view(np.uint8), 0, np.min_scalar_type(len(missing))
        )
        return (
            miss_counts <= np.maximum(self._allowed[start:end], probe.allowed)
        ).nonzero()[0] + start


def _extract_ngrams(lines: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return line lengths and the n-gram at each position, using each character's last UTF-8 byte."""
    data = np.frombuffer(b"".join([*lines, bytes(_NGRAM_SIZE)]), np.uint8)
    last_bytes = data[:-1][data[1:] & 0xC0 != 0x80]
    lengths = np.array([len(line.decode()) for line in lines], np.int64)
    return lengths, np.ndarray(
        len(last_bytes) - _NGRAM_SIZE + 1, f"<u{_NGRAM_SIZE}", last_bytes, strides=(1,)
    )
