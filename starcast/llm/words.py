"""Vectorised word splitting, dictionary-encoded so that later steps run once per distinct word."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from starcast.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    numbers,
    slices_by_size,
    concat_ranges,
)

# Possible second-to-last bytes of a multi-byte UTF-8 whitespace character.
_INSIDE_WIDE_SPACE = (0x80, 0x81, 0x9A, 0xC2)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Texts encoded as vocabulary indices. Text ``i`` is ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def part(self, row_slice: slice) -> "Words":
        """Return a contiguous slice of the texts, sharing the same vocabulary."""
        offsets = self.bounds[row_slice.start : row_slice.stop + 1]
        return Words(
            self.vocabulary, self.ids[offsets[0] : offsets[-1]], offsets - offsets[0]
        )

    def expanded(self, encodings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its list in ``encodings``; return flat values and per-text offsets."""
        encoded = encodings.take(self.ids)
        return numbers(encoded.flatten()), numbers(encoded.offsets)[self.bounds].astype(
            np.int64
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Null text produces no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    offsets = sizes_to_offsets(numbers(word_lists.value_lengths().fill_null(0)))
    return Words(encoded.dictionary, numbers(encoded.indices), offsets)


def word_extents(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each ``split_words`` word in the ``text_bytes`` buffer."""
    data, offsets = text_bytes(texts)
    in_word = ~_is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and character length of each ``split_words`` word, plus per-text offsets.

    Words are read eight bytes at a time, which is much cheaper than building a vocabulary.
    """
    (data, offsets), (starts, ends) = text_bytes(texts), word_extents(texts)
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = ends - starts
    sums = uint64_view[starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip")
    long_words = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = uint64_view[
        starts[word_indices] + chunk_offsets
    ] & _PREFIX_BYTE_MASKS.take(lengths[word_indices] - chunk_offsets, mode="clip")
    np.add.at(
        sums, word_indices, mix64(chunks + GOLDEN_GAMMA * chunk_offsets.view(np.uint64))
    )
    np.subtract.at(
        lengths, np.searchsorted(starts, np.flatnonzero(data & 0xC0 == 0x80)) - 1, 1
    )
    return mix64(sums), lengths, np.searchsorted(starts, offsets)


def split_spaced_words(texts: pa.Array) -> Words:
    """Split texts losslessly wherever ASCII whitespace follows a non-whitespace character.

    Tokenizers that attach a space to the next word, or drop it, never merge across these boundaries.
    """
    texts = texts.fill_null("")
    chunks, counts = [], []
    for row_slice in slices_by_size(numbers(pc.binary_length(texts)), 1 << 20):
        data, offsets = text_bytes(texts[row_slice])
        is_space = _is_space(data)
        after_word = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        after_multibyte = after_word[data[after_word - 1] >= 0x80]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[after_word] = True
        is_boundary[
            after_multibyte[np.isin(data[after_multibyte - 2], _INSIDE_WIDE_SPACE)]
        ] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks.append(from_bytes(data, boundaries))
        counts.append(np.diff(np.searchsorted(boundaries, offsets)))
    encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
    return Words(
        encoded.dictionary,
        numbers(encoded.indices),
        sizes_to_offsets(np.concatenate(counts)),
    )


def normalise_alphanumeric(
    texts: pa.Array, replacements: dict[str, str] | None = None
) -> pa.Array:
    """Lower-case texts and replace everything except letters, marks and digits with spaces.

    ``replacements`` overrides individual ASCII characters. Map a character to itself to keep it.
    """
    table = bytearray(
        byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
    )
    for character, replacement in (replacements or {}).items():
        table[ord(character)] = ord(replacement)
    lowered = pc.utf8_lower(texts.fill_null(""))
    data, offsets = text_bytes(
        pc.replace_substring_regex(lowered, r"[^\x00-\x7f\pL\pM\pN]", " ")
    )
    return from_bytes(data.tobytes().translate(table), offsets)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the per-text offsets."""
    texts = texts.fill_null("").cast(pa.string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of ``text_bytes``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values: Iterable[bytes] = numbers(strings.cast(pa.binary()))
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(strings))


def ngram_hashes(
    word_hashes: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the n-gram of ``length`` words at each start position."""
    combined = word_hashes[starts].copy()
    for offset in range(1, length):
        combined *= GOLDEN_GAMMA
        combined += word_hashes[offset:][starts]
    return mix64(combined)


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
