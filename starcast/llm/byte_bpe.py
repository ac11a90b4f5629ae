"""Byte-level BPE tokenization implemented with Spark higher-order functions.

Each block of documents is split into words and dictionary-encoded as a single row. Spark applies
the ranked merges to the bytes of each distinct word, looking up ranks in a literal map, and the
token ids are then mapped back to every occurrence. There is no shuffle, so frequent words cannot
cause skew, and the data shipped to the executors does not grow with the corpus.
"""

import base64
import json
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    replace,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from starcast.llm import tasks
from starcast.llm.arrays import sizes_to_offsets, to_list_array, numbers, slices_by_size
from starcast.llm.tasks import Batches, Columns
from starcast.llm.tokenizing import BLOCK_BYTES, WORDS_PER_CHUNK
from starcast.llm.words import Words, split_spaced_words, text_bytes

# Pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Longer words merge all occurrences of a pair at once to reduce the number of steps.
_MAX_SHORT_WORD_LENGTH = 64

# Returns the merge rank of two token ids, or null if they cannot be merged.
_RankLookup = Callable[[Column, Column], Column]


class ByteBpe:
    """A byte-level BPE vocabulary in which each token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._size = max(ranks.values()) + 1

    @staticmethod
    @lru_cache(maxsize=4)
    def from_file(path: str) -> "ByteBpe":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return ByteBpe({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode_word(self, word_bytes: Column) -> Column:
        """Encode a word, given as an array of signed or unsigned bytes, into token ids.

        Each aggregation step applies the lowest-ranked available merge.
        """
        byte_ids = _literal(
            [self._ranks[bytes([byte])] for byte in range(256)], "array<int>"
        )
        rank_buckets = _literal(self._shelves, "array<map<string,int>>").cast(
            "array<map<int,int>>"
        )
        ids = transform(word_bytes, lambda byte: byte_ids[byte.bitwiseAND(0xFF)])

        def apply_merges(buckets: Column) -> Column:
            def get_rank(left: Column, right: Column) -> Column:
                return buckets[left.bitwiseXOR(right)][left]

            short_word_ids = _encode_short_word(word_bytes, ids, get_rank, self._size)
            is_short = size(word_bytes) <= _MAX_SHORT_WORD_LENGTH
            return when(is_short, short_word_ids).otherwise(
                _encode_long_word(word_bytes, ids, get_rank)
            )

        return _let(rank_buckets, apply_merges)

    @cached_property
    def pieces(self) -> pa.Array:
        """Token bytes, indexed by token id."""
        tokens = {rank: token for token, rank in self._ranks.items()}
        return pa.array(map(tokens.get, range(self._size)), pa.binary())

    @cached_property
    def _shelves(self) -> list[dict[int, int]]:
        """Merge ranks, bucketed by the XOR of the two token ids and keyed by the left id.

        Spark map lookups are linear scans, so many small maps are much faster than one large map.
        """
        buckets: list[dict[int, int]] = [
            {} for _ in range(1 << self._size.bit_length())
        ]
        for token, rank in self._ranks.items():
            if len(token) > 1:
                left, right = map(self._ranks.get, self._last_merge(token))
                buckets[left ^ right][left] = rank
        return buckets

    def _last_merge(self, token: bytes) -> list[bytes]:
        """Return the pair that remains after applying lower-ranked merges to a token's bytes."""
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 2:
            ranks = [
                self._ranks.get(left + right, self._size)
                for left, right in pairwise(parts)
            ]
            idx = ranks.index(min(ranks))
            if ranks[idx] >= self._ranks[token]:
                raise ValueError(
                    f"no sequence of merges with rising ranks leads to {token!r}"
                )
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts


def encode_documents(
    docs: DataFrame,
    vocabulary: ByteBpe,
    with_decoded: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) into (doc_id, ids) rows, without special tokens.

    ``with_decoded`` adds the same column as ``decode_documents`` without transferring the ids again.

    Null or empty text produces no ids. Every row is encoded, including duplicates and rows with a
    null id. Merges of equal rank are applied left to right. Other columns are ignored, and empty
    input produces empty output.
    """
    blocks_df = tasks.map_texts(
        docs.select("doc_id", "text"),
        _dictionary_encode_words,
        "doc_ids array<long>, bounds array<long>, occurrences binary, words array<array<byte>>",
        block_bytes,
    )
    encoded_df = blocks_df.withColumn(
        "words", transform("words", vocabulary.encode_word)
    )
    return tasks.map_partitions(
        encoded_df,
        partial(_assemble_documents, vocabulary.pieces if with_decoded else None),
        "doc_id long, ids array<int>" + ", decoded binary" * with_decoded,
    )


def decode_documents(encoded_df: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Decode each (doc_id, ids) row into its doc_id and ``decoded`` bytes.

    The result is null if ``ids`` is null or contains a null. An out-of-range id raises an error.
    """
    pieces = vocabulary.pieces
    return tasks.map_batches(
        encoded_df.select("doc_id", "ids"),
        lambda batch: {
            "doc_id": batch["doc_id"],
            "decoded": _decode(pieces, batch["ids"]),
        },
        "doc_id long, decoded binary",
    )


def _decode(pieces: pa.Array, ids: pa.ListArray) -> pa.Array:
    counts = numbers(ids.value_lengths().fill_null(0))
    token_bytes = to_list_array(pieces.take(ids.flatten()), sizes_to_offsets(counts))
    return pc.if_else(ids.is_valid(), pc.binary_join(token_bytes, b""), None)


def _encode_short_word(
    steps: Column, ids: Column, get_rank: _RankLookup, sentinel_id: int
) -> Column:
    """Merge one pair per step, looking up ranks only for the two pairs containing the new token.

    Each cell packs a token id into its low 32 bits and the rank of its merge with the next token
    into its high 32 bits, so the first minimum cell is the next merge. ``sentinel_id`` means that
    no merge exists and also pads both ends of the word.
    """

    def pack_cell(left: Column, right: Column) -> Column:
        merge_rank = coalesce(get_rank(left, right), lit(sentinel_id))
        return shiftleft(merge_rank.cast("long"), 32).bitwiseOR(left)

    def unpack_id(cell: Column) -> Column:
        return cell.bitwiseAND(0xFFFFFFFF).cast("int")

    def replace_pair(cells: Column, pos: Column, new_id: Column) -> Column:
        new_cells = array(
            pack_cell(unpack_id(cells[pos - 2]), new_id),
            pack_cell(new_id, unpack_id(cells[pos + 1])),
        )
        return concat(
            F.slice(cells, 1, pos - 2),
            new_cells,
            F.slice(cells, pos + 2, _MAX_SHORT_WORD_LENGTH),
        )

    def merge_once(cells: Column, _: Column) -> Column:
        def apply_best_merge(min_cell: Column) -> Column:
            pos = array_position(cells, min_cell).cast("int")
            new_id = shiftright(min_cell, 32).cast("int")
            merged = _let(pos, lambda pos: replace_pair(cells, pos, new_id))
            return when(min_cell < sentinel_id << 32, merged).otherwise(cells)

        return _let(array_min(cells), apply_best_merge)

    padding = array(lit(sentinel_id))
    return aggregate(
        steps,
        _let(ids, lambda ids: zip_with(concat(padding, ids, padding), ids, pack_cell)),
        merge_once,
        lambda cells: transform(F.slice(cells, 2, size(cells) - 2), unpack_id),
    )


def _encode_long_word(steps: Column, ids: Column, get_rank: _RankLookup) -> Column:
    """Merge all occurrences of the lowest-ranked pair in each step."""

    def make_state(ids: Column, done: bool) -> Column:
        return struct(ids.alias("ids"), lit(done).alias("done"))

    def merge_once(ids: Column) -> Column:
        def apply_best_merge(ranks: Column) -> Column:
            return _let(
                array_min(ranks),
                lambda min_rank: when(
                    min_rank.isNull(), make_state(ids, True)
                ).otherwise(make_state(_merge_pairs(ids, ranks, min_rank), False)),
            )

        return _let(
            zip_with(ids, F.slice(ids, 2, size(ids)), get_rank), apply_best_merge
        )

    return aggregate(
        steps,
        make_state(ids, False),
        lambda acc, _: when(acc["done"], acc).otherwise(_let(acc["ids"], merge_once)),
        lambda acc: acc["ids"],
    )


def _merge_pairs(ids: Column, ranks: Column, min_rank: Column) -> Column:
    """Replace each pair of rank ``min_rank`` with its merged token, from left to right."""

    def apply_flags(flags: Column) -> Column:
        tokens = zip_with(
            ids,
            flags,
            lambda old_id, flag: when(flag == "1", min_rank).otherwise(old_id),
        )
        return F.filter(tokens, lambda _, idx: ~get(flags, idx - 1).eqNullSafe("1"))

    # Pairs overlap in a run of identical tokens, so only every other pair is merged.
    candidates = transform(
        ranks, lambda rank: when(rank == min_rank, "1").otherwise("0")
    )
    flags = split(replace(array_join(candidates, ","), lit("1,1"), lit("1,0")), ",")
    return _let(flags, apply_flags)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, since Spark does not reuse subexpressions in lambdas."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def _literal(value: list, schema: str) -> Column:
    """Build a large literal from JSON, which Spark parses once during constant folding."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), schema)


def _dictionary_encode_words(block: pa.RecordBatch) -> Columns:
    spaced_words = split_spaced_words(block["text"])
    pretokens = _pretokenize(spaced_words.vocabulary)
    words = pretokens.flatten().dictionary_encode()
    pretoken_ids = to_list_array(
        words.indices, sizes_to_offsets(numbers(pretokens.value_lengths()))
    )
    expanded = [
        spaced_words.part(chunk).expanded(pretoken_ids)
        for chunk in slices_by_size(spaced_words.counts, WORDS_PER_CHUNK)
    ]
    doc_offsets = sizes_to_offsets(
        np.concatenate([np.diff(offsets) for _, offsets in expanded])
    )
    data, word_offsets = text_bytes(words.dictionary)
    return {
        "doc_ids": _as_single_list(block["doc_id"]),
        "bounds": _as_single_list(doc_offsets),
        "occurrences": [b"".join(ids for ids, _ in expanded)],
        "words": _as_single_list(to_list_array(data.view(np.int8), word_offsets)),
    }


def _pretokenize(texts: pa.Array) -> pa.ListArray:
    find_all = regex.compile(SPLIT_PATTERN).findall
    list_type = pa.list_(pa.string())
    matches = [
        pa.array(
            [find_all(text) for text in texts[start : start + 8192].to_pylist()],
            list_type,
        )
        for start in range(0, len(texts), 8192)
    ]
    return pa.chunked_array(matches, list_type).combine_chunks()


def _assemble_documents(pieces: pa.Array | None, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for doc_ids, doc_offsets, occurrences, encodings in zip(*batch.columns):
            word_indices = np.frombuffer(occurrences.as_buffer(), np.int32)
            words = Words(encodings.values, word_indices, numbers(doc_offsets.values))
            for chunk in slices_by_size(words.counts, WORDS_PER_CHUNK):
                ids = to_list_array(*words.part(chunk).expanded(encodings.values))
                decoded = None if pieces is None else _decode(pieces, ids)
                yield {"doc_id": doc_ids.values[chunk], "ids": ids, "decoded": decoded}


def _as_single_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    return to_list_array(values, np.array([0, len(values)]))
