"""Tokenize text with a ``tokenizers`` file, encoding each distinct word once per block."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starcast.llm.arrays import sizes_to_offsets, to_list_array, numbers, slices_by_size
from starcast.llm.tasks import Batches, split_text_batches
from starcast.llm.words import split_spaced_words

# Words are deduplicated per block of text, then expanded to token ids one chunk at a time.
BLOCK_BYTES = 32 << 20
WORDS_PER_CHUNK = 1 << 18

_PROBE_TEXT = "One two,  three's\n\nfour\t5   é. "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoder:
    """Encodes documents as token ids followed by ``end_id``.

    The tokenizer definition is broadcast, so executors do not need a copy of the file.
    """

    definition: Broadcast
    end_id: int
    special_as_text: bool

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, end_id: int, special_as_text: bool = False
    ) -> "Encoder":
        """Load a tokenizer file. With ``special_as_text``, special tokens encode as plain text."""
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(definition, special_as_text)
        words = split_spaced_words(pa.array([_PROBE_TEXT]))
        ids, _ = words.expanded(_encode_words(tokenizer, words.vocabulary, at_once=1))
        if ids.tolist() != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids:
            raise ValueError(
                f"the tokenizer in {path} does not encode words independently"
            )
        return cls(spark.sparkContext.broadcast(definition), end_id, special_as_text)

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize ``text`` and yield (batch, flat token ids, per-text offsets) in input order.

        Null text is treated as empty and encodes to just the end id.
        """
        tokenizer = _load_tokenizer(self.definition.value, self.special_as_text)
        for block in split_text_batches(batches, BLOCK_BYTES):
            words = split_spaced_words(block["text"])
            encodings = _encode_words(tokenizer, words.vocabulary)
            for row_slice in slices_by_size(words.counts, WORDS_PER_CHUNK):
                ids, offsets = words.part(row_slice).expanded(encodings)
                terminated_ids = np.insert(ids, offsets[1:], self.end_id)
                yield block[row_slice], terminated_ids, offsets + np.arange(
                    len(offsets)
                )


@lru_cache(maxsize=2)
def _load_tokenizer(definition: str, special_as_text: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array, at_once: int = 64
) -> pa.ListArray:
    """Return the token ids of each word from ``split_spaced_words``.

    Words are concatenated into batches because per-call overhead exceeds the cost of one word.
    """
    joins_previous = numbers(pc.ascii_is_space(pc.utf8_slice_codeunits(words, 0, 1)))
    joins_previous[1:] &= ~numbers(
        pc.utf8_is_space(pc.utf8_slice_codeunits(words, -1))
    )[:-1]
    joins_previous[::at_once] = False
    batch_offsets = np.append(np.flatnonzero(~joins_previous), len(words))
    word_starts = sizes_to_offsets(numbers(pc.utf8_length(words)))

    ids = [np.empty(0, np.int32)]
    counts = [np.empty(0, np.int64)]
    for batch_start, batch_end in pairwise(batch_offsets.tolist()):
        encoding = tokenizer.encode(
            "".join(numbers(words[batch_start:batch_end])), add_special_tokens=False
        )
        token_starts = [start for start, _ in encoding.offsets]
        word_offsets = (
            word_starts[batch_start : batch_end + 1] - word_starts[batch_start]
        )
        # A trailing whitespace token may be reported as starting at the end of the text.
        word_offsets[-1] += 1
        ids.append(np.array(encoding.ids, np.int32))
        counts.append(np.diff(np.searchsorted(token_starts, word_offsets)))
    return to_list_array(np.concatenate(ids), sizes_to_offsets(np.concatenate(counts)))
