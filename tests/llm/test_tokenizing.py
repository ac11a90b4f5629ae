"""Tests that encoding each distinct word once gives the same token IDs as encoding whole texts."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from starcast.llm.tokenizing import Encoder, tokenizer_file

TEXT_FRAGMENTS = [
    *"aZé1.'  \n\t\x1c\x85\u00a0\u2003\u3000\u0301Σİ東🙂",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(spark, request):
    path = tokenizer_file(request.param)
    return Encoder.from_file(spark, path, end_id=1), Tokenizer.from_file(path)


@given(texts=TEXTS)
@settings(deadline=None, database=None, max_examples=300)
def test_token_ids_match_reference_tokenizer(both, texts):
    encoder, tokenizer = both
    [(_, ids, offsets)] = encoder.encode([pa.record_batch({"text": texts})])
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


def test_rejects_tokenizer_that_does_not_encode_words_independently(spark, tmp_path):
    Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).save(f"{tmp_path}/whole.json")
    with pytest.raises(ValueError, match="independently"):
        Encoder.from_file(spark, f"{tmp_path}/whole.json", end_id=1)
