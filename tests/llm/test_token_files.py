"""Tests for per-document token counts in flat binary token files."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from starcast.llm import token_files
from starcast.llm.token_files import count_tokens, write_token_files
from starcast.llm.tokenizing import Encoder, tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows

END = 50256


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder.from_file(
        spark, tokenizer_file("byte_bpe_50k.json"), END, special_as_text=True
    )


@pytest.mark.parametrize("token_bytes, block_tokens", [(2, 1), (4, 7), (2, 10_000)])
def test_counts_tokens_of_documents_spanning_block_boundaries(
    spark, tmp_path, monkeypatch, token_bytes, block_tokens
):
    monkeypatch.setattr(token_files, "STRETCH_BLOCKS", 3)
    # When adjacent, these two regular token IDs contain the bytes of END at an odd byte offset.
    filler_ids = [(END & 0xFF) << 8, END >> 8]
    file_specs = {
        "a.bin": ([0, 0, 6, 7, 200, 1, 13], 0),
        "b c.bin": ([5], 30),
        "d.bin": ([], 9),
    }
    expected = []
    for filename, (lengths, n_trailing) in file_specs.items():
        ids = []
        for ordinal, length in enumerate(lengths):
            expected.append((filename, ordinal, len(ids), length, True))
            ids += [*np.resize(filler_ids, length), END]
        if n_trailing:
            expected.append((filename, len(lengths), len(ids), n_trailing, False))
        np.array(ids + [3] * n_trailing, f"<u{token_bytes}").tofile(tmp_path / filename)
    (tmp_path / "empty.bin").touch()
    counts_df = count_tokens(
        spark, str(tmp_path), END, token_bytes, block_tokens=block_tokens
    )
    assert_same_rows(counts_df.collect(), expected)


def test_token_counts_of_written_documents_match_tokenizer(spark, tmp_path, encoder):
    texts = [
        *EDGE_CASE_TEXTS,
        "many words " * 150_000,
        *(generate_text(n, 10 * n) for n in range(20)),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    output_dir = f"{tmp_path}/tokens"
    manifest_df = write_token_files(
        documents(spark, rows), output_dir, encoder, file_tokens=1000
    )
    counts_df = count_tokens(spark, output_dir, END, block_tokens=5000).join(
        manifest_df, ["file", "ordinal"]
    )

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = [
        (doc_id, len(tokenizer.encode(text or "").ids)) for doc_id, text in rows
    ]
    assert_same_rows(counts_df.select("doc_id", "n_tokens").collect(), expected)
    assert len(list((tmp_path / "tokens").glob("*.bin"))) == 4
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), output_dir, encoder)


def test_empty_input_returns_no_rows(spark, tmp_path, encoder):
    assert (
        write_token_files(documents(spark, []), f"{tmp_path}/tokens", encoder).collect()
        == []
    )
    assert count_tokens(spark, f"{tmp_path}/tokens", END).collect() == []


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"\x01\x00\x02")
    with pytest.raises(Exception, match="cut.bin ends in the middle of a token"):
        count_tokens(spark, str(tmp_path), END)
