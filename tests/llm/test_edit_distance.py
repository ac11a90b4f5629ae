"""Tests for batched edit distance checks."""

import random
from functools import partial

import pyarrow as pa
import pytest

from starcast.llm import edit_distance, line_linking
from starcast.llm.line_dedup import DEFAULT_MATCHING, _LineIndex
from tests.llm.corpus import levenshtein, generate_text


@pytest.mark.parametrize("tolerance", [0, 0.15, 0.4, 1])
def test_batched_tolerance_check_matches_reference_levenshtein(tolerance):
    # The strings and their edits are synthetic.
    rng, pairs = random.Random(1), [("", ""), ("", "a"), ("\0a", "a\0")]
    for _ in range(400):
        original = edited = "".join(rng.choices("ab é日\0😀", k=rng.randrange(1, 70)))
        for _ in range(rng.randrange(2 + len(original) // 2)):
            pos = rng.randrange(len(edited) + 1)
            inserted = rng.choice(["", "a", "日", "ba"])
            edited = edited[:pos] + inserted + edited[pos + rng.randrange(3) :]
        pairs += [(original, edited), (original, original[3:] + "bbb")]
    expected = [levenshtein(*pair) <= tolerance * max(map(len, pair)) for pair in pairs]
    assert edit_distance.are_within_tolerance(pairs, tolerance) == expected


def test_links_lines_with_many_typos_without_per_pair_edit_distance(monkeypatch):
    # The lines and their edits are synthetic.
    monkeypatch.delattr(edit_distance, "edit_distance")
    lines = [generate_text(n, 60) for n in range(30)]
    lines += [
        "".join(char if pos % 8 else "é" for pos, char in enumerate(line))
        for line in lines
    ]
    tile_columns = {"tile": [0] * 60, "held": [True] * 60, "streamed": [True] * 60}
    tile = pa.record_batch({**tile_columns, "label": list(range(60)), "text": lines})
    build_index = partial(_LineIndex, DEFAULT_MATCHING, {})
    links = line_linking._find_spanning_links(
        DEFAULT_MATCHING.tolerance, build_index, tile
    )
    assert sorted(map(sorted, links)) == [[n, n + 30] for n in range(30)]
