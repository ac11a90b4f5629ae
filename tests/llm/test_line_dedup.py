"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import line_linking, linking
from starcast.llm.edit_distance import edit_distance, is_within_distance
from starcast.llm.line_dedup import (
    DEFAULT_MATCHING,
    LineMatching,
    _LineIndex,
    normalise_lines,
    remove_repeated_lines,
    simhash_blocks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    levenshtein,
    generate_text,
    find_component_roots,
)
from tests.support import assert_same_rows


def add_typo(line, seed):
    pos = random.Random(seed).randrange(len(line))
    return f"{line[:pos]}é{line[pos + 1 :]}"


def reworded(line, changes):
    words = line.split()
    for pos in random.Random(line).sample(range(len(words)), changes):
        words[pos] = generate_text(f"{line} {pos}", 1)
    return " ".join(words)


def misspelled(line, changes):
    words = line.split()
    for pos in random.Random(line).sample(range(len(words)), changes):
        words[pos] = add_typo(words[pos], pos)
    return " ".join(words)


def blocks(lines, matching=DEFAULT_MATCHING):
    return simhash_blocks(normalise_lines(pa.array(lines))[2], matching).view(np.uint32)


def brute_force_dedup(rows):
    lines = {
        (n, pos): line for n, text in rows for pos, line in enumerate(text.split("\n"))
    }
    normalised = normalise_lines(pa.array(lines.values()))[1].to_pylist()
    non_empty_lines = [entry for entry in zip(lines, normalised) if entry[1]]
    links = [
        (a, b)
        for (a, first), (b, second) in combinations(non_empty_lines, 2)
        if edit_distance(first, second) <= 0.15 * max(len(first), len(second))
    ]
    roots = find_component_roots(lines, links)
    for doc_id, _ in rows:
        retained_lines = [
            line
            for key, line in lines.items()
            if key[0] == doc_id and roots[key] == key
        ]
        yield doc_id, "\n".join(retained_lines)


@given(st.text("aé ", max_size=80), st.text("aé ", max_size=80))
@settings(deadline=None, database=None)
def test_edit_distance_matches_reference_levenshtein(first, second):
    distance = levenshtein(first, second)
    assert edit_distance(first, second) == distance
    assert is_within_distance(first, second, distance) and not is_within_distance(
        first, second, distance - 1
    )


@pytest.mark.parametrize(("words", "share"), [(10, 0.7), (20, 0.9), (80, 0.99)])
def test_simhash_blocks_collide_for_most_typos_but_not_unrelated_lines(words, share):
    lines = [generate_text(n, words) for n in range(300)]
    original_blocks = blocks(lines)
    edited_blocks = blocks([add_typo(line, line) for line in lines])
    assert (original_blocks == edited_blocks).any(axis=1).mean() > share
    assert not (original_blocks[1:] == edited_blocks[:-1]).any()


@pytest.mark.parametrize(("split", "changes"), [((5, 3), 1), ((6, 1), 2)])
def test_at_least_one_block_matches_when_changes_are_within_split_limit(split, changes):
    lines = [generate_text(n, 120) for n in range(500)]
    matching = LineMatching(splits=(split,))
    edited_blocks = blocks([reworded(line, changes) for line in lines], matching)
    assert (blocks(lines, matching) == edited_blocks).any(axis=1).all()


def test_lines_sharing_only_short_words_have_no_block_collisions():
    for block in blocks([f"of the {generate_text(n, 6)} in a" for n in range(1000)]).T:
        assert len(set(block)) == len(block)


def test_dedup_of_single_word_changes_matches_brute_force(spark):
    lines = [generate_text(n, 20 + n) for n in range(40)]
    lines += [reworded(line, 1) for line in lines] + [
        reworded(line, 18) for line in lines
    ]
    links = [
        (a, b)
        for (a, first), (b, second) in combinations(enumerate(lines), 2)
        if edit_distance(first, second) <= 0.15 * max(len(first), len(second))
    ]
    roots = find_component_roots(range(len(lines)), links)
    result = remove_repeated_lines(documents(spark, enumerate(lines))).select(
        "doc_id", "text"
    )
    assert len(links) == 40
    assert_same_rows(
        result.collect(), [(n, line * (roots[n] == n)) for n, line in enumerate(lines)]
    )


def test_deduplicates_long_lines_with_many_edits_and_short_lines_with_one(spark):
    # The lines and their edits are synthetic.
    cases = [(reworded, 100, 10), (reworded, 200, 20), (reworded, 200, 28)]
    cases += [(misspelled, 60, 10), (misspelled, 300, 150), (misspelled, 6, 1)]
    rows, expected = [], []
    for n, (apply_edits, n_words, changes) in enumerate(cases * 20):
        line = generate_text(n, n_words)
        edited = apply_edits(line, changes)
        is_similar = edit_distance(line, edited) <= 0.15 * max(len(line), len(edited))
        rows += [(2 * n, line), (2 * n + 1, edited)]
        expected += [(2 * n, line), (2 * n + 1, "" if is_similar else edited)]
    result = remove_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("length", [20, 100, 2000])
def test_candidate_filter_accepts_max_edits_spread_evenly(length):
    # The line and its edits are synthetic.
    line = generate_text("screen", length)[:length]
    edited = "".join(
        "é" if pos % 20 in (3, 10, 16) else char for pos, char in enumerate(line)
    ).encode()
    unrelated = generate_text("other", length)[:length]
    index = _LineIndex(DEFAULT_MATCHING, {}, [unrelated.encode(), line.encode()])
    assert index.candidates(edited).tolist() == [1]
    assert index.confirms(1, edited)


def test_candidate_filter_accepts_lines_shifted_by_insertions_or_deletions():
    # The lines and their edits are synthetic.
    lines = [
        "".join(random.Random(n).choices("abcdefgé日本 ", k=10 + 3 * n))
        for n in range(200)
    ]
    index = _LineIndex(DEFAULT_MATCHING, {}, [line.encode() for line in lines])
    for position, line in enumerate(lines):
        n_deleted, n_inserted = int(0.15 * len(line)), int(0.15 / 0.85 * len(line))
        with_deletions = "".join(
            char for i, char in enumerate(line) if i % 4 or i >= 4 * n_deleted
        )
        with_insertions = "".join(
            char + "#" * (i % 4 == 1 and i < 4 * n_inserted)
            for i, char in enumerate(line)
        )
        for edited in (
            line[n_deleted:],
            line[:-n_deleted],
            "#" * n_inserted + line,
            with_deletions,
            with_insertions,
        ):
            assert position in index.candidates(edited.encode())


def test_partitioned_verification_finds_all_duplicates_with_common_prefix(
    spark, monkeypatch
):
    # The lines and their edits are synthetic.
    monkeypatch.setattr(line_linking, "MIN_SHUFFLED_BYTES", 12_000)
    monkeypatch.setattr(linking, "STREAMED_ITEMS", 50)
    suffixes = [generate_text(n, 8 + n % 9) for n in range(60)]
    suffixes += [misspelled(suffix, len(suffix.split())) for suffix in suffixes[:30]]
    rows = [
        (n, f"{generate_text('phrase', 8)} {suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    result = (
        remove_repeated_lines(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert_same_rows(result, brute_force_dedup(rows))
    assert sum(not text for _, text in result) == 30


def test_keeps_one_line_per_connected_component(spark):
    chain = [generate_text("chain", 100)]
    for step in range(40):
        chain.append(add_typo(chain[-1], step))
    banner = generate_text("banner", 60)
    reordered = " ".join(reversed(banner.split()))
    rows = [
        (
            n,
            "\n".join(
                [
                    generate_text(n, 12),
                    add_typo(banner, n),
                    chain[n % 41],
                    "",
                    reordered * (n > 77),
                ]
            ),
        )
        for n in range(80)
    ]
    result = (
        remove_repeated_lines(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert_same_rows(result, brute_force_dedup(rows))
    retained_lines = [
        line for _, text in result for line in text.split("\n") if len(line) > 200
    ]
    assert retained_lines.count(reordered) == 1
    assert len(retained_lines) < 30


def test_handles_edge_case_rows_and_lines_equal_after_normalisation(spark):
    long_text = generate_text("long", 30_000)
    rows = [
        (
            2,
            "Copyright 2019, Example Ltd.\r\nshort\nfirst own line",
            "first own line",
            3,
            2,
        ),
        (1, "COPYRIGHT «2024» — example   ltd\nshort", None, 2, 0),
        (1, "COPYRIGHT «2024» — example   ltd\nshort", None, 2, 0),
        (3, "said twice here\nsaid twice here!\n", "said twice here\n", 3, 1),
        (3, "another text\nunder the same id", None, 2, 0),
        (4, "said twice here", "", 1, 1),
        (None, "said twice here", None, 1, 0),
        (5, long_text, None, 1, 0),
        (6, add_typo(long_text, 0), "", 1, 1),
    ]
    for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10):
        rows.append((doc_id, text, None, text.count("\n") + 1 if text else 0, 0))
    docs_df = documents(spark, rows)
    result = remove_repeated_lines(docs_df)
    assert result.columns == [*docs_df.columns, "n_lines"]
    assert_same_rows(
        result.select("doc_id", "text", "n_lines", "n_removed", "lines").collect(),
        [
            (n, text if deduped is None else deduped, *counts, "extra")
            for n, text, deduped, *counts in rows
        ],
    )


def test_deduplicates_short_lines_and_keeps_lines_without_words(spark):
    rows = [
        (1, "Menu.\nx\nPage 1\n\n---\nmenu", "Menu.\nx\nPage 1\n\n---", 1),
        (2, "MENU\nMenus\n\n---\nX!\npage 2", "Menus\n\n---", 3),
    ]
    result = remove_repeated_lines(documents(spark, rows)).select(
        "doc_id", "text", "n_removed"
    )
    assert_same_rows(
        result.collect(), [(n, deduped, n_removed) for n, _, deduped, n_removed in rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_result_can_be_filtered_when_document_has_many_lines(spark):
    expected = "said twice here\nshort" + "\n-----" * 200_000
    text = expected + "\nshort" * 200_000 + "\nsaid twice here"
    result = remove_repeated_lines(documents(spark, [(1, text)]))
    assert result.filter("text != ''").first().text == expected
