"""Vectorized fuzzy matching of words against a trie of terms, using Levenshtein automata.

Each word defines an automaton that accepts strings within a few edits of it. Its state is one
bitmask per edit count, where bit ``i`` means the first ``i`` characters have been consumed. All
automata traverse the trie breadth-first, pruning a branch as soon as its state is empty.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.arrays import sizes_to_offsets, numbers, segment_ids, concat_ranges

MAX_EDITS = 2
MAX_TERM_LENGTH = 28

_STATES_PER_BATCH = 1 << 17


def allowed_edits(term: str) -> int:
    """Return a term's edit limit, which is lower for short terms to avoid matching ordinary words."""
    return (len(term) >= 5) + (len(term) >= 8)


class Lexicon:
    """A trie of distinct terms of 1 to 28 characters. Distance ties resolve to the earlier term."""

    def __init__(self, terms: Sequence[str]) -> None:
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"terms must have 1 to {MAX_TERM_LENGTH} characters")
        self.terms = tuple(terms)
        # Sort by length, then lexicographically, so each node's children are contiguous.
        prefixes = {term[:end] for term in terms for end in range(len(term) + 1)} | {""}
        paths = sorted(prefixes, key=lambda path: (len(path), path))
        node_ids = {path: node for node, path in enumerate(paths)}
        self._alphabet = np.array(sorted({0, *map(ord, "".join(terms))}), np.uint32)
        self._letter = np.searchsorted(
            self._alphabet, [ord(path[-1:] or "\0") for path in paths]
        )
        parents = np.array([node_ids[path[:-1]] for path in paths[1:]], np.int64)
        self._children = np.bincount(parents, minlength=len(paths))
        self._first_child = sizes_to_offsets(self._children)[:-1] + 1
        self._width = np.bincount([len(path) for path in paths])[: MAX_EDITS + 2].max()

        # Per node: the term ending there, plus its subtree's edit and length bounds for pruning.
        self._term = np.full(len(paths), -1)
        self._own_edits, self._edits, self._longest = np.zeros((3, len(paths)), np.int8)
        self._shortest = np.full(len(paths), MAX_TERM_LENGTH, np.int8)
        for term_idx, term in enumerate(terms):
            edits, path = allowed_edits(term), [
                node_ids[term[:end]] for end in range(len(term) + 1)
            ]
            self._term[path[-1]], self._own_edits[path[-1]] = term_idx, edits
            self._edits[path] = np.maximum(self._edits[path], edits)
            self._shortest[path] = np.minimum(self._shortest[path], len(term) - edits)
            self._longest[path] = np.maximum(self._longest[path], len(term) + edits)

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index and edit distance, or -1 for both if unmatched."""
        lengths = numbers(pc.utf8_length(words))
        candidates = np.flatnonzero(
            (lengths >= self._shortest[0]) & (lengths <= self._longest[0])
        )
        num_terms = max(len(self.terms), 1)
        unmatched_score = (MAX_EDITS + 1) * num_terms
        best_scores = np.full(len(words), unmatched_score)
        batch_size = max(1, _STATES_PER_BATCH // max(self._width, len(self._alphabet)))
        for start in range(0, len(candidates), batch_size):
            batch = candidates[start : start + batch_size]
            for word_idx, term_idx, distance in self._walk(words.take(batch)):
                np.minimum.at(
                    best_scores, batch[word_idx], distance * num_terms + term_idx
                )
        distance, term_idx = np.where(
            best_scores < unmatched_score, np.divmod(best_scores, num_terms), -1
        )
        return term_idx, distance

    def _walk(self, words: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the word indices, term indices and distances of the matches at each trie level."""
        lengths = numbers(pc.utf8_length(words)).astype(np.uint8)
        masks = self._letter_masks(words)
        accept_masks = np.uint32(1) << lengths
        word_idx, node = np.arange(len(words)), np.zeros(len(words), np.int64)
        states = [
            np.full(len(words), (2 << n) - 1, np.uint32) for n in range(MAX_EDITS + 1)
        ]
        while len(word_idx):
            parent = segment_ids(self._children[node])
            word_idx, node = word_idx[parent], concat_ranges(
                self._first_child[node], self._children[node]
            )
            states = _advance_states(
                [state[parent] for state in states], masks[word_idx, self._letter[node]]
            )

            length = lengths[word_idx]
            active = np.flatnonzero(
                (np.choose(self._edits[node], states) != 0)
                & (length >= self._shortest[node])
                & (length <= self._longest[node])
            )
            word_idx, node, states = (
                word_idx[active],
                node[active],
                [state[active] for state in states],
            )

            terminals = np.flatnonzero(self._term[node] >= 0)
            distance = sum(
                (state[terminals] & accept_masks[word_idx[terminals]]) == 0
                for state in states
            )
            is_match = distance <= self._own_edits[node[terminals]]
            yield word_idx[terminals[is_match]], self._term[
                node[terminals[is_match]]
            ], distance[is_match]

    def _letter_masks(self, words: pa.Array) -> np.ndarray:
        """Build a bitmask of each alphabet letter's positions in each word, starting at bit 1."""
        code_points = numbers(words).astype(str).view(np.uint32).reshape(len(words), -1)
        letters = np.searchsorted(self._alphabet, code_points, "right") - 1
        letters[self._alphabet[letters] != code_points] = 0
        masks = np.zeros((len(words), len(self._alphabet)), np.uint32)
        for position, column in enumerate(letters.T):
            masks[np.arange(len(words)), column] |= np.uint32(2 << position)
        return masks


def _advance_states(
    states: list[np.ndarray], match_mask: np.ndarray
) -> list[np.ndarray]:
    """Consume one term character, applying match, insertion, substitution and deletion transitions."""
    next_states = [states[0] << 1 & match_mask]
    for fewer_edits_state, state in zip(states, states[1:]):
        next_states.append(
            state << 1 & match_mask
            | fewer_edits_state
            | (fewer_edits_state | next_states[-1]) << 1
        )
    return next_states
