"""Vectorized fuzzy matching of words against a lexicon, using a trie and bit-parallel Levenshtein automata."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthmill.llm.batches import to_code_points, concat_ranges

# The automaton states for each edit count must fit in a 64-bit mask.
MAX_WORD_LENGTH = 62
# Trailing wildcard: at the end of a term, it matches any suffix.
STEM_MARKER = "-"

_STATES_PER_BATCH = 1 << 19


class FuzzyMatches(NamedTuple):
    word: np.ndarray
    term: np.ndarray
    distance: np.ndarray


class LexiconTrie:
    """A trie of terms, each with its own maximum edit distance. Nodes are numbered in breadth-first order."""

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]):
        if any(
            len(term) + edits > MAX_WORD_LENGTH for term, edits in zip(terms, max_edits)
        ):
            raise ValueError(
                f"A term and its edits may come to {MAX_WORD_LENGTH} characters at most."
            )
        prefixes = {term[:length] for term in terms for length in range(len(term) + 1)}
        nodes = sorted(prefixes | {""}, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: index for index, prefix in enumerate(nodes)}
        self.alphabet, self.symbol = np.unique(
            [0, *(ord(node[-1]) for node in nodes[1:])], return_inverse=True
        )
        self.children = np.bincount(
            [node_ids[node[:-1]] for node in nodes[1:]], minlength=len(nodes)
        )
        self.first_child = 1 + np.cumsum(self.children) - self.children
        self.is_ending = np.isin(
            nodes, [term for term in terms if term.endswith(STEM_MARKER)]
        ) & (self.children == 0)
        self.widest_level = np.bincount([len(node) for node in nodes]).max()

        self.tolerance = np.array(max_edits, np.int64)
        self.term = np.full(len(nodes), -1)
        # Pruning bounds for each node's subtree: the maximum edit distance and a bitmask of matchable word lengths.
        self.edits_below = np.zeros(len(nodes), np.int64)
        self.lengths_below = np.zeros(len(nodes), np.int64)
        for index, (term, edits) in enumerate(zip(terms, max_edits)):
            path = [node_ids[term[:length]] for length in range(len(term) + 1)]
            self.term[path[-1]] = index
            self.edits_below[path] = np.maximum(self.edits_below[path], edits)
            is_stem = bool(self.is_ending[path[-1]])
            max_length = MAX_WORD_LENGTH if is_stem else len(term) + edits
            self.lengths_below[path] |= (2 << max_length) - (
                1 << max(len(term) - is_stem - edits, 0)
            )

    def matches(self, words: pa.Array) -> FuzzyMatches:
        """Return all (word, term) pairs whose Levenshtein distance is within the term's limit."""
        # Truncation is safe: only a stem can match a longer word, and it matches before the automaton's last position.
        is_truncated = pc.utf8_length(words).to_numpy() > MAX_WORD_LENGTH
        words = pc.utf8_slice_codeunits(words, 0, MAX_WORD_LENGTH)
        candidates = np.flatnonzero(
            self.lengths_below[0] >> pc.utf8_length(words).to_numpy() & 1
        )
        batch_size = max(
            1,
            _STATES_PER_BATCH // max(len(self.alphabet), min(self.widest_level, 2048)),
        )
        results = [np.empty((3, 0), np.int64)]
        for start in range(0, len(candidates), batch_size):
            batch = candidates[start : start + batch_size]
            results += [
                np.stack([batch[word], term, edits])
                for word, term, edits in self._intersect(words.take(batch))
            ]
        word, term, _ = results = np.concatenate(results, axis=1)
        return FuzzyMatches(
            *results[:, ~is_truncated[word] | np.isin(term, self.term[self.is_ending])]
        )

    def _intersect(self, words: pa.Array) -> Iterator[FuzzyMatches]:
        """Intersect each word's automaton with the trie breadth-first, pruning (word, node) pairs that cannot match.

        Bit j of `states[e]` is set if the node's prefix is within e edits of the word's first j characters.
        """
        code_points, lengths = to_code_points(words)
        symbol = np.searchsorted(self.alphabet, code_points, side="right") - 1
        in_alphabet = self.alphabet[symbol] == code_points
        word_index = np.repeat(np.arange(len(words)), lengths)
        position_masks = np.zeros((len(words), len(self.alphabet)), np.int64)
        np.add.at(
            position_masks.ravel(),
            (word_index * len(self.alphabet) + symbol)[in_alphabet],
            2 << concat_ranges(0, lengths)[in_alphabet],
        )

        word, node = np.arange(len(words)), np.zeros(len(words), np.int64)
        accept_mask = 1 << lengths.astype(np.int64)
        states = [
            np.full(len(words), (2 << edits) - 1)
            for edits in range(self.edits_below[0] + 1)
        ]
        while len(word):
            parent = np.repeat(np.arange(len(word)), self.children[node])
            node = concat_ranges(self.first_child[node], self.children[node])
            length_matches = np.flatnonzero(
                self.lengths_below[node] & accept_mask[word][parent]
            )
            parent, node = parent[length_matches], node[length_matches]
            word = word[parent]

            match_mask = position_masks[word, self.symbol[node]]
            prev_states = [state[parent] for state in states]
            states = [prev_states[0] << 1 & match_mask]
            for fewer_edits, same_edits in zip(prev_states, prev_states[1:]):
                states.append(
                    same_edits << 1 & match_mask
                    | fewer_edits
                    | (fewer_edits | states[-1]) << 1
                )
            # A wildcard consumes the rest of the word at no cost, so set every bit from the lowest set bit upward.
            wildcards = np.flatnonzero(self.is_ending[node])
            for state, prev_state in zip(states, prev_states):
                state[wildcards] = -(prev_state[wildcards] & -prev_state[wildcards])

            active = np.flatnonzero(
                np.stack(states)[self.edits_below[node], np.arange(len(node))]
            )
            word, node, states = (
                word[active],
                node[active],
                [state[active] for state in states],
            )
            terminals = np.flatnonzero(self.term[node] >= 0)
            term = self.term[node[terminals]]
            distance = sum(
                state[terminals] & accept_mask[word[terminals]] == 0 for state in states
            )
            is_match = distance <= self.tolerance[term]
            yield FuzzyMatches(
                word[terminals][is_match], term[is_match], distance[is_match]
            )
