"""Build a word-level suffix automaton for a shard of texts, and compute matching statistics against it.

Based on Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985).
"""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

from hireloom.llm.arrays import lengths_to_offsets, owners, find_indices

# Each word and each text separator adds at most one symbol, two states and three edges to an automaton.
BYTES_PER_WORD = 8 + 2 * 16 + 3 * 12


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts every word-level substring of the texts it was built from.

    A word's symbol is its index in `vocabulary`. `edges` is sorted and packs the source state in the
    high 32 bits and the symbol in the low 32 bits; `targets` holds the destination states. Each state
    has a suffix link (`links`), the length of its longest substring (`lengths`), and the smallest id
    of a document containing its substrings (`first_holders`).
    """

    vocabulary: np.ndarray
    edges: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    first_holders: np.ndarray

    @classmethod
    def of(
        cls, word_hashes: np.ndarray, n_words: np.ndarray, doc_ids: np.ndarray
    ) -> "SuffixAutomaton":
        """Build the automaton for one or more texts of `n_words` words each. `doc_ids` must be ascending."""
        encoded = pa.array(word_hashes).dictionary_encode()
        # End each text with an out-of-vocabulary separator so that no match crosses into the next text.
        symbols = np.insert(
            encoded.indices.to_numpy(), np.cumsum(n_words), len(encoded.dictionary)
        )
        transitions, links, lengths, first_end_positions = _build_states(
            symbols.tolist()
        )
        edges = owners(
            np.fromiter(map(len, transitions), np.int64)
        ) << 32 | np.fromiter(chain.from_iterable(transitions), np.int64)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        order = np.argsort(edges)
        return cls(
            encoded.dictionary.to_numpy(),
            edges[order],
            targets[order],
            np.array([0, *links[1:]], np.int32),
            np.array(lengths, np.int32),
            np.repeat(doc_ids, n_words + 1)[first_end_positions],
        )

    def matching_statistics(
        self, word_hashes: np.ndarray, n_words: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """For each word, return the length of the longest substring ending there that occurs in a document with a smaller id.

        The loop is vectorised across texts. In each iteration, a text either consumes its next word or
        shortens its match by following a suffix link, so there are at most twice as many iterations as
        words in the longest text.
        """
        symbols = find_indices(self.vocabulary, word_hashes)
        offsets = lengths_to_offsets(n_words)
        match_lengths = np.zeros(len(word_hashes), np.int64)
        position, end = offsets[:-1], offsets[1:]
        state, length = np.zeros((2, len(n_words)), np.int64)
        while (is_active := position < end).any():
            position, end, state, length, doc_ids = (
                arr[is_active] for arr in (position, end, state, length, doc_ids)
            )
            edge_key = state << 32 | symbols[position]
            edge_idx = np.searchsorted(self.edges[:-1], edge_key)
            target = self.targets[edge_idx]
            can_extend = (self.edges[edge_idx] == edge_key) & (
                self.first_holders[target] < doc_ids
            )
            is_consumed = can_extend | (state == 0)
            state = np.where(can_extend, target, self.links[state]).astype(np.int64)
            match_lengths[position] = length = np.where(
                can_extend, length + 1, self.lengths[state]
            )
            position += is_consumed
        return match_lengths


def _build_states(
    symbols: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Run the online construction and return each state's transitions, suffix link, length and first end position."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    first_end_positions = [0]
    last_state = 0
    for position, symbol in enumerate(symbols):
        state, last_state = last_state, len(transitions)
        transitions.append({})
        links.append(0)
        lengths.append(position + 1)
        first_end_positions.append(position)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last_state
            state = links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if lengths[target] == lengths[state] + 1:
            links[last_state] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        first_end_positions.append(first_end_positions[target])
        links[target] = links[last_state] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = links[state]
    return transitions, links, lengths, first_end_positions
