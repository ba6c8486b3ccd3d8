"""A suffix automaton laid out for vectorized NumPy matching of thousands of texts at once."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Terminates a text and pads its last block. This byte never occurs in UTF-8.
PADDING = 0xFF

# Blocks are parsed in parallel. Neither size affects the results.
_BLOCK_BYTES, _RUN_UP_BYTES = 512, 96


def to_padded_blocks(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix of padded texts, one block per column, and each text's first column."""
    block_counts = [len(text) // _BLOCK_BYTES + 1 for text in texts]
    pad_byte = bytes([PADDING])
    padded = b"".join(
        text.ljust(n * _BLOCK_BYTES, pad_byte) for text, n in zip(texts, block_counts)
    )
    blocks = np.frombuffer(padded, np.uint8).reshape(-1, _BLOCK_BYTES).T.copy()
    return blocks, np.cumsum(block_counts) - block_counts


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts exactly the substrings of a reference text, which must not contain NUL bytes.

    ``table`` is a sparse transition table compressed by row displacement. Each state is identified
    by its row offset, and the entry at ``state + byte`` is a transition from that state if it holds
    ``next_state << 8 | byte``. The start state is 0, and ``dead`` has no outgoing transitions.
    """

    table: np.ndarray
    dead: int

    @classmethod
    def of(cls, reference: bytes) -> "SuffixAutomaton":
        transitions, last_state = _build_automaton(reference)
        offsets = _pack_row_offsets(transitions)
        table = np.zeros(offsets[-1] + 256, np.int64)
        for offset, row in zip(offsets, transitions):
            for byte, target in row.items():
                table[offset + byte] = offsets[target] << 8 | byte
        return cls(table, offsets[last_state])

    @property
    def alphabet(self) -> np.ndarray:
        """Boolean mask of the byte values that occur in the reference text."""
        return (self.table[:256] & 255) == np.arange(256)

    def count_phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Count the greedy longest matches starting in each column from ``to_padded_blocks``.

        An unknown byte counts as one match. Greedy parses synchronize quickly, so each block's
        start state is predicted by a warm-up pass over the tail of the previous block. A block is
        reparsed if the prediction differs from the previous block's actual end state.
        """
        restart_states = np.where(self.alphabet, self.table[:256] >> 8, self.dead)
        dead_states = np.full(blocks.shape[1], self.dead)
        start_states = np.roll(
            self._run_columns(blocks[-_RUN_UP_BYTES:], dead_states, restart_states)[0],
            1,
        )
        end_states, n_phrases = self._run_columns(blocks, start_states, restart_states)
        restart_list = restart_states.tolist()
        for block in (np.flatnonzero(start_states[1:] != end_states[:-1]) + 1).tolist():
            while (
                block < len(start_states)
                and start_states[block] != end_states[block - 1]
            ):
                start_states[block] = state = end_states.item(block - 1)
                end_states[block], n_phrases[block] = self._run(
                    blocks[:, block], state, restart_list
                )
                block += 1
        return n_phrases - (blocks == PADDING).sum(axis=0)

    def _run_columns(
        self, blocks: np.ndarray, states: np.ndarray, restart_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_phrases = np.zeros(blocks.shape[1], np.int32)
        for row in blocks:
            symbols = row.astype(np.intp)
            entries = self.table.take(states + symbols)
            is_mismatch = entries.astype(np.uint8) != row
            states = np.where(is_mismatch, restart_states.take(symbols), entries >> 8)
            n_phrases += is_mismatch
        return states, n_phrases

    def _run(
        self, block: np.ndarray, state: int, restart_states: list[int]
    ) -> tuple[int, int]:
        n_phrases, get_entry = 0, self.table.item
        for byte in block.tolist():
            if (entry := get_entry(state + byte)) & 255 == byte:
                state = entry >> 8
            else:
                state = restart_states[byte]
                n_phrases = n_phrases + 1
        return state, n_phrases


def _build_automaton(reference: bytes) -> tuple[list[dict[int, int]], int]:
    """Build the automaton online (Blumer et al.) and return its transitions and full-text state."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last_state = [-1], [0], 0
    for byte in reference:
        state, last_state = last_state, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last_state] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last_state] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions, last_state


def _pack_row_offsets(transitions: list[dict[int, int]]) -> list[int]:
    """Assign increasing row offsets so that no two rows collide in the transition table."""
    offsets, occupied, offset = [], set(), 0
    for row in transitions:
        while not occupied.isdisjoint(slots := [offset + byte for byte in row]):
            offset += 1
        occupied.update(slots)
        offsets.append(offset)
        offset += 1
    return offsets
