"""One shard of an n-gram model: a trie whose levels are Elias-Fano sequences.

A *path* is a token followed by its preceding tokens, nearest first, so a traversal from the root
visits the unigram, the bigram and so on. Following Pibiri and Venturini's layout, each level holds:

- ``pointers``: the offset of each parent node's children;
- ``words``: the children's ascending word ids, with each range offset by the preceding value, so
  that a child is found by a successor search relative to its context;
- ``probability`` and ``backoff``: quantised logarithms. The probability of a token is that of its
  longest stored n-gram, times the back-off weight of the longest stored context before it.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from tillbook.llm.elias_fano import EliasFano, PackedInts

# End-of-text token, also used as padding before the first word.
END = 0

# Quantisation steps per power of ten. Log probabilities are stored as offsets from the lowest step.
STEPS_PER_DECADE = 128
_LOWEST_STEP = -16 * STEPS_PER_DECADE


def build_levels(
    paths: np.ndarray, counts: np.ndarray, totals: np.ndarray, weights: Sequence[float]
) -> dict[str, np.ndarray]:
    """Build the trie arrays from ``paths`` (one per column) and their occurrence ``counts``.

    A positive ``totals[depth, column]`` is the corpus-wide count of that path's prefix, for
    prefixes that span multiple shards. It covers only the leading columns. ``weights`` gives the
    probability mass that one occurrence adds at each depth.
    """
    vocabulary, word_ids = _dictionary_encode(paths.ravel())
    arrays = {"vocabulary": EliasFano.encode(vocabulary)}
    nodes = np.zeros(paths.shape[1], np.int64)
    mass, context_mass = np.zeros(1), np.ones(1)
    for depth, row in enumerate(word_ids.reshape(paths.shape)):
        children, nodes = _dictionary_encode(nodes * len(vocabulary) + row)
        parents, child_words = np.divmod(children, max(len(vocabulary), 1))
        count = np.bincount(nodes, counts, len(children)).astype(np.int64)
        replicated = np.flatnonzero(totals[depth])
        count[nodes[replicated]] = totals[depth, replicated]

        is_first_child = np.diff(parents, prepend=-1) > 0
        gaps = np.where(is_first_child, child_words, np.diff(child_words, prepend=0))
        arrays[f"pointers{depth}"] = _encode_prefix_sums(
            np.bincount(parents, minlength=len(mass))
        )
        arrays[f"words{depth}"] = _encode_prefix_sums(gaps)
        mass = mass[parents] + count * weights[depth]
        arrays[f"probability{depth}"] = PackedInts.encode(quantise(mass) - _LOWEST_STEP)
        if depth + 1 < len(paths):
            context_mass = context_mass[parents] + count * weights[depth + 1]
            arrays[f"backoff{depth}"] = PackedInts.encode(quantise(context_mass))
        if depth == 0:
            arrays["counts"], arrays["known_words"] = _encode_prefix_sums(
                count
            ), np.array([len(count)])
    return arrays


def quantise(values: np.ndarray | float) -> np.ndarray:
    return np.rint(np.log10(values) * STEPS_PER_DECADE).astype(np.int64)


class NgramTrie:
    """Looks up paths in the arrays from ``build_levels`` without decompressing them."""

    def __init__(self, arrays: Mapping[str, np.ndarray], unknown_probability: float):
        self._arrays = arrays
        self._unknown_steps = quantise(unknown_probability)
        self._vocabulary = EliasFano(arrays["vocabulary"])

    def look_up(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each path's unigram count and quantised contribution to a text's log probability.

        A path contributes its own probability times the back-off weight for the next token.
        ``END`` contributes the back-off weight for the first word.
        """
        codes, tokens = pd.factorize(paths.ravel())
        vocab_ids, known = self._vocabulary.successor(tokens, 0, len(self._vocabulary))
        word_ids = np.where(known, vocab_ids, -1)[codes].reshape(paths.shape)

        n_paths = paths.shape[1]
        counts = np.zeros(n_paths, np.int64)
        backoff = np.zeros(n_paths, np.int64)
        probability = np.full(n_paths, self._unknown_steps)
        active = np.arange(n_paths)
        nodes = np.zeros(n_paths, np.int64)
        for depth, row in enumerate(word_ids):
            found, codes, children = self._descend(depth, nodes, row[active])
            active = active[found]
            stored = self._packed("probability", depth, children)
            probability[active] = stored[codes] + _LOWEST_STEP
            if depth == 0:
                prefix_sums = EliasFano(self._arrays["counts"])
                counts[active] = (prefix_sums[children + 1] - prefix_sums[children])[
                    codes
                ]
            if depth + 1 < len(paths):
                is_context = (depth == 0) | (paths[0, active] != END)
                steps = self._packed("backoff", depth, children)[codes]
                backoff[active[is_context]] = steps[is_context]
                in_text = (depth == 0) | (paths[depth, active] != END)
                active = active[in_text]
                nodes = children[codes[in_text]]
        return counts, probability - backoff

    def _packed(self, name: str, depth: int, nodes: np.ndarray) -> np.ndarray:
        return PackedInts(self._arrays[f"{name}{depth}"])[nodes]

    def _descend(
        self, depth: int, nodes: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each node's child for the corresponding word id.

        Returns a match mask, each match's index into the distinct children, and those children.
        """
        pointers, level = (
            EliasFano(self._arrays[f"{n}{depth}"]) for n in ("pointers", "words")
        )
        stride = len(self._vocabulary) + 1
        codes, queries = pd.factorize(nodes * stride + word_ids + 1)
        query_words = queries % stride - 1
        context_codes, contexts = pd.factorize(queries // stride)
        starts = pointers[contexts]
        ends = pointers[contexts + 1]
        # The level has a leading zero, so a range's start index points to the value preceding it.
        keys = level[starts][context_codes] + np.maximum(query_words, 0)
        indices, exists = level.successor(
            keys, starts[context_codes] + 1, ends[context_codes] + 1
        )
        exists &= query_words >= 0
        found = exists[codes]
        return found, (np.cumsum(exists) - 1)[codes[found]], indices[exists] - 1


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, distinct = pd.factorize(values, sort=True)
    return distinct, codes


def _encode_prefix_sums(deltas: np.ndarray) -> np.ndarray:
    return EliasFano.encode(np.concatenate([[0], np.cumsum(deltas)]))
