"""Load public tokenizer vocabularies as baselines for measuring tokens per word."""

import base64
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken

# Pre-tokenization regex expected by the byte-level vocabularies in tiktoken rank files.
_RANK_FILE_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Batching amortizes the per-call overhead, but long inputs cost more per word.
_WORDS_PER_CALL = 64


@dataclass(frozen=True)
class WordTokenizer:
    """Tokenizer for individual words.

    ``encode`` tokenizes text as if it followed a space. The flag arrays are indexed by token id.
    """

    encode: Callable[[str], list[int]]
    starts_word: np.ndarray
    is_fallback: np.ndarray

    def spell(self, words: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each word.

        Words are encoded in batches, or one at a time if a batch's word boundaries are ambiguous.
        """
        batches = [
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids = [np.empty(0, np.int32)]
        start_masks = [np.empty(0, bool)]
        while batches:
            batch = batches.pop()
            encoded = np.array(self.encode(" ".join(batch)), np.int32)
            is_start = (
                self.starts_word[encoded]
                if len(batch) > 1
                else np.arange(len(encoded)) == 0
            )
            if len(batch) > 1 and np.count_nonzero(is_start) != len(batch):
                batches += [[word] for word in batch]
            else:
                ids.append(encoded if len(encoded) else np.zeros(1, np.int32))
                start_masks.append(is_start if len(encoded) else np.ones(1, bool))
        offsets = np.flatnonzero(
            np.concatenate([*reversed(start_masks), [True]])
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids[::-1]))


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece ``.model`` or ``.tiktoken`` rank file, held in memory to ship to tasks."""

    name: str
    suffix: str
    content: bytes = field(repr=False)

    @staticmethod
    def from_file(path: str) -> "Vocabulary":
        file = Path(path)
        if file.suffix not in _LOADERS:
            raise ValueError(f"a vocabulary file must end in {' or '.join(_LOADERS)}")
        return Vocabulary(re.sub(r"\W", "_", file.stem), file.suffix, file.read_bytes())

    def load(self) -> WordTokenizer:
        return _LOADERS[self.suffix](self.content)


@lru_cache(maxsize=4)
def _load_sentencepiece(model: bytes) -> WordTokenizer:
    """Load a SentencePiece model. Out-of-vocabulary characters fall back to one token per byte."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(processor.vocab_size())
    starts_word = np.array(
        [processor.id_to_piece(token).startswith("▁") for token in ids]
    )
    return WordTokenizer(
        processor.encode, starts_word, np.array([*map(processor.is_byte, ids)])
    )


@lru_cache(maxsize=4)
def _load_tiktoken(listing: bytes) -> WordTokenizer:
    """Load a tiktoken rank file.

    All tokens are byte sequences, so those with a partial UTF-8 character count as fallback tokens.
    """
    pairs = map(bytes.split, listing.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_RANK_FILE_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )
    starts_word, is_partial = np.zeros((2, encoding.n_vocab), bool)
    for token, rank in ranks.items():
        starts_word[rank] = token.startswith(b" ")
        is_partial[rank] = token.decode(errors="ignore").encode() != token
    return WordTokenizer(
        lambda text: encoding.encode_ordinary(" " + text), starts_word, is_partial
    )


_LOADERS = {".model": _load_sentencepiece, ".tiktoken": _load_tiktoken}
