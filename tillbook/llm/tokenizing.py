"""Encode text with the ``tokenizers`` library, caching token ids for each distinct word."""

import json
import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

ID_TYPE = np.dtype("<u4")

_MAX_REMEMBERED_PIECES = 1_000_000
_MAX_CACHED_PIECE_BYTES = 48
_MAX_FRAGMENTS = 256
_CACHE_SCHEMA = pa.schema({"piece": pa.large_binary(), "ids": pa.binary()})

# Pieces that the byte-level pre-tokenizer remaps without splitting, and its character mapping.
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_BYTE_LEVEL_CHARS = {
    code: pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(chr(code))[
        0
    ][0]
    for code in range(ord("ɏ") + 1)
}


class Encoder:
    """Caching encoder that matches the tokenizer's full-text output, with no special tokens added.

    Token ids are cached per piece in a bounded cache. A text is split into pieces only when that
    cannot change its ids: the tokenizer is plain byte-level and the text contains no added tokens.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known = _CACHE_SCHEMA.empty_table()
        config = json.loads(definition)
        self._added = [
            token["content"].encode() for token in config.get("added_tokens") or []
        ]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._can_cut = (
            config.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space", True)
        )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text, packed as little-endian uint32."""
        joined = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = _guaranteed_boundaries(joined)
        for text, start in zip(texts, text_offsets):
            if not self._can_cut or any(token in text for token in self._added):
                is_boundary[start : start + len(text)] = False
        is_boundary[text_offsets] = True

        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        pieces = pieces.dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        ids_per_text = pa.LargeListArray.from_arrays(
            np.searchsorted(offsets, text_offsets), ids
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.Array:
        """Look up the token ids of each piece, encoding any cache misses.

        The cache is an Arrow table because it uses a quarter of the memory of a dict.
        """
        matches = pc.index_in(self._known["piece"], distinct_pieces)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_pieces)), hit_indices)
        misses = distinct_pieces.take(miss_indices)
        new_ids = pa.array(
            map(self._encode_piece, misses.to_numpy(False)),
            pa.binary(),
            size=len(misses),
        )
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(matches.is_valid()).chunks, new_ids]
        )

        if len(self._known) >= _MAX_REMEMBERED_PIECES:
            # Evict the newer half, since frequent pieces tend to be cached early.
            self._known = self._known[: len(self._known) // 2]
        is_cacheable = pc.less_equal(pc.binary_length(misses), _MAX_CACHED_PIECE_BYTES)
        new_entries = pa.table([misses, new_ids], schema=_CACHE_SCHEMA).filter(
            is_cacheable
        )
        self._known = pa.concat_tables([self._known, new_entries])
        if self._known["ids"].num_chunks > _MAX_FRAGMENTS:
            self._known = self._known.combine_chunks()
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_piece(self, piece: bytes) -> bytes:
        text = piece.decode(errors="replace")
        if (
            self._can_cut
            and _LATIN_WORD.fullmatch(text)
            and not any(map(piece.count, self._added))
        ):
            ids = [
                token.id
                for token in self._model.tokenize(text.translate(_BYTE_LEVEL_CHARS))
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return a cached encoder shared by all tasks on a Python worker."""
    return Encoder(definition)


def _guaranteed_boundaries(text: bytes) -> np.ndarray:
    """Return a mask of the offsets (0 to ``len(text)``) where the pre-tokenizer always splits.

    The byte-level pre-tokenizer splits between an ASCII letter and a following ASCII non-letter,
    and before a space that follows non-whitespace. In UTF-8, non-ASCII whitespace has a lead byte
    of C2, E1, E2 or E3.
    """
    padded = np.frombuffer(b"\0\0\0%b\0" % text, np.uint8)
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    current = padded[3:]
    is_letter = _in_range(padded | 0x20, ord("a"), ord("z"))
    ends_word = is_letter[2:-1] & ~is_letter[3:] & (current < 0x80)
    is_three_bytes = (prev3 == 0xE0) | _in_range(prev3, 0xE4, 0xEF)
    is_multibyte = _in_range(prev2, 0xC3, 0xDF) | is_three_bytes
    follows_non_whitespace = (
        _in_range(prev1, 0x21, 0x7E) | (prev1 >= 0x80) & is_multibyte
    )
    return ends_word | follows_non_whitespace & (current == ord(" "))


def _in_range(values: np.ndarray, low: int, high: int) -> np.ndarray:
    return (values >= low) & (values <= high)
