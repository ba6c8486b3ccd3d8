"""Word, symbol and repetition counts, plus tokenization metrics for public vocabularies."""

import unicodedata
from collections.abc import Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from tillbook.llm.tasks import map_text_chunks
from tillbook.llm.vocabularies import Vocabulary, WordTokenizer

COUNT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIO_METRICS = ("chars_per_token", "fallback_share", "entropy")

NO_SCRIPT, OTHER_SCRIPT = "none", "other"

# A letter's script is the first word of its Unicode name. Kana are treated as CJK.
_SCRIPTS = (
    NO_SCRIPT,
    *"arabic armenian bengali cjk cyrillic devanagari ethiopic georgian greek hangul".split(),
    *"hebrew latin tamil telugu thai".split(),
    OTHER_SCRIPT,
)
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WORDS = 5
_GOLDEN_RATIO = np.uint32(0x9E3779B1)

# Entropy grows with text length, so it is computed over consecutive windows of this many tokens.
ENTROPY_TOKENS = 128


def text_metrics(spark: SparkSession, vocabularies: Sequence[Vocabulary]) -> Column:
    """Return a struct of metrics for each untruncated ``text``, split on ASCII whitespace.

    ``COUNT_METRICS`` count words, code points in words, characters in ``#*$%&|<>``, non-blank lines
    that duplicate an earlier line, and words covered by a repeated 5-gram. ``script`` is the
    dominant script by character count, with each word classified by its first letter.

    Each vocabulary encodes words with a single leading space, so formatting adds no tokens, and
    contributes a ``<name>_<ratio>`` field for each of ``RATIO_METRICS``: characters per token, the
    fraction of byte-fallback tokens, and windowed token entropy as a fraction of its maximum.
    These ratios are null for texts with no words.
    """
    fields = [f"{name} long" for name in COUNT_METRICS] + ["script string"]
    fields += [
        f"`{vocab.name}_{ratio}` double"
        for vocab in vocabularies
        for ratio in RATIO_METRICS
    ]
    return map_text_chunks(
        spark, partial(measure, tuple(vocabularies)), ", ".join(fields)
    )


def measure(vocabularies: tuple[Vocabulary, ...], texts: list[bytes]) -> pa.StructArray:
    """Compute ``text_metrics`` for a small batch of texts, processing each distinct word once."""
    word_lists = pa.array([text.split() for text in texts], pa.list_(pa.binary()))
    encoded = word_lists.values.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    n_words = np.diff(word_lists.offsets.to_numpy())
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), n_words)
    distinct_words = [
        word.decode(errors="replace") for word in encoded.dictionary.to_numpy(False)
    ]
    first_letters = (next(filter(str.isalpha, word), None) for word in distinct_words)
    word_lengths = np.fromiter(map(len, distinct_words), np.int32).take(word_ids)
    script_ids = np.fromiter(map(_script_index, first_letters), np.int8).take(word_ids)

    script_chars = np.bincount(
        text_ids * len(_SCRIPTS) + script_ids, word_lengths, len(texts) * len(_SCRIPTS)
    )
    script_chars = script_chars.reshape(len(texts), -1).astype(np.int64)
    word_chars = script_chars.sum(axis=1)
    script_chars[:, _SCRIPTS.index(NO_SCRIPT)] = 0
    counts = (
        n_words,
        word_chars,
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        np.bincount(
            text_ids[_in_repeated_window(word_ids, text_ids)], minlength=len(texts)
        ),
    )
    columns = {
        name: pa.array(values, pa.int64())
        for name, values in zip(COUNT_METRICS, counts)
    }
    columns["script"] = pa.array(_SCRIPTS).take(script_chars.argmax(axis=1))
    for vocabulary in vocabularies:
        tokenizer = vocabulary.load()
        word_tokens = tokenizer.spell(distinct_words).take(encoded.indices)
        ratios = _compute_ratios(
            tokenizer, word_tokens, word_lists.offsets.to_numpy(), word_chars + n_words
        )
        for name, values in zip(RATIO_METRICS, ratios):
            columns[f"{vocabulary.name}_{name}"] = pa.array(values, mask=n_words == 0)
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


@lru_cache(maxsize=2**16)
def _script_index(letter: str | None) -> int:
    name = (
        unicodedata.name(letter, "").partition(" ")[0].lower() if letter else NO_SCRIPT
    )
    name = "cjk" if name.startswith(("hiragana", "katakana")) else name
    return _SCRIPTS.index(name if name in _SCRIPTS else OTHER_SCRIPT)


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _in_repeated_window(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text.

    Candidates that share a hash bucket are verified by comparing their text and word ids.
    """
    is_covered = np.zeros(len(word_ids), bool)
    starts = np.flatnonzero(
        text_ids[: 1 - _REPEAT_WORDS] == text_ids[_REPEAT_WORDS - 1 :]
    )
    key_parts = [
        text_ids[starts],
        *(word_ids[n:][starts] for n in range(_REPEAT_WORDS)),
    ]
    hashes = np.zeros(len(starts), np.uint32)
    for part in key_parts:
        hashes = (hashes + part.view(np.uint32)) * _GOLDEN_RATIO
    buckets = hashes >> max(30 - len(starts).bit_length(), 0)
    candidates = np.flatnonzero((np.bincount(buckets) > 1)[buckets])

    starts, keys = starts[candidates], np.column_stack(
        [part[candidates] for part in key_parts]
    )
    key_type = pa.binary(keys.itemsize * keys.shape[1])
    ngrams = pa.Array.from_buffers(
        key_type, len(keys), [None, pa.py_buffer(keys.ravel())]
    )
    ngram_ids = ngrams.dictionary_encode().indices.to_numpy()
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered[repeat_starts[:, None] + np.arange(_REPEAT_WORDS)] = True
    return is_covered


def _compute_ratios(
    tokenizer: WordTokenizer,
    word_tokens: pa.ListArray,
    offsets: np.ndarray,
    n_chars: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Compute ``RATIO_METRICS`` per text; ``offsets`` marks text boundaries in ``word_tokens``."""
    tokens = word_tokens.values.to_numpy()
    offsets = word_tokens.offsets.to_numpy()[offsets].astype(np.int64)
    n_tokens = np.diff(offsets)
    n_fallbacks = np.diff(
        np.searchsorted(np.flatnonzero(tokenizer.is_fallback.take(tokens)), offsets)
    )
    denominator = np.maximum(n_tokens, 1)
    return n_chars / denominator, n_fallbacks / denominator, _entropy(tokens, n_tokens)


def _entropy(tokens: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Return each text's windowed token entropy as a fraction of its maximum.

    A window of n tokens with counts c holds n log n - sum(c log c) bits, out of at most n log n.
    """
    n_windows = -(-n_tokens // ENTROPY_TOKENS)
    text_ids = np.repeat(np.arange(len(n_tokens)), n_windows)
    window_idx = np.arange(len(text_ids)) - (np.cumsum(n_windows) - n_windows)[text_ids]
    window_sizes = np.minimum(
        n_tokens[text_ids] - window_idx * ENTROPY_TOKENS, ENTROPY_TOKENS
    )
    positions = np.arange(ENTROPY_TOKENS, dtype=np.int32)
    windows = np.tile(~positions, (len(window_sizes), 1))
    windows[positions < window_sizes[:, None]] = tokens
    windows.sort()

    is_repeat = np.zeros(windows.shape, bool)
    is_repeat[:, 1:] = windows[:, 1:] == windows[:, :-1]
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeat.ravel(), append=False)).reshape(-1, 2).T
    )
    run_bits = ((positions + 1) * np.log2(positions + 1))[run_ends - run_starts]
    redundant_bits = np.bincount(
        text_ids[run_starts // ENTROPY_TOKENS], run_bits, len(n_tokens)
    )
    max_bits = np.bincount(
        text_ids, window_sizes * np.log2(window_sizes), len(n_tokens)
    )
    return 1 - redundant_bits / np.maximum(max_bits, 1)
