"""Language identification using Ziv-Merhav cross-parsing.

Each language is modelled by a suffix automaton of labelled reference text. A document is greedily
parsed into the longest phrases that occur in that text. The phrase count times the log of the
reference length estimates the cross-entropy, and the language with the lowest is predicted.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.draws import DEFAULT_SEED
from tillbook.llm.picking import sample_per_group
from tillbook.llm.suffix_automaton import SuffixAutomaton, to_padded_blocks
from tillbook.llm.tasks import map_text_chunks, map_groups
from tillbook.llm.text import utf8

UNDETERMINED = "und"

# A text counts as long if it exceeds this fraction of the reference size limit.
_LONG_TEXT_FRACTION = 1 / 16

_OTHER, _MARK, _LETTER = range(3)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model: languages in code point order, with their automata and reference lengths."""

    languages: tuple[str, ...]
    automata: tuple[SuffixAutomaton, ...]
    reference_bytes: tuple[int, ...]

    def column(self, spark: SparkSession) -> Column:
        """Return the prediction for the ``text`` column as a ``lang_pred, score`` struct."""
        return map_text_chunks(spark, self.predict, "lang_pred string, score double")

    def predict(self, texts: list[bytes]) -> pa.StructArray:
        texts = [letters_only(text) for text in texts]
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        nonempty_indices = [index for index, text in enumerate(texts) if text]
        if nonempty_indices and self.languages:
            lang_ids, scores[nonempty_indices] = self._compete(
                [texts[index] for index in nonempty_indices]
            )
            labels[nonempty_indices] = np.array(self.languages, object)[lang_ids]
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def _compete(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(text) for text in texts])
        blocks, offsets = to_padded_blocks(texts)
        phrase_counts = [
            np.add.reduceat(automaton.count_phrases(blocks), offsets)
            for automaton in self.automata
        ]
        phrase_costs = np.log(self.reference_bytes)
        costs = np.stack(phrase_counts, axis=1) * (phrase_costs / phrase_costs.mean())
        lang_ids = costs.argmin(axis=1)
        confidence = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)

        alphabets = [
            bytes(np.flatnonzero(automaton.alphabet).tolist())
            for automaton in self.automata
        ]
        unknown_counts = [
            len(text.translate(None, alphabets[lang_id]))
            for text, lang_id in zip(texts, lang_ids)
        ]
        return lang_ids, confidence * (1 - np.array(unknown_counts) / lengths)


def train_language_identifier(
    docs: DataFrame,
    documents_per_language: int = 500,
    reference_bytes: int = 2**17,
    max_languages: int = 256,
    seed: int = DEFAULT_SEED,
) -> LanguageIdentifier:
    """Train on a random sample of up to ``reference_bytes`` for each non-null ``lang``.

    Up to ``documents_per_language`` distinct texts are sampled. Texts that need at most a sixteenth
    of the byte budget are included whole if they fit. Longer texts share the remaining budget only
    if all others fit. The automaton is about 25 times the size of the sample.
    To bound the model size, more than ``max_languages`` labels raise ``ValueError``. Texts without
    letters and duplicate passages are ignored, and labels with only such texts are skipped.
    """

    def build_automaton(sample: pa.Table) -> pa.Table:
        reference = _build_reference_text(
            sample.sort_by("pick")["text"].to_pylist(), reference_bytes
        )
        automaton = SuffixAutomaton.of(reference)
        fields = {
            "size": len(reference),
            "cells": automaton.table.tobytes(),
            "dead": automaton.dead,
        }
        return pa.Table.from_pylist([{"lang": sample["lang"][0].as_py(), **fields}])

    labelled = docs.filter(F.isnotnull("lang")).select("lang", utf8().alias("text"))
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    docs_with_letters = labelled.filter(F.col("text").cast("string").rlike(r"\p{L}"))
    sample = sample_per_group(docs_with_letters, "lang", documents_per_language, seed)
    automata = map_groups(
        sample,
        ["lang"],
        build_automaton,
        "lang string, size long, cells binary, dead long",
    )
    rows = sorted(automata.filter("size > 1").collect())
    return LanguageIdentifier(
        tuple(row.lang for row in rows),
        tuple(
            SuffixAutomaton(np.frombuffer(row.cells, np.int64), row.dead)
            for row in rows
        ),
        tuple(row.size for row in rows),
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for every row of ``docs``, using only its full text.

    ``score`` is the predicted language's softmax probability over normalised phrase counts, times
    the fraction of the text in its alphabet. Null texts, texts without letters, and all texts under
    an empty model get ``und`` with score 0. Ties go to the language that sorts first. Duplicate
    rows and null ids are preserved, empty input gives empty output, and other columns are ignored.
    """
    predicted = identifier.column(docs.sparkSession).alias("predicted")
    return docs.select("doc_id", predicted).select("doc_id", "predicted.*")


def filter_by_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = 0.3,
    languages: list[str] | None = None,
) -> DataFrame:
    """Filter to rows scoring at least ``min_score`` in one of ``languages``, keeping all columns.

    All trained languages are allowed by default. Texts predicted as ``und`` are always dropped.
    """
    predicted = identifier.column(docs.sparkSession)
    allowed = set(identifier.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return docs.filter(
        predicted.lang_pred.isin(sorted(allowed)) & (predicted.score >= min_score)
    )


def letters_only(text: bytes) -> bytes:
    """Return lower-cased words surrounded by single spaces, or ``b""`` if there are no letters."""
    padded = f" {text.decode(errors='replace').lower()} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    char_classes = _build_char_class_table().take(code_points)
    if char_classes.max() < _LETTER:
        return b""
    in_word = char_classes != _OTHER
    keep_mask = np.concatenate([[True], in_word[1:] | in_word[:-1]])
    return (
        np.where(in_word, code_points, ord(" "))[keep_mask]
        .tobytes()
        .decode("utf-32-le")
        .encode()
    )


@cache
def _build_char_class_table() -> np.ndarray:
    char_classes = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (char_classes.get(category[0], _OTHER) for category in categories), np.uint8
    )


def _build_reference_text(texts: list[bytes], max_bytes: int) -> bytes:
    """Concatenate the words of short texts. If all fit, long texts evenly share the bytes left."""
    reference = bytearray(b" ")
    seen = set()
    long_texts = []
    is_full = False
    for text in texts:
        trigrams = _unseen_trigrams(text, seen)
        words = b"".join(trigram[-1] + b" " for trigram in trigrams)
        if len(words) > max_bytes * _LONG_TEXT_FRACTION:
            long_texts.append((len(words), text))
        elif len(reference) + len(words) > max_bytes:
            is_full = True
        else:
            seen.update(trigrams)
            reference += words
    for index, (_, text) in enumerate([] if is_full else sorted(long_texts)):
        end = len(reference) + (max_bytes - len(reference)) // (len(long_texts) - index)
        for trigram in _unseen_trigrams(text, seen):
            if len(reference) >= end:
                break
            seen.add(trigram)
            reference += trigram[-1] + b" "
        del reference[end:]
    return bytes(reference)


def _unseen_trigrams(
    text: bytes, seen: set[tuple[bytes, ...]]
) -> list[tuple[bytes, ...]]:
    """Return the distinct, left-padded word trigrams that are not in ``seen``, in text order."""
    words = letters_only(text).split()
    trigrams = dict.fromkeys(zip([b"", b"", *words], [b"", *words], words))
    return [trigram for trigram in trigrams if trigram not in seen]
