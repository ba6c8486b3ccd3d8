"""Column expressions shared by the document operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def utf8(column: str = "text") -> Column:
    """Cast text to UTF-8 bytes, treating null as empty.

    Python's ``bytes.lower`` and ``bytes.split`` only recognise ASCII letters and whitespace.
    """
    return text_or_empty(column).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, using the much cheaper ``lower`` as a fast path for ASCII-only text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Return the number of words delimited by ASCII whitespace, as a long."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def row_key() -> Column:
    """Return a composite key that distinguishes texts even if ``doc_id`` is null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``.

    Evaluates to false for null ids.
    """
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def stored_order() -> Column:
    """Return a sort key that restores write order for a table read directly from files."""
    sort_keys = (
        F.input_file_name(),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )
    return F.struct(*sort_keys)
