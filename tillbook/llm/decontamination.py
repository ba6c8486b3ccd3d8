"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles with their offsets. A document span can
meet the containment threshold only if it contains one of the window's rarest shingles (its prefix),
so only prefixes are joined to the documents. A match determines the window's position, which must
be within the document's bounds, and the remaining candidates are verified shingle by shingle.

Document texts are scanned once and never shuffled. Their shingles are prefiltered with a Bloom
filter of the prefixes, whose size is bounded regardless of benchmark size. Only shingles that pass
are kept, along with a few words of context. Verification compares the actual words, so hash
collisions cannot cause false positives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.text import lower_ascii, row_key, text_or_empty
from tillbook.operators.groups import filter_by_batch_keys
from tillbook.operators.lookup import join_lookup
from tillbook.sources.scratch import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The Bloom filter is a broadcast table of at most this many 64-bit words. Each prefix sets a few
# bits in one word. The false positive rate is under 1% for up to ten million prefixes.
_FILTER_WORDS, _BITS_PER_PREFIX = 2**21, 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Report benchmark overlap per row of ``docs``: ``doc_id, row, n_words, n_hit, spans, item_ids``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. A window is
    ``window_words`` consecutive words of a ``benchmark`` item (``item_id, text``), or the entire
    item if it is shorter. A window matches when at least a ``containment`` fraction of its shingles
    appear at their expected offsets; 1 requires an exact match. ``spans`` holds the merged word
    ranges of all matches (zero-based, end-exclusive), ``n_hit`` the number of words they cover, and
    ``item_ids`` the ids of the matched items as sorted strings.

    Null and empty texts in either input have no words, and long texts are not truncated. Duplicate
    documents get the same result, with or without an id. Duplicate items count once, and items with
    a null id produce matches but aren't listed in ``item_ids``. An empty benchmark matches nothing,
    empty ``docs`` returns no rows, and other columns are ignored.
    """
    if not 0 < containment <= 1 or min(window_words, shingle_words) < 1:
        raise ValueError(
            "containment must lie in (0, 1], and windows and shingles need a word"
        )
    items = materialize(
        _prepare_benchmark_items(benchmark, window_words, shingle_words, containment)
    )
    prefixes = materialize(_build_prefix_index(items))
    scanned = materialize(_scan_documents(docs, prefixes, window_words))
    candidates = scanned.filter(F.isnotnull("context"))

    windows = materialize(
        _index_windows_by_shingle(
            filter_by_batch_keys(prefixes, candidates, ["shingle"]), items
        )
    )
    doc_matches = _aggregate_by_document(
        _verify_candidates(join_lookup(candidates, windows, "shingle", "row"))
    )
    return (
        scanned.filter("opens_document")
        .join(doc_matches, "row", "left")
        .select(
            "row.doc_id",
            "row",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark window, preserving all columns."""
    report = find_contamination(docs, benchmark, window_words)
    contaminated = materialize(report.filter("n_hit > 0").select("row"))
    return docs.join(contaminated, row_key() == contaminated["row"], "left_anti")


def _words() -> Column:
    return F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _run(words: Column | str, start: Column, length: Column | str) -> Column:
    return F.slice(words, start + 1, length)


def _prepare_benchmark_items(
    benchmark: DataFrame, window_words: int, shingle_words: int, containment: float
) -> DataFrame:
    """Tokenize and deduplicate benchmark items, and add each item's window ``length``.

    A window has ``size`` shingles of ``width`` words, and a match requires ``needed`` of them.
    """
    item_key = F.struct(
        F.col("item_id").cast("string").alias("id"), F.xxhash64("text").alias("hash")
    )
    threshold = F.lit(containment).cast("decimal(10,9)")
    return (
        benchmark.select(item_key.alias("item"), _words().alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
        .withColumn("length", F.least(F.size("words"), F.lit(window_words)))
        .withColumn("width", F.least("length", F.lit(shingle_words)))
        .withColumn("size", F.col("length") - F.col("width") + 1)
        .withColumn("needed", F.ceil(F.col("size") * threshold).cast("int"))
    )


def _build_prefix_index(items: DataFrame) -> DataFrame:
    """Return each prefix ``shingle`` hash, its position (``place``) and its window start range.

    A window's prefix is its ``size - needed + 1`` rarest shingles. Ties in benchmark frequency are
    broken by longest shingle first, so overlapping windows mostly share their prefixes.
    """
    words = _run("words", F.col("place"), "width")
    shingles = items.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width"))).alias(
            "place"
        ),
    ).select(
        *("item", "place", "width", "size", "needed"),
        F.xxhash64(words).alias("shingle"),
        (-F.length(F.array_join(words, ""))).alias("brevity"),
    )
    duplicate_counts = materialize(
        shingles.groupBy("shingle").count().filter("count > 1")
    )
    rarity_key = F.struct(F.zeroifnull("count"), "brevity", "shingle", "place").alias(
        "rarity"
    )
    sorted_by_position = F.sort_array(F.collect_list(F.struct("place", rarity_key)))[
        "rarity"
    ]
    sorted_by_rarity = F.sort_array(_run("shingles", F.col("start"), "size"))
    prefix = F.slice(sorted_by_rarity, 1, F.col("size") - F.col("needed") + 1)
    return (
        join_lookup(shingles, duplicate_counts, "shingle", "item", "left")
        .groupBy("item", "width", "size", "needed")
        .agg(sorted_by_position.alias("shingles"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("shingles") - F.col("size")))
        )
        .select("item", "width", "start", F.inline(prefix))
        .groupBy("item", "width", "place", "shingle")
        .agg(F.min("start").alias("first_start"), F.max("start").alias("last_start"))
    )


def _bloom_word_index() -> Column:
    return F.pmod(F.shiftright("shingle", 6 * _BITS_PER_PREFIX), F.lit(_FILTER_WORDS))


def _bloom_bit_mask() -> Column:
    shifts = (
        f"int(shiftright(shingle, {6 * n}) & 63)" for n in range(_BITS_PER_PREFIX)
    )
    bits = (F.expr(f"shiftleft(1L, {shift})") for shift in shifts)
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _scan_documents(
    docs: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Return the first row of each document and one row per shingle that passes the Bloom filter.

    Rows that pass include a ``context`` that starts at word index ``first`` and covers every window
    that could contain the shingle.
    """
    widths = sorted(
        row.width for row in prefixes.select("width").distinct().collect()
    ) or [1]
    bloom_filter = (
        prefixes.groupBy(_bloom_word_index())
        .agg(F.bit_or(_bloom_bit_mask()))
        .toDF("slot", "set")
    )
    position = F.col("position")
    width = F.col("width")
    might_contain = F.col("set").bitwiseAND(_bloom_bit_mask()) == _bloom_bit_mask()
    is_candidate = might_contain & (position + width <= F.size("words"))
    is_first_row = (F.coalesce(position, F.lit(0)) == 0) & (width == widths[0])
    context_start = F.greatest(position + width - window_words, F.lit(0))
    return (
        docs.select(row_key().alias("row"), _words().alias("words"))
        .select("row", "words", F.posexplode_outer("words").alias("position", "word"))
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn("shingle", F.xxhash64(_run("words", position, width)))
        .join(F.broadcast(bloom_filter), _bloom_word_index() == F.col("slot"), "left")
        .filter(is_candidate | is_first_row)
        .select(
            *("row", "position", "shingle"),
            F.size("words").cast("long").alias("n_words"),
            is_first_row.alias("opens_document"),
            context_start.alias("first"),
            F.when(
                is_candidate,
                _run("words", context_start, position + window_words - context_start),
            ).alias("context"),
        )
    )


def _index_windows_by_shingle(prefixes: DataFrame, items: DataFrame) -> DataFrame:
    """Build an inverted index from each prefix shingle to its distinct windows and ``offset``."""
    window = _run("words", F.col("start"), "length").alias("window")
    offset = (F.col("place") - F.col("start")).alias("offset")
    return (
        prefixes.join(items, ["item", "width"])
        .withColumn("start", F.explode(F.sequence("first_start", "last_start")))
        .groupBy("shingle", window, offset, "length", "width", "needed")
        .agg(F.collect_set("item.id").alias("item_ids"))
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose window is within the document and meets the containment threshold."""
    start = F.col("position") - F.col("offset")

    def matches_at_offset(offset: Column) -> Column:
        doc_shingle = _run("context", F.col("start") - F.col("first") + offset, "width")
        return doc_shingle == _run("window", offset, "width")

    matched_offsets = F.filter(
        F.sequence(F.lit(0), F.col("length") - F.col("width")), matches_at_offset
    )
    is_in_bounds = start.between(0, F.col("n_words") - F.col("length")) & (
        start >= F.col("first")
    )
    return (
        candidates.withColumn("start", start)
        .filter(F.when(is_in_bounds, F.size(matched_offsets) >= F.col("needed")))
        .select("row", "start", "length", F.explode_outer("item_ids").alias("item_id"))
    )


def _aggregate_by_document(matches: DataFrame) -> DataFrame:
    matched_positions = F.transform(
        "places", lambda span: F.sequence(span.start, span.start + span.length - 1)
    )
    span_starts = F.filter(
        "hit", lambda position, index: ~F.get("hit", index - 1).eqNullSafe(position - 1)
    )
    span_ends = F.filter(
        "hit", lambda position, index: ~F.get("hit", index + 1).eqNullSafe(position + 1)
    )
    spans = F.zip_with(
        span_starts,
        span_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    return (
        matches.groupBy("row")
        .agg(
            F.collect_set(F.struct("start", "length")).alias("places"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("hit", F.sort_array(F.array_distinct(F.flatten(matched_positions))))
        .select(
            "row",
            F.size("hit").cast("long").alias("n_hit"),
            spans.alias("spans"),
            "item_ids",
        )
    )
