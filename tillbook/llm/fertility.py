"""Quality filters based on tokenizer fertility.

Public vocabularies are trained on natural text, so they encode it as long, varied tokens.
Low-quality text needs more tokens per character, mis-decoded text triggers byte fallback, and
boilerplate repeats a few tokens. Typical values depend on the language, so each ratio has a
tolerance band around its corpus-wide median for the language and script. Fixed per-script limits
also apply, so that a mostly low-quality corpus can't set the baseline.

The texts are read once and never shuffled. Ratios are rounded to three decimals before computing
exact quartiles, which bounds the aggregation state regardless of a language's document count.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.rules import true_condition_names
from tillbook.llm.text_measures import (
    COUNT_METRICS,
    NO_SCRIPT,
    RATIO_METRICS,
    text_metrics,
)
from tillbook.llm.vocabularies import Vocabulary
from tillbook.operators.lookup import join_lookup
from tillbook.sources.scratch import materialize

ANY_SCRIPT = "*"

# Expected range for prose under any common vocabulary, by ratio and script.
SCRIPT_LIMITS = {
    "chars_per_token": {
        "latin": (1.3, 9.0),
        "cyrillic": (0.8, 9.0),
        ANY_SCRIPT: (0.3, 9.0),
    },
    "fallback_share": {"latin": (0.0, 0.4)},
    "entropy": {ANY_SCRIPT: (0.35, 1.0)},
}

# Minimum tolerance around the median for each ratio, even when the variance is very low.
MIN_TOLERANCE = {"chars_per_token": 0.3, "fallback_share": 0.05, "entropy": 0.08}


@dataclass(frozen=True)
class FilterRules:
    """Thresholds for rejecting a document.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them
    in repeated windows. A band extends ``spread`` times the interquartile range on each side of the
    median, and is widened for texts shorter than ``steady_words``, whose ratios are noisier. A
    language or script needs at least ``min_texts`` distinct texts to get its own bands.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    spread: float = 5.0
    steady_words: int = 200
    min_texts: int = 30
    least_tolerance: Mapping[str, float] = field(default_factory=MIN_TOLERANCE.copy)
    limits: Mapping[str, Mapping[str, tuple]] = field(
        default_factory=SCRIPT_LIMITS.copy
    )

    def base_failed(self) -> Column:
        word_count = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * word_count
        )
        return (word_count < self.min_words) | is_repetitive


def measure_documents(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Compute and materialize ``doc_id, text_hash, lang`` and ``text_metrics`` for every row."""
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    doc_cols = [
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        lang.cast("string").alias("lang"),
    ]
    metrics = docs.select(
        *doc_cols, text_metrics(docs.sparkSession, vocabularies).alias("measures")
    )
    return materialize(metrics.select("doc_id", "text_hash", "lang", "measures.*"))


def calibrate_bands(
    metrics: DataFrame, rules: FilterRules = FilterRules()
) -> DataFrame:
    """Compute ``bands``, the median and tolerance of each ratio, for every ``group``.

    A group is a script or ``script/lang``. Uses all distinct texts that pass the base rules.
    """
    ratios = _ratio_columns(metrics)

    def build_band(name: str) -> Column:
        quartiles = F.percentile(F.round(name, 3), [0.25, 0.5, 0.75])
        min_tolerance = F.lit(rules.least_tolerance[ratios[name]])
        tolerance = F.greatest(
            rules.spread * (quartiles[2] - quartiles[0]), min_tolerance
        )
        return F.struct(
            quartiles[1].alias("median"), tolerance.alias("tolerance")
        ).alias(name)

    return materialize(
        metrics.filter(~rules.base_failed())
        .select("text_hash", "lang", "script", *ratios)
        .distinct()
        .withColumn(
            "group", F.explode(F.array_distinct(F.array("script", _language_group())))
        )
        .groupBy("group")
        .agg(
            F.count("*").alias("texts"),
            F.struct(*map(build_band, ratios)).alias("bands"),
        )
        .filter(F.col("texts") >= rules.min_texts)
    )


def evaluate_documents(
    metrics: DataFrame,
    rules: FilterRules = FilterRules(),
    bands: DataFrame | None = None,
) -> DataFrame:
    """Apply the quality rules to every row of ``metrics``.

    Returns ``doc_id, base_failed, kept, reasons, script, text_hash`` and the counts and ratios.
    ``reasons`` lists each ratio outside its band or script limits, plus ``script`` if the text has
    no letters. Bounds are inclusive. A document is ``kept`` if ``reasons`` is empty and it passes
    the base rules. Bands are looked up by script and language, falling back to script alone (e.g.
    for a null ``lang``). By default they are calibrated on ``metrics``.

    Null and empty texts have no words and fail the base rules; long texts are evaluated in full.
    Duplicate rows and null ids are preserved and evaluated like any other row. Empty input produces
    empty output. Document columns other than ``doc_id``, ``text`` and ``lang`` are ignored.
    """
    bands = (calibrate_bands(metrics, rules) if bands is None else bands).select(
        "group", "bands"
    )
    with_bands = metrics.withColumn("group", _language_group())
    for join_key, name in (("group", "of_language"), ("script", "of_script")):
        with_bands = join_lookup(
            with_bands, bands.toDF(join_key, name), join_key, "doc_id", "left"
        )

    effective_bands = F.coalesce("of_language", "of_script")
    tolerance_scale = F.sqrt(
        F.greatest(F.try_divide(F.lit(rules.steady_words), "n_words"), F.lit(1.0))
    )
    violations = {"script": F.col("script") == NO_SCRIPT}
    for name, ratio in _ratio_columns(metrics).items():
        value, band = F.col(name), effective_bands[name]
        is_outlier = F.abs(value - band["median"]) > band["tolerance"] * tolerance_scale
        violations[name] = is_outlier | _violates_limits(
            value, rules.limits.get(ratio, {})
        )
    return with_bands.withColumn("reasons", true_condition_names(violations)).select(
        "doc_id",
        *COUNT_METRICS,
        rules.base_failed().alias("base_failed"),
        (~rules.base_failed() & (F.size("reasons") == 0)).alias("kept"),
        "reasons",
        "script",
        *_ratio_columns(metrics),
        "text_hash",
    )


def drop_rejected(docs: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Remove the rows of ``docs`` rejected by ``evaluate_documents``, preserving all columns."""
    rejected = materialize(
        evaluations.filter(~F.col("kept")).select("doc_id", "text_hash").distinct()
    )
    same_text = F.xxhash64("text") == rejected.text_hash
    return docs.join(
        rejected, docs["doc_id"].eqNullSafe(rejected.doc_id) & same_text, "left_anti"
    )


def _language_group() -> Column:
    return F.concat_ws("/", "script", "lang")


def _ratio_columns(metrics: DataFrame) -> dict[str, str]:
    """Map each per-vocabulary ratio column to its metric name."""
    return {
        name: ratio
        for name in metrics.columns
        for ratio in RATIO_METRICS
        if name.endswith(ratio)
    }


def _violates_limits(value: Column, limits_by_script: Mapping[str, tuple]) -> Column:
    in_range = value.between(*limits_by_script.get(ANY_SCRIPT, (-inf, inf)))
    for script, limits in limits_by_script.items():
        in_range = F.when(F.col("script") == script, value.between(*limits)).otherwise(
            in_range
        )
    return ~in_range
