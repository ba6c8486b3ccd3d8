"""Queries that run the LLM operators with production settings on a corpus directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import find_contamination
from tillbook.llm.exact_dedup import find_exact_duplicates
from tillbook.llm.fertility import evaluate_documents, measure_documents
from tillbook.llm.hard_negatives import mine_hard_negatives
from tillbook.llm.html_extraction import extract_main_text
from tillbook.llm.importance import importance_resample
from tillbook.llm.language_id import identify_languages, train_language_identifier
from tillbook.llm.language_model import (
    perplexity,
    score_documents,
    train_language_model,
)
from tillbook.llm.mixing import MixConfig, round_robin_weights, plan_mix
from tillbook.llm.quality import score_quality, train_quality_classifier
from tillbook.llm.simhash import find_near_duplicates
from tillbook.llm.text import in_fold
from tillbook.llm.token_shards import read_token_shards, write_token_shards
from tillbook.llm.vocabularies import Vocabulary
from tillbook.sources.scratch import resolve_output_folder

MIX_CONFIG = MixConfig(round_robin_weights([3, 1, 2]), budget=1.5, max_repeats=2)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
VOCABULARY_FILES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, holding out 1/3 from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(3, 1)
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scored = score_quality(docs, train_quality_classifier(docs, train_labels))
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's bigram and unigram log probability, training on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(7, 2)
    model = train_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        perplexity().alias("perplexity"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy: the exact duplicate with the largest id."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def token_output(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token shards and read back their metadata."""
    return export_tokens(read_table(spark, data_dir, "documents"), output_dir)


def export_tokens(
    docs: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    order_by: Column | None = None,
) -> DataFrame:
    """Write token shards and read back each document's location, length and checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    shard_dir = resolve_output_folder(spark, output_dir)
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_shards(docs, shard_dir, tokenizer_file, END_ID, order_by=order_by)
    return (
        read_token_shards(spark, shard_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a data mix 1.5 times the corpus size."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 1/3 from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(3, 1)
    predictions = identify_languages(
        docs, train_language_identifier(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Two documents are linked if their fingerprints are within Hamming distance 4.
    """
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return groups.select("doc_id", fingerprint_hex, "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: words covered and items hit."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark and rank those in a weighted 5% sample."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return importance_resample(docs, benchmark).drop("variant")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts, token metrics for two public vocabularies, and filter results."""
    metrics = measure_documents(
        read_table(spark, data_dir, "documents"), load_public_vocabularies()
    )
    return evaluate_documents(metrics).drop("text_hash")


def load_public_vocabularies(
    tokenizer_dir: str | None = None,
) -> tuple[Vocabulary, ...]:
    """Load the vocabularies from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return tuple(
        Vocabulary.from_file(os.path.join(vocab_dir, name)) for name in VOCABULARY_FILES
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine training triplets: five positives per anchor and three hard negatives per positive."""
    return mine_hard_negatives(read_table(spark, data_dir, "embeddings"), is_anchor())


def is_anchor() -> Column:
    """Flag one in 50 embeddings as an anchor to query against the full set."""
    return F.col("vec_id") % 50 == 0
