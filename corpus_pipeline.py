"""Five-stage pipeline that converts raw documents into token shards.

Each stage reads the previous stage's output, and its result is materialized before the next stage
starts. Every stage handles nulls in any column, empty and very long texts, duplicate rows and
empty input. All stages except the last preserve the input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.language_id import filter_by_language, train_language_identifier
from tillbook.llm.mixing import mix_documents
from tillbook.llm.queries import MIX_CONFIG, export_tokens, read_table
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.text import stored_order
from tillbook.sources.scratch import create_scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop texts in unknown languages.

    Null texts and texts without letters are dropped, as are all rows if none is labelled. Rows are
    classified by text only, so duplicates get the same result. Tied languages split the score, so
    a text is kept if it matches up to three languages equally well.
    """
    return filter_by_language(docs, train_language_identifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping each group's row with the smallest id (nulls last).

    Identical rows count as duplicates, and all null and blank texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a 10-word shingle of a benchmark item, or all of a shorter item.

    Null and empty texts never match and are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and order documents according to the source mix, emitting each at most twice.

    Texts without words are dropped, duplicate rows count as one document, and null is a separate
    source. Upsampled copies keep their id. A seeded hash breaks ordering ties deterministically.
    """
    return mix_documents(docs, MIX_CONFIG)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards, then read them back and list every row, including duplicates.

    The stored row order is preserved, so every prefix of the shards follows the mix proportions. A
    null or empty text is encoded as just the end-of-document token, and a null id stays null.
    """
    return export_tokens(docs, order_by=stored_order())


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, deleting each stage's output once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in STAGES:
        folder = create_scratch_folder(spark)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.mode("append").parquet(folder.path)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.parquet(folder.path)
        previous_folder = folder
    return docs
