"""Small test corpora and shared helpers. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.compare import sql_tuples
from tillbook.sources.literal import create_literal_df
from tillbook.sql import load_query

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """row key _key _salt _rows pick content digest slice salt keep_id group_size kept score
    predicted lang_pred fingerprint group component_id size target copies document words position
    shingle n_words n_hit host wrapper start n_tokens count problem""".split()

SYLLABLES = {
    "north": "sk ol vin dra th ulf gar hei mm".split(),
    "south": "la ri mo sé ta ño lu ca vi".split(),
    "east": "да ни ков ск ой ре мя лу".split(),
}


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, special characters, a huge text and duplicate rows and ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "ÉCOLE École école İ ß 😀 \x00 x\x1fy"),
        (904, "One"),
        (905, generate_text(905, 70_000)),
        (906, generate_text(906, 30)),
        (906, generate_text(906, 30)),
        (907, generate_text(907, 30)),
        (907, generate_text(908, 30)),
        (None, generate_text(909, 30)),
        (None, None),
        (-(2**63), generate_text(910, 30)),
    ]


def documents(
    spark: SparkSession,
    rows: Sequence[Sequence[object]],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame, adding ``CONFLICTING_COLUMNS`` to test name collisions."""
    df = create_literal_df(spark, rows, schema).repartition(3)
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using set unions."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def run_reference_sql(data_dir: str, query_name: str) -> list[tuple]:
    return sql_tuples(data_dir, load_query("llm", query_name))
