"""Loader for the reference SQL that defines each query's expected result.

Each package keeps these statements in its ``sql`` folder. They run on DuckDB over views named after
the shop's tables and are not tuned for scale. Tests compare the Spark results against them.
A ``${package.name}`` placeholder expands to the text of another statement.
"""

import re
from importlib.resources import files


def load_query(package: str, name: str) -> str:
    """Load the SQL for ``name`` from a subpackage such as ``reports``, expanding placeholders."""
    text = (files(f"tillbook.{package}") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\$\{(\w+)\.(\w+)\}", lambda match: load_query(*match.groups()), text
    )
