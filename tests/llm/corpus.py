"""Small synthetic corpora and helpers for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Edge cases: null, empty and blank strings, non-Latin scripts, unusual whitespace and combining marks.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "1234 !!",
    "Two words",
    " lead and trail  \n",
    "It's I'LL we've 'tis don't.",
    "a  b   c \n\n d\r\ne\x0bf\x0cg\x1ch",
    "no  break  space   em　 \u0085 next   line",
    "ΟΔΟΣ İstanbul ẞtraße Ǆ Привет, мир.",
    "é å ́ Å. Å",
    "漢字とかな😀😀 mixed 👩‍👩‍👧 end",
    "﻿bom \x00 nul",
    "a <|endoftext|> b  <|startoftext|>c<|endoftext|>, <|ENDOFTEXT|> </w>",
]


def generate_text(
    rng: random.Random,
    n_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ne", "sú"),
) -> str:
    """Generate sentences of random words."""
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add extra columns, including ones whose names may collide with an operator's internal columns."""
    extra_columns = (
        *names,
        "key",
        "id",
        "row",
        "_salt",
        "_own",
        "_other",
        "_found",
        "_record",
        "a.b",
    )
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in dict.fromkeys(extra_columns))
    )


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list:
    """Collect the rows sorted by ID, with nulls last."""
    return sorted(
        df.collect(), key=lambda row: (row[id_column] is None, row[id_column])
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using a naive algorithm."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_exchanges_above_scans(df: DataFrame, column: str) -> int:
    """Count the shuffle and broadcast exchanges between the plan root and the scans that read ``column``."""

    def count_exchanges(node, exchanges_above: int) -> int:
        children = [node.children().apply(i) for i in range(node.children().size())]
        if not children:
            return exchanges_above * (column in list(node.schema().fieldNames()))
        return sum(
            count_exchanges(
                child, exchanges_above + node.nodeName().endswith("Exchange")
            )
            for child in children
        )

    return count_exchanges(df._jdf.queryExecution().executedPlan().initialPlan(), 0)


def run_sql(sql: str, input_dir: str) -> list[tuple]:
    """Run a DuckDB query on the directory's corpus tables and return the sorted rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            if (path := Path(input_dir, f"{name}.parquet")).exists():
                connection.register(name, pq.read_table(path))
        return sorted(connection.sql(sql).fetchall())
