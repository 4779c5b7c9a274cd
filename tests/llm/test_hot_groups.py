"""Data skew tests: a duplicate group with a third of all rows triggers salting without changing the results."""

from __future__ import annotations

import random

import numpy as np
import pytest

from supplycast.llm.embeddings import embedding_groups
from supplycast.llm.simhash import simhash_groups
from supplycast.operators import partitioning
from tests.llm.corpus import documents, generate_text


def copied_texts(spark):
    rng = random.Random(0)
    prefix = generate_text(rng, 600)
    suffixes = (
        generate_text(rng, rng.choice([2, 300])) if n % 3 else "" for n in range(300)
    )
    return documents(spark, [f"{prefix} {suffix}" for suffix in suffixes])


def copied_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = 1 + rng.normal(size=(300, 16)) * np.resize([0, 0.05, 0.6], (300, 1))
    rows = [(n, vector, 1) for n, vector in enumerate(vectors.tolist())]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


@pytest.mark.parametrize(
    ("table", "grouping"),
    [(copied_texts, simhash_groups), (copied_vectors, embedding_groups)],
)
def test_salting_preserves_results(spark, monkeypatch, table, grouping):
    unsalted_rows = sorted(grouping(table(spark)).collect())
    assert 100 < sum(row.component_id == 0 for row in unsalted_rows) < 300
    monkeypatch.setattr(partitioning, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 20)
    assert sorted(grouping(table(spark)).collect()) == unsalted_rows
