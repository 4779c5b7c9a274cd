"""Jobs that group similar materials by delivery pattern or shared suppliers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from supplycast.defaults import CUTOFF, SEED
from supplycast.features.profiles import (
    N_CLUSTERS,
    cluster_materials,
    summarize_clusters,
)
from supplycast.operators.set_similarity import find_similar_sets
from supplycast.sources.output import JobOutput, collect_records
from supplycast.sources.tables import Inputs


def material_clusters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    clusters: int = N_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster received materials by frequency, load size, volatility and recency, and report cluster summaries."""
    clustered = cluster_materials(
        Inputs(spark, input_dir).receipts, cutoff, clusters, seed
    )
    JobOutput(spark, output_dir, "material_clusters").report(
        {"clusters": collect_records(summarize_clusters(clustered))}
    )
    return clustered


def material_similarity(
    spark: SparkSession, input_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return material pairs whose supplier sets have a Jaccard similarity of at least ``threshold``.

    These pairs share supply risk. All receivals are included, regardless of timestamp, weight or status.
    """
    pairs = find_similar_sets(
        Inputs(spark, input_dir).receivals, "rm_id", "supplier_id", threshold
    )
    return pairs.toDF(
        "rm_id_a", "rm_id_b", "n_suppliers_a", "n_suppliers_b", "n_shared", "similarity"
    )
