"""Per-material delivery profiles and clustering of materials with similar delivery patterns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from supplycast.defaults import SEED
from supplycast.features.history import SPAN_DAYS
from supplycast.functions.columns import double, to_aliased_columns
from supplycast.functions.numbers import is_finite
from supplycast.functions.times import datetime_to_tick, full_days_between
from supplycast.operators.kmeans import with_clusters
from supplycast.operators.receipts import TOTAL_WEIGHT
from supplycast.sources.storage import materialize

N_CLUSTERS = 4

# Sentinel cluster ID for materials with no receipts.
NO_CLUSTER = -1

CLUSTERING_FEATURES = ("frequency", "avg_delivery", "cv", "days_since_last")
STANDARDIZED_COLUMNS = tuple(f"z_{feature}" for feature in CLUSTERING_FEATURES)

# A feature with a standard deviation below this is constant up to rounding error.
_MIN_STDDEV = 1e-9


def build_delivery_profiles(receipts: DataFrame, cutoff: date) -> DataFrame:
    """Summarize receipts per material: count, total and mean weight, coefficient of variation, recency and frequency."""
    totals = receipts.groupBy("rm_id").agg(
        *to_aliased_columns(
            num_deliveries="count(*)",
            total_weight=TOTAL_WEIGHT,
            avg_delivery="avg(net_weight)",
        ),
        *to_aliased_columns(
            std="stddev_samp(net_weight)", first_tick="min(tick)", last_tick="max(tick)"
        ),
    )
    features = to_aliased_columns(
        cv="if(avg_delivery > 0, std / avg_delivery, 0)",
        days_since_last=full_days_between("last_tick", str(datetime_to_tick(cutoff))),
        frequency=f"coalesce(try_divide(num_deliveries, {SPAN_DAYS}), 0)",
    )
    return totals.select(
        "rm_id", "num_deliveries", "total_weight", "avg_delivery", *features
    )


def standardize_profiles(profiles: DataFrame) -> DataFrame:
    """Log-transform the features and convert them to z-scores. Negative, null and non-finite inputs count as 0."""
    log_exprs = {
        name: f"log1p(if({is_finite(name)} AND {name} > 0, {name}, 0))"
        for name in CLUSTERING_FEATURES
    }
    log_profiles = materialize(profiles.select("rm_id", *to_aliased_columns(log_exprs)))
    stats = log_profiles.agg(
        *to_aliased_columns(
            {name: f"struct(avg({name}), stddev_pop({name}))" for name in log_exprs}
        )
    ).first()
    z_scores = (
        (
            f"({name} - {double(mean)}) / {double(stddev)}"
            if (stddev or 0) >= _MIN_STDDEV
            else "0D"
        )
        for name, (mean, stddev) in zip(log_exprs, stats)
    )
    return log_profiles.select(
        "rm_id", *to_aliased_columns(dict(zip(STANDARDIZED_COLUMNS, z_scores)))
    )


def cluster_materials(
    receipts: DataFrame, cutoff: date, n_clusters: int = N_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Return each received material's standardized profile, ``cluster`` and ``distance`` to the cluster centroid."""
    profiles = standardize_profiles(build_delivery_profiles(receipts, cutoff))
    return materialize(
        with_clusters(profiles, STANDARDIZED_COLUMNS, "rm_id", n_clusters, seed)
    )


def summarize_clusters(clustered_profiles: DataFrame) -> DataFrame:
    """Return the material count and mean profile of each cluster."""
    means = {name: f"avg({name})" for name in STANDARDIZED_COLUMNS}
    return (
        clustered_profiles.groupBy("cluster")
        .agg(*to_aliased_columns(n_materials="count(*)"), *to_aliased_columns(means))
        .orderBy("cluster")
    )
