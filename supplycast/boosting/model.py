"""Scoring, feature importance and persistence for fitted quantile models."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycast.boosting.settings import Settings
from supplycast.boosting.trees import Tree, apply_trees, bin_features
from supplycast.errors import InputError
from supplycast.functions.columns import array_of
from supplycast.sources.storage import Storage


class RoundScore(NamedTuple):
    """Mean loss and under-forecast rate after a boosting round. Validation metrics are None without validation rows."""

    train_loss: float
    train_under_rate: float
    valid_loss: float | None
    valid_under_rate: float | None


def build_feature_vector(df: DataFrame, features: Sequence[str]) -> str:
    """Build a SQL array expression of ``features`` in the given order, replacing null and NaN with 0.

    Single precision is sufficient for binning and masks rounding noise from distributed sums.
    """
    missing_cols = sorted(set(features) - set(df.columns))
    if missing_cols:
        raise InputError(
            f"The model needs feature columns that are missing: {', '.join(missing_cols)}."
        )
    return array_of(
        f"coalesce(nanvl(CAST(`{name}` AS FLOAT), 0F), 0F)" for name in features
    )


@dataclass(frozen=True)
class QuantileModel:
    """A base prediction plus the trees up to the best round. ``curve`` holds metrics for every round that was run."""

    settings: Settings
    features: Sequence[str]
    edges: list[np.ndarray]
    start: float
    trees: list[Tree]
    curve: list[RoundScore]

    @property
    def best_round(self) -> int:
        """The number of trees in use."""
        return len(self.trees)

    @property
    def score(self) -> RoundScore:
        """The metrics of the best round."""
        return self.curve[self.best_round]

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total split gain in descending order, breaking ties by name."""
        gains = [
            sum(tree.gains.get(index, 0.0) for tree in self.trees)
            for index in range(len(self.features))
        ]
        importances = zip(self.features, (gain / (sum(gains) or 1) for gain in gains))
        return dict(sorted(importances, key=lambda entry: (-entry[1], entry[0])))

    def important_features(self) -> list[str]:
        """Return the features whose importance is at least the median."""
        importances = self.importances()
        median = np.median(list(importances.values()))
        return [
            name for name, importance in importances.items() if importance >= median
        ]

    def summary(self, top_n: int | None = 20) -> dict:
        """Return the settings, best-round metrics and top feature importances for reporting."""
        top_importances = dict(list(self.importances().items())[:top_n])
        return {
            "settings": asdict(self.settings),
            "best_round": self.best_round,
            **self.score._asdict(),
            "importances": top_importances,
        }

    def forecast(self, df: DataFrame) -> Column:
        """Return a column of raw forecasts. ``df`` must contain the model's feature columns."""
        edges = self.edges
        base_prediction = self.start
        trees = self.trees

        @F.arrow_udf("double")
        def quantile_forecast(vectors: pa.Array) -> pa.Array:
            feature_matrix = (
                vectors.flatten().to_numpy().reshape(len(vectors), len(edges))
            )
            return pa.array(
                apply_trees(
                    np.full(len(vectors), base_prediction),
                    trees,
                    bin_features(feature_matrix, edges),
                )
            )

        return quantile_forecast(F.expr(build_feature_vector(df, self.features)))

    def record(self) -> dict:
        """Serialize the model to a JSON-compatible dict."""
        trees = [
            {
                "levels": [level.tolist() for level in tree.levels],
                "values": tree.values.tolist(),
                "gains": tree.gains,
                "sizes": tree.sizes.tolist(),
            }
            for tree in self.trees
        ]
        serialized_fields = {
            "settings": asdict(self.settings),
            "edges": [bin_edges.tolist() for bin_edges in self.edges],
            "trees": trees,
        }
        return vars(self) | serialized_fields | {"best_round": self.best_round}

    @classmethod
    def from_record(cls, record: dict) -> QuantileModel:
        """Deserialize a model from the output of :meth:`record`."""
        trees = [
            Tree(
                levels=[np.array(level) for level in tree["levels"]],
                values=np.array(tree["values"]),
                gains={int(feature): gain for feature, gain in tree["gains"].items()},
                sizes=np.array(tree.get("sizes", []), int),
            )
            for tree in record["trees"]
        ]
        edges = [np.array(bin_edges, np.float32) for bin_edges in record["edges"]]
        curve = [RoundScore(*score) for score in record["curve"]]
        return cls(
            Settings(**record["settings"]),
            tuple(record["features"]),
            edges,
            record["start"],
            trees,
            curve,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        Storage(spark).write_text(str(path), json.dumps(self.record()))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QuantileModel:
        """Load a model written by :meth:`save`."""
        return cls.from_record(json.loads(Storage(spark).read_text(str(path))))


def with_forecasts(df: DataFrame, **models: QuantileModel) -> DataFrame:
    """Add each model's raw forecast as a column named after its keyword argument."""
    return df.withColumns({name: model.forecast(df) for name, model in models.items()})
