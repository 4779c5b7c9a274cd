"""Gradient-boosted trees with pinball loss, which Spark ML's ``GBTRegressor`` does not support."""

from supplycast.boosting.model import QuantileModel, with_forecasts
from supplycast.boosting.settings import Settings
from supplycast.boosting.training import TrainingSet

__all__ = ["QuantileModel", "Settings", "TrainingSet", "with_forecasts"]
