"""Spark ML estimator, model and evaluator wrappers for quantile boosting."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasValidationIndicatorCol,
)
from pyspark.sql import DataFrame

from supplycast.boosting.model import QuantileModel
from supplycast.boosting.settings import Settings
from supplycast.boosting.training import TrainingSet
from supplycast.defaults import QUANTILE
from supplycast.functions.loss import pinball_loss


class QuantileBoostingModel(Model, HasPredictionCol):
    """Adds a raw forecast column. Use ``fitted`` to save or inspect the underlying model."""

    def __init__(self, model: QuantileModel, predictionCol: str = "prediction") -> None:
        super().__init__()
        self.fitted = model
        self._set(predictionCol=predictionCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getPredictionCol(), self.fitted.forecast(dataset)
        )


class QuantileBoostingRegressor(
    Estimator, HasInputCols, HasLabelCol, HasPredictionCol, HasValidationIndicatorCol
):
    """Fits boosted trees on the numeric ``inputCols``. ``keyCol`` identifies a row."""

    settings = Param(Params._dummy(), "settings", "how the trees are fitted")
    keyCol = Param(Params._dummy(), "keyCol", "column that identifies a row")

    def __init__(
        self,
        *,
        inputCols: Sequence[str],
        keyCol: str,
        settings: Settings = Settings(),
        **columns: str,
    ) -> None:
        super().__init__()
        self._set(
            inputCols=list(inputCols), keyCol=keyCol, settings=settings, **columns
        )

    def _fit_each(
        self, dataset: DataFrame, settings: Sequence[Settings]
    ) -> list[QuantileBoostingModel]:
        validation_expr = (
            self.getValidationIndicatorCol()
            if self.isDefined(self.validationIndicatorCol)
            else "false"
        )
        training_set = TrainingSet(
            dataset,
            self.getInputCols(),
            self.getOrDefault(self.keyCol),
            self.getLabelCol(),
            validation_expr,
        )
        return [
            QuantileBoostingModel(model, self.getPredictionCol())
            for model in training_set.fit(*settings)
        ]

    def _fit(self, dataset: DataFrame) -> QuantileBoostingModel:
        return self._fit_each(dataset, [self.getOrDefault(self.settings)])[0]

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, QuantileBoostingModel]]:
        """Fit one model per param map, sharing passes over the data when only ``settings`` is overridden."""
        if any(
            param != self.settings for param_map in paramMaps for param in param_map
        ):
            return super().fitMultiple(dataset, paramMaps)
        settings = [
            param_map.get(self.settings, self.getOrDefault(self.settings))
            for param_map in paramMaps
        ]
        return enumerate(self._fit_each(dataset, settings))


class PinballEvaluator(Evaluator, HasLabelCol, HasPredictionCol):
    """Evaluates the mean pinball loss at a given quantile."""

    def __init__(self, quantile: float = QUANTILE, **columns: str) -> None:
        super().__init__()
        self.quantile = quantile
        self._set(**columns)

    def _evaluate(self, dataset: DataFrame) -> float:
        loss_expr = pinball_loss(
            self.getLabelCol(), self.getPredictionCol(), self.quantile
        )
        return dataset.selectExpr(f"avg({loss_expr})").first()[0]

    def isLargerBetter(self) -> bool:
        """Return False, since lower loss is better."""
        return False
