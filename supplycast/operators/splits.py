"""Train/validation splits and time-series cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from supplycast.defaults import SEED
from supplycast.errors import SettingError
from supplycast.functions.columns import to_aliased_columns, with_columns
from supplycast.functions.hashing import random_key
from supplycast.operators.ranking import with_position

IS_TRAIN = "split = 'train'"
IS_VALIDATION = "split = 'validation'"

TRAIN_SHARE = 0.8


def split_in_order(
    df: DataFrame, order: Sequence[str], train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Add ``position`` and ``split`` columns based on the sort order.

    The first ``train_share`` of the rows, rounded down, are assigned to training and the rest to validation.
    """
    if not 0 <= train_share <= 1:
        raise SettingError(f"train_share must lie between 0 and 1, not {train_share}.")
    fraction = Fraction(train_share).limit_denominator(10_000)
    train_size = f"group_size * {fraction.numerator} DIV {fraction.denominator}"
    split_expr = f"if(position < {train_size}, 'train', 'validation')"
    return with_columns(with_position(df, order), split=split_expr).drop("group_size")


def up_to(boundary: Row | None) -> Column:
    """Return a predicate matching rows that sort at or before ``boundary``.

    ``boundary`` holds the values of the sort columns. If it is None, no rows match.
    """
    if boundary is None:
        return F.lit(False)
    boundary_literals = [
        F.lit(value).alias(name) for name, value in boundary.asDict().items()
    ]
    return F.struct(*boundary.asDict()) <= F.struct(*boundary_literals)


def with_split(
    df: DataFrame, order: Sequence[str], train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Add the same ``split`` column as :func:`split_in_order`. ``order`` must uniquely identify each row.

    Only the ordering columns are sorted to find the last training row, which avoids shuffling a wide matrix.
    """
    train_keys_df = split_in_order(df.select(*order), order, train_share).filter(
        IS_TRAIN
    )
    last_train_key = train_keys_df.agg(F.max(F.struct(*order))).first()[0]
    return df.withColumn(
        "split", F.when(up_to(last_train_key), "train").otherwise("validation")
    )


def split_at_random(
    df: DataFrame, key: str, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a random ``split`` with exact sizes, determined only by ``seed`` and the unique ``key``."""
    keyed_df = with_columns(df, lot=random_key(seed, "split", key))
    return with_split(keyed_df, ["lot", key], train_share).drop("lot")


def with_expanding_folds(
    df: DataFrame, order: Sequence[str], n_folds: int = 3, gap: int = 0
) -> DataFrame:
    """Explode rows into expanding-window folds, adding ``fold``, ``position`` and ``role`` columns.

    The last rows form ``n_folds`` test blocks of n div (n_folds + 1) rows each. Each fold trains on all
    rows before its test block except the last ``gap`` rows, whose labels might overlap the test labels.
    """
    positioned_df = with_columns(
        with_position(df, order), _block=f"group_size DIV {n_folds + 1}"
    )
    folds_df = with_columns(
        positioned_df.filter("_block > 0"), fold=f"explode(sequence(1, {n_folds}))"
    )
    test_start = f"group_size - ({n_folds + 1} - fold) * _block"
    role_expr = (
        f"CASE WHEN position < {test_start} - {gap} THEN 'train'"
        f" WHEN position BETWEEN {test_start} AND {test_start} + _block - 1 THEN 'test' END"
    )
    return folds_df.select(
        "fold", *df.columns, "position", *to_aliased_columns(role=role_expr)
    ).filter("role IS NOT NULL")
