"""Whether one forecast really loses less than another, by a paired Poisson bootstrap (Chamandy et al., 2012).

The tasks of a material overlap and err together, so whole materials are resampled. Each gets a Poisson weight
per replicate from a hash of its id. That needs no coordination between tasks, repeats itself when one is
retried, and gives every forecast the same resample, so that luck which they share cancels out.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame

from supplycast.defaults import SEED
from supplycast.errors import SettingError
from supplycast.functions.columns import double, to_aliased_columns, with_columns
from supplycast.operators.partitioning import repartition_for_fanout

REPLICATES = 1000
CONFIDENCE = 0.9

# How many of the 32-bit numbers give a Poisson weight of at most 0, 1, 2 and so on, at a mean of 1.
POISSON_CDF_THRESHOLDS = [
    round(2**32 * share)
    for share in accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
]


def bootstrap_means(
    totals: DataFrame, by: str, unit: str, replicates: int, seed: int
) -> DataFrame:
    """From each unit's ``total`` and number ``n`` of rows, every group's ``mean`` per ``replicate``.

    Replicate 0 takes each unit once. A replicate that draws none of a group's units has a null mean.
    """
    lot = f"CAST(conv(left(md5(concat_ws(':', {seed}, replicate, {unit})), 8), 16, 10) AS BIGINT)"
    copies = with_columns(
        repartition_for_fanout(totals, unit),
        replicate=f"explode(sequence(0, {replicates}))",
    )
    drawn = " + ".join(f"int(_lot >= {step})" for step in POISSON_CDF_THRESHOLDS)
    weighted = with_columns(
        with_columns(copies, _lot=lot), _weight=f"if(replicate = 0, 1, {drawn})"
    )
    return weighted.groupBy(by, "replicate").agg(
        *to_aliased_columns(mean="try_divide(sum(_weight * total), sum(_weight * n))")
    )


def bootstrap_loss_intervals(
    losses: DataFrame,
    by: str,
    unit: str,
    replicates: int = REPLICATES,
    confidence: float = CONFIDENCE,
    seed: int = SEED,
) -> DataFrame:
    """Per forecast ``by``, its mean ``loss`` and its ``gap`` to the leader, each with a ``_low`` and ``_high`` bound.

    All forecasts should cover the same rows. The leader has the least loss on the rows as they are; ties go to
    the smaller name. A ``gap_low`` above 0 means that the leader's advantage is no accident of the units at hand.
    ``win_share`` is the share of replicates in which the forecast loses least; tied ones split a win. Losses
    that agree to six decimals tie. Rows with a null forecast, unit or loss are ignored.
    """
    if replicates < 1 or not 0 < confidence < 1:
        raise SettingError(
            "replicates must be at least 1, and confidence must lie strictly between 0 and 1."
        )
    totals = (
        losses.dropna(subset=[by, unit, "loss"])
        .groupBy(by, unit)
        .agg(*to_aliased_columns(total="sum(loss)", n="count(*)"))
    )
    means = bootstrap_means(totals, by, unit, replicates, seed).filter(
        "mean IS NOT NULL"
    )
    observed = with_columns(
        means, loss=f"max(if(replicate = 0, mean, NULL)) OVER (PARTITION BY {by})"
    )
    rivals = "OVER (PARTITION BY replicate)"
    compared = with_columns(
        observed,
        behind=f"mean - min_by(mean, struct(round(loss, 6), {by})) {rivals}",
        wins=f"int(round(mean, 6) = min(round(mean, 6)) {rivals})",
    )
    shared = with_columns(compared, share=f"wins / sum(wins) {rivals}")

    def bounds(name: str, value: str) -> dict[str, str]:
        levels = {"low": (1 - confidence) / 2, "high": (1 + confidence) / 2}
        resampled = f"if(replicate > 0, {value}, NULL)"
        return {
            f"{name}_{end}": f"percentile({resampled}, {double(level)})"
            for end, level in levels.items()
        }

    figures = {
        "loss": "max(loss)",
        **bounds("loss", "mean"),
        "gap": "min_by(behind, replicate)",
    }
    figures |= {
        **bounds("gap", "behind"),
        "win_share": "avg(share) FILTER (WHERE replicate > 0)",
    }
    return shared.groupBy(by).agg(*to_aliased_columns(figures))
