"""Exponentially decayed sums over each material's daily series, computed with window functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from supplycast.functions.columns import double, with_columns

# Time steps per block. With a decay of 0.5, 0.5 ** -_BLOCK is about 1e154, far from overflow.
_BLOCK = 512


def with_decayed_sums(
    df: DataFrame, time_col: str, sum_specs: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """Add running sums per material, with each term multiplied by ``decay`` once per elapsed time step.

    ``sum_specs`` maps output names to (term, decay), and ``time_col`` counts steps from 0. The recurrence
    becomes a running sum once each term is divided by its cumulative decay. That factor would overflow on a
    long history, so the sum restarts in each block. Results from the few earlier blocks are carried over once,
    on a block's first row, and all window operations share the same sort order.
    """
    material_window_spec = f"PARTITION BY rm_id ORDER BY _block, {time_col}"
    block_window = f"OVER (PARTITION BY rm_id, _block ORDER BY {time_col})"
    decay_exprs = {}
    block_sum_exprs = {}
    carry_exprs = {}
    total_exprs = {}
    for name, (term, decay) in sum_specs.items():
        block_sum_col = f"_own_{name}"
        factor = double(decay)
        decay_exprs[f"_left_{name}"] = f"pow({factor}, _step)"
        block_sum_exprs[block_sum_col] = (
            f"_left_{name} * sum(({term}) * pow({factor}, -_step)) {block_window}"
        )
        carry_term = f"coalesce(ended.{block_sum_col}, 0) * pow({factor}, _block * {_BLOCK} - ended.{time_col})"
        carry_sum = (
            f"aggregate(_block_ends, 0D, (total, ended) -> total + {carry_term})"
        )
        carry_exprs[f"_start_{name}"] = f"CASE WHEN _opens THEN {carry_sum} END"
        filled_carry = f"last(_start_{name}, true) OVER ({material_window_spec} ROWS UNBOUNDED PRECEDING)"
        total_exprs[name] = (
            f"{block_sum_col} + _left_{name} * coalesce({filled_carry}, 0D)"
        )

    blocks = with_columns(
        df, _block=f"{time_col} DIV {_BLOCK}", _step=f"{time_col} % {_BLOCK}"
    )
    blocks = with_columns(with_columns(blocks, decay_exprs), block_sum_exprs)
    boundary_exprs = {
        "_opens": f"lag(_block) OVER ({material_window_spec}) < _block",
        "_closes": f"lead(_block) OVER ({material_window_spec}) > _block",
    }
    block_end = (
        f"CASE WHEN _closes THEN struct({', '.join([time_col, *block_sum_exprs])}) END"
    )
    preceding_window = f"OVER ({material_window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    blocks = with_columns(
        with_columns(blocks, boundary_exprs),
        _block_ends=f"collect_list({block_end}) {preceding_window}",
    )
    return with_columns(with_columns(blocks, carry_exprs), total_exprs).select(
        *df.columns, *sum_specs
    )
