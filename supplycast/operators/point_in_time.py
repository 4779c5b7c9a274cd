"""Point-in-time aggregation of a material's events over time spans relative to many anchors.

*Anchors* are distinct rows with ``rm_id`` and ``anchor``, the as-of tick for computing features.
*Cells* are time buckets of events, pre-aggregated by ``rm_id`` and ``tick``. A material has only a few
per day, and no span boundary falls inside one. Both are bounded by the calendar, so a
material with a third of all events costs no more here than any other with daily arrivals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycast.functions.columns import array_of, to_aliased_columns, with_columns
from supplycast.functions.times import DAY, floor_to_day
from supplycast.operators.partitioning import fan_out, look_up, repartition_for_fanout

Closed = Literal["both", "left", "right", "neither"]

# Minimum bin size for range joins between anchors and cells.
_MIN_BLOCK = 128 * DAY


@dataclass(frozen=True)
class Span:
    """An inclusive range of tick offsets from an anchor, ``first`` to ``last``.

    ``None`` leaves that side unbounded. A SQL expression defines a bound per anchor row.
    """

    first: int | str | None
    last: int | str | None

    @property
    def bounded(self) -> bool:
        """Whether the span has both a lower and an upper bound."""
        return self.first is not None and self.last is not None

    def holds(self, anchor: str = "anchor") -> str:
        """Return a SQL predicate that checks whether ``tick`` is within the span."""
        bounds = ((">=", self.first), ("<=", self.last))
        return " AND ".join(
            f"tick {op} {anchor} + ({bound})"
            for op, bound in bounds
            if bound is not None
        )


def days_between(start: int | None, end: int | None, closed: Closed = "both") -> Span:
    """Return the span from ``start`` to ``end`` days after the anchor; negative offsets precede it."""
    return Span(
        None if start is None else start * DAY + (closed not in ("both", "left")),
        None if end is None else end * DAY - (closed not in ("both", "right")),
    )


def last_days(days: int, closed: Closed = "right") -> Span:
    """Return a lookback span of ``days`` days ending at the anchor."""
    return days_between(-days, 0, closed)


BEFORE = days_between(None, 0, "neither")
UP_TO = days_between(None, 0)
AFTER = days_between(0, None, "neither")

# Output column -> (span, one SQL aggregate call over the cells in that span).
Aggregates = Mapping[str, tuple[Span, str]]


def over(span: Span, **aggregates: str) -> dict[str, tuple[Span, str]]:
    """Define several aggregates over the same span."""
    return {name: (span, sql) for name, sql in aggregates.items()}


def distinct_anchors(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate anchors so that features are computed once per anchor."""
    return repartition_for_fanout(
        rows.select("rm_id", "anchor", *extra_columns).distinct(), "rm_id"
    )


def join_feature_blocks(anchors: DataFrame, *blocks: DataFrame) -> DataFrame:
    """Left-join feature blocks onto ``anchors``. Each input must have at most one row per anchor."""
    for block in blocks:
        anchors = anchors.join(block, ["rm_id", "anchor"], "left")
    return anchors


def join_anchor_features(rows: DataFrame, block: DataFrame) -> DataFrame:
    """Join each row to its anchor's features, handling skew when many rows share an anchor."""
    return look_up(rows, block, ["rm_id", "anchor"])


def cell_tick(tick: str = "tick", cut: str | None = None) -> str:
    """Build SQL for an event's cell tick: ``cut`` if the event is on that boundary, otherwise ``cut + 1``.

    The boundary defaults to midnight. The separate cells distinguish open from closed span bounds.
    """
    cut = cut or floor_to_day(tick)
    return f"least({tick}, {cut} + 1)"


def with_cells(
    events: DataFrame, anchors: DataFrame, bounds: Sequence[str]
) -> DataFrame:
    """Add each event's ``cell``, supporting anchors at any time of day.

    Cells are split at every midnight and at ``bounds``, the ticks where an anchor's spans begin or end.
    """
    boundaries = anchors.selectExpr(
        "rm_id", f"explode({array_of(bounds)}) AS cut"
    ).filter(f"cut != {floor_to_day('cut')}")
    boundaries_by_day = boundaries.groupBy(
        "rm_id", *to_aliased_columns(day=floor_to_day("cut"))
    ).agg(*to_aliased_columns(cuts="collect_set(cut)"))
    joined = look_up(
        with_columns(events, day=floor_to_day("tick")),
        boundaries_by_day,
        ["rm_id", "day"],
    )
    latest_boundary = "coalesce(array_max(filter(cuts, cut -> cut <= tick)), day)"
    return with_columns(joined, cell=cell_tick(cut=latest_boundary)).drop("day", "cuts")


def aggregate_at(anchor: int, events: DataFrame, aggregates: Aggregates) -> DataFrame:
    """Aggregate events per material around a single shared anchor. Events need not be bucketed into cells."""
    return events.groupBy("rm_id").agg(
        *to_aliased_columns(_build_filtered_aggregates(aggregates, f"{anchor}L"))
    )


def aggregate_around(
    anchors: DataFrame, cells: DataFrame, aggregates: Aggregates, crowded: bool = False
) -> DataFrame:
    """Add the aggregates to every anchor row. An empty span gives null, or 0 for a count.

    Set ``crowded`` if a material may have many cells per day. A skewed material's anchors are then
    salted across tasks according to its number of anchor-cell pairs.
    """
    bounded = {name: spec for name, spec in aggregates.items() if spec[0].bounded}
    running = {name: spec for name, spec in aggregates.items() if not spec[0].bounded}
    if bounded:
        anchors = _aggregate_bounded(anchors, cells, bounded, crowded)
    if running:
        anchors = _aggregate_running(anchors, cells, running)
    return anchors


def _build_filtered_aggregates(
    aggregates: Aggregates, anchor: str = "anchor"
) -> dict[str, str]:
    return {
        name: f"{sql} FILTER (WHERE {span.holds(anchor)})"
        for name, (span, sql) in aggregates.items()
    }


def _bin_for_range_join(
    anchors: DataFrame, cells: DataFrame, span: Span
) -> tuple[DataFrame, DataFrame]:
    """Explode anchors to one row per time bin that their span overlaps, and assign each cell its bin.

    With the bin in the join key, an anchor is only compared with nearby cells, and a material's
    history is distributed across many tasks.
    """
    has_fixed_bounds = isinstance(span.first, int) and isinstance(span.last, int)
    bin_size = (
        max(span.last - span.first, _MIN_BLOCK) if has_fixed_bounds else _MIN_BLOCK
    )
    first_bin, last_bin = (
        f"floor((anchor + ({bound})) / {bin_size})" for bound in (span.first, span.last)
    )
    return (
        with_columns(anchors, _block=f"explode(sequence({first_bin}, {last_bin}))"),
        with_columns(cells, _block=f"floor(tick / {bin_size})"),
    )


def join_within_span(anchors: DataFrame, events: DataFrame, span: Span) -> DataFrame:
    """Range-join each anchor to its material's events in a bounded span. Supports any number of events per day."""
    anchors, events = _bin_for_range_join(anchors, events, span)
    return (
        fan_out(events, anchors, ["rm_id", "_block"])
        .filter(span.holds())
        .drop("_block")
    )


def _outermost_bound(bounds: list[int | str], python_func, sql_func: str) -> int | str:
    bounds = list(dict.fromkeys(bounds))
    if len(bounds) == 1 or all(isinstance(bound, int) for bound in bounds):
        return python_func(bounds)
    return f"{sql_func}({', '.join(map(str, bounds))})"


def _aggregate_bounded(
    anchors: DataFrame, cells: DataFrame, aggregates: Aggregates, crowded: bool
) -> DataFrame:
    """Compute all bounded aggregates with a single range join over the enclosing span."""
    spans = [span for span, _ in aggregates.values()]
    enclosing_span = Span(
        _outermost_bound([span.first for span in spans], min, "least"),
        _outermost_bound([span.last for span in spans], max, "greatest"),
    )
    left, right = _bin_for_range_join(anchors, cells, enclosing_span)
    if crowded:
        matches = fan_out(left, right, ["rm_id", "_block"]).filter(
            enclosing_span.holds()
        )
        pairs = matches.unionByName(anchors, allowMissingColumns=True)
    else:
        right = right.withColumnsRenamed(
            {"rm_id": "_cell_rm_id", "_block": "_cell_block"}
        )
        pairs = left.join(
            right,
            F.expr(
                f"rm_id = _cell_rm_id AND _block = _cell_block AND {enclosing_span.holds()}"
            ),
            "left",
        )
    return pairs.groupBy(anchors.columns).agg(
        *to_aliased_columns(_build_filtered_aggregates(aggregates))
    )


def _aggregate_running(
    anchors: DataFrame, cells: DataFrame, aggregates: Aggregates
) -> DataFrame:
    """Compute running aggregates with a window over the union of anchors and cells, scaling linearly in both."""

    def window_sql(span: Span) -> str:
        direction, offset = (
            ("ASC", -span.last) if span.first is None else ("DESC", span.first)
        )
        end = f"{offset}L PRECEDING" if offset >= 0 else f"{-offset}L FOLLOWING"
        return f"PARTITION BY rm_id ORDER BY tick {direction} RANGE BETWEEN UNBOUNDED PRECEDING AND {end}"

    anchor_rows = anchors.selectExpr("rm_id", "anchor AS tick", "struct(*) AS _anchor")
    timeline = cells.unionByName(anchor_rows, allowMissingColumns=True)
    window_columns = {
        name: f"{sql} OVER ({window_sql(span)})"
        for name, (span, sql) in aggregates.items()
    }
    aggregated = timeline.select("_anchor", *to_aliased_columns(window_columns)).filter(
        "_anchor IS NOT NULL"
    )
    return aggregated.select("_anchor.*", *window_columns)
