"""Point-in-time lookups against intervals that may overlap or leave gaps."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmill.operators.joins import join_dimension

MAX_ARRAY_INTERVALS = 256

# Timestamps are shifted to be non-negative; 2^60 microseconds more than covers the years 1 to 9999.
_LEVELS = 60
_ORIGIN = 1 << (_LEVELS - 1)
_MAX_TIME = (1 << _LEVELS) - 1


class Intervals(NamedTuple):
    """Rows mapping the join key ``on`` to a ``value`` from ``start`` to ``end`` inclusive; a null end is unbounded."""

    rows: DataFrame
    on: Sequence[str]
    start: str
    end: str
    value: str


def join_max_covering_value(
    events: DataFrame,
    event_id_col: str,
    time_col: str,
    intervals: Intervals,
    max_array_intervals: int = MAX_ARRAY_INTERVALS,
) -> DataFrame:
    """Add to each event the maximum value among the intervals that contain its timestamp.

    A key's intervals are normally joined as one small array. Keys with more than
    ``max_array_intervals`` intervals use a segment index instead, so events are never joined to
    a long history. ``events`` should be cheap to rescan.
    """
    large_keys = (
        intervals.rows.groupBy(*intervals.on)
        .count()
        .filter(f"count > {max_array_intervals}")
    )
    if large_keys.isEmpty():
        return _join_via_arrays(events, time_col, intervals, hot_in=events)

    def filter_inputs(how: str) -> tuple[DataFrame, str, Intervals]:
        event_rows, interval_rows = (
            join_dimension(df, large_keys, intervals.on, how, df)
            for df in (events, intervals.rows)
        )
        return event_rows, time_col, intervals._replace(rows=interval_rows)

    return _join_via_arrays(*filter_inputs("left_anti"), hot_in=events).unionByName(
        _join_via_segments(*filter_inputs("left_semi"), event_id_col)
    )


def _join_via_arrays(
    events: DataFrame, time_col: str, intervals: Intervals, hot_in: DataFrame
) -> DataFrame:
    rows, on, start, end, value = intervals
    histories = rows.groupBy(*on).agg(
        F.collect_list(F.struct(value, start, end)).alias("_history")
    )
    covering_expr = f"filter(_history, each -> each.{start} <= {time_col} AND coalesce(each.{end} >= {time_col}, true))"
    joined = join_dimension(events, histories, on, hot_in=hot_in)
    return joined.withColumn(value, F.expr(f"array_max({covering_expr}).{value}")).drop(
        "_history"
    )


def _join_via_segments(
    events: DataFrame, time_col: str, intervals: Intervals, event_id_col: str
) -> DataFrame:
    """Split intervals into aligned power-of-two segments, then probe one segment of each length per event."""
    rows, on, start, end, value = intervals
    segments = (
        rows.selectExpr(
            *on,
            value,
            f"unix_micros({start}) + {_ORIGIN} AS _first",
            f"coalesce(unix_micros({end}) + {_ORIGIN}, {_MAX_TIME}) AS _last",
            f"explode(sequence(0, {_LEVELS})) AS _level",
        )
        .selectExpr(
            "*",
            "shiftright(_first - 1, _level) + 1 AS _low",
            "shiftright(_last + 1, _level) - 1 AS _high",
        )
        .filter("_low <= _high")
        .selectExpr(*on, value, "_level", "explode(array(_low, _high)) AS _segment")
        .groupBy(*on, "_level", "_segment")
        .agg(F.max(value).alias(value))
    )
    probes = events.selectExpr(
        *on, event_id_col, time_col, f"explode(sequence(0, {_LEVELS})) AS _level"
    ).withColumn(
        "_segment", F.expr(f"shiftright(unix_micros({time_col}) + {_ORIGIN}, _level)")
    )
    matches = join_dimension(probes, segments, [*on, "_level", "_segment"], "inner")
    return events.join(
        matches.groupBy(event_id_col).agg(F.max(value).alias(value)),
        event_id_col,
        "left",
    )
