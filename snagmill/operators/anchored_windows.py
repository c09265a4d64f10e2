"""Fixed-length windows anchored at their first event, for keys with any number of events.

Each window's start depends on the previous window's start, which would normally require a sequential
scan per key. However, a slice of a key's events can be summarised independently of earlier slices, as
a small lookup table from the incoming window's end time to the window still open at the end of the
slice. Chaining these summaries gives each slice its initial state, so all slices are scanned in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmill.operators.joins import union_all
from snagmill.operators.ordering import add_row_numbers

_MIN_TIME = np.iinfo(np.int64).min


def assign_anchored_windows(
    events: DataFrame, length: int, slice_rows: int = 500_000
) -> DataFrame:
    """Assign each event (key, sequence, time, weight) its window ``start`` and its ``position`` in that window.

    Events are processed per key in order of their unique ``sequence``. An event whose integer ``time`` is
    more than ``length`` after the current start opens a new window; all others, including out-of-order
    events, join the current window.
    ``weight`` is 1, except for a key's first row, which may represent an existing window with that many events.
    """
    ordered = add_row_numbers(events, ["key", "sequence"], "row")
    sliced = ordered.rows.selectExpr(
        "key",
        "sequence",
        "time",
        "row",
        "row - weight AS origin",
        f"row div {ordered.slice_rows(slice_rows)} AS slice",
    )

    # An incoming window cannot start later than the key's maximum time in the preceding slices.
    preceding_slices = "PARTITION BY last.key ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    end_bounds = (
        sliced.groupBy("slice")
        .agg(F.expr("max(struct(key, time)) AS last"))
        .selectExpr(
            "slice AS number",
            f"max(last.time) OVER ({preceding_slices}) + {length} AS latest_end",
        )
        .dropna()
    )

    def summarise(rows: pd.DataFrame, end_bound: pd.DataFrame) -> pd.DataFrame:
        return _summarise_slice(
            rows, length, max(end_bound["latest_end"], default=_MIN_TIME)
        )

    def propagate_windows(summaries: pd.DataFrame) -> pd.DataFrame:
        return _propagate_open_windows(summaries, length)

    def assign_windows(rows: pd.DataFrame) -> pd.DataFrame:
        return _assign_slice_windows(rows, length)

    open_windows = (
        sliced.groupBy("slice")
        .cogroup(end_bounds.groupBy("number"))
        .applyInPandas(
            summarise,
            "key string, slice bigint, opens_before bigint, time bigint, origin bigint",
        )
        .groupBy("key")
        .applyInPandas(
            propagate_windows, "key string, slice bigint, time bigint, origin bigint"
        )
        .withColumns({"row": F.lit(-1), "sequence": F.lit(0)})
    )
    return (
        union_all([sliced, open_windows])
        .groupBy("slice")
        .applyInPandas(
            assign_windows, "key string, sequence bigint, start bigint, position bigint"
        )
    )


def _summarise_slice(rows: pd.DataFrame, length: int, latest_end: int) -> pd.DataFrame:
    """For the slice's last key, map each possible first anchor event to the window open at the end of the slice."""
    rows = rows.sort_values("row")
    rows = rows[rows["key"] == rows["key"].iloc[-1]]
    anchors = rows[rows["time"] > rows["time"].cummax().shift(fill_value=_MIN_TIME)]
    times = anchors["time"].to_numpy()
    next_anchor = np.searchsorted(times, times + length, side="right")
    last_anchor = np.where(next_anchor < len(times), next_anchor, np.arange(len(times)))
    while (last_anchor[last_anchor] != last_anchor).any():
        last_anchor = last_anchor[last_anchor]
    transitions = (
        anchors.iloc[last_anchor]
        .assign(opens_before=times)
        .head(np.searchsorted(times, latest_end, side="right") + 1)
    )
    is_run_end = np.diff(transitions["row"], append=-1) != 0
    return transitions.loc[
        is_run_end, ["key", "slice", "opens_before", "time", "origin"]
    ]


def _propagate_open_windows(summaries: pd.DataFrame, length: int) -> pd.DataFrame:
    """For one key, return the open window that carries over from each slice to the next."""
    open_windows, window_end = [], _MIN_TIME
    for slice_id, transitions in summaries.sort_values("opens_before").groupby("slice"):
        index = transitions["opens_before"].searchsorted(window_end, side="right")
        if index < len(transitions):
            window = transitions.iloc[index]
            window_end = window["time"] + length
        open_windows.append(
            (window["key"], slice_id + 1, window["time"], window["origin"])
        )
    return pd.DataFrame(open_windows, columns=["key", "slice", "time", "origin"])


def _assign_slice_windows(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    rows = rows.sort_values("row")
    key_ids = (rows["key"] != rows["key"].shift()).cumsum().to_numpy()
    running_max = rows["time"].groupby(key_ids).cummax().to_numpy()
    # Pack the key and time rank into one ascending integer, so one binary search finds every row's next anchor.
    times = np.unique(running_max)
    sort_keys, end_keys = (
        key_ids << 32 | np.searchsorted(times, running_max + offset, side="right")
        for offset in (0, length)
    )
    jumps = np.append(np.searchsorted(sort_keys, end_keys, side="right"), len(rows))
    anchors = np.zeros(1, np.int64)
    while anchors[-1] < len(rows):
        anchors = np.append(anchors, jumps[anchors])
        jumps = jumps[jumps]
    row_anchors = anchors[
        np.searchsorted(anchors, np.arange(len(rows)), side="right") - 1
    ]
    starts = rows["time"].to_numpy()[row_anchors]
    origins = rows["origin"].to_numpy()[row_anchors]
    assigned = rows.assign(start=starts, position=rows["row"] - origins)
    return assigned.loc[assigned["row"] >= 0, ["key", "sequence", "start", "position"]]
