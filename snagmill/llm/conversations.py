"""Detect defects in chat transcripts and repair their structure with minimum-cost edits.

A valid conversation is either empty, or an optional system turn followed by pairs of user and
assistant turns; roles are matched on their first letter. A turn's defect is the first that applies:

- *blank*: the text is empty or only whitespace;
- *duplicate*: an earlier turn of the conversation has the same role and text;
- *truncated*: the last non-whitespace character is not one of ``.!?``.

Blank and duplicate turns must be deleted. `edit_paths` defines the costs and chooses the edits.

Conversations are processed in segments of at most ``segment_turns`` turns, and the text is never passed
to the solver. A conversation that fits in one segment takes one shuffle. Longer ones are range-sorted,
each segment is condensed to a few edges, and a tree aggregation over those edges finds each segment's
entry and exit states on the optimal path. Both strategies give the same edits, and no task holds an
entire long conversation in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snagmill.llm import edit_paths
from snagmill.llm.edit_paths import DONE, START, Edge
from snagmill.operators.joins import join_dimension, union_all
from snagmill.operators.ordering import add_row_numbers, with_preceding_aggregates
from snagmill.runtime import materialize

MAX_SEGMENT_TURNS = 512
DEFECT_TYPES = ("blank", "duplicate", "truncated")
METRIC_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

_TURN_SORT_COLUMNS = ("turn", "role", "text")
_LAST_CHAR_SQL = r"right(rtrim(' \t\n\u000B\u000C\r', text), 1)"
_EDGES_TYPE = "array<struct<source: int, target: int, cost: bigint, digits: string>>"
_STATE_FIELDS = [("source", pa.int32()), ("target", pa.int32())]
_ARROW_EDGES_TYPE = pa.list_(
    pa.struct([*_STATE_FIELDS, ("cost", pa.int64()), ("digits", pa.string())])
)
_ARROW_EDITS_TYPE = pa.list_(
    pa.struct([("letter", pa.string()), ("place", pa.int32()), ("role", pa.string())])
)


@dataclass(frozen=True)
class RepairResult:
    """Repaired segments of single-segment (``whole``) and, if any, multi-segment (``split``) conversations."""

    whole: DataFrame
    split: DataFrame | None

    def turns(self) -> DataFrame:
        """Return the repaired turns: conv_id, turn (consecutive from 0), role, text, edit (K, R or I), source_turn."""
        parts = [self.whole.selectExpr("conversation", "repaired", "0L AS earlier")]
        if self.split is not None:
            sizes = self.split.selectExpr(
                "conversation",
                "segment",
                "repaired",
                "bigint(size(repaired)) AS earlier",
            )
            parts.append(
                with_preceding_aggregates(
                    sizes,
                    "conversation",
                    "segment",
                    MAX_SEGMENT_TURNS,
                    {"earlier": F.sum},
                )
            )
        exploded = union_all(parts).selectExpr(
            "conversation", "earlier", "posexplode(repaired) AS (place, row)"
        )
        return exploded.selectExpr(
            "conversation.conv_id", "nvl(earlier, 0) + place AS turn", "row.*"
        )

    def report(self, roster: DataFrame | None = None) -> DataFrame:
        """Return the `METRIC_COLUMNS`, the ``audit`` string of edit codes and ``repaired_sha256`` per conversation.

        ``gaps`` counts the turn numbers missing between the first and the last, and ``illegal`` counts
        invalid role transitions between adjacent turns. The digest covers the repaired turns formatted
        as ``role:text`` lines. If ``roster`` is given, the result has one row per conv_id in it, and a
        conversation without turns gets zero metrics, an empty audit and the digest of an empty string.
        """
        lines_sql = (
            "array_join(transform(repaired, row -> row.role || ':' || row.text), '\n')"
        )
        columns = ("conversation", *METRIC_COLUMNS, "audit")
        report_df = self.whole.selectExpr(
            *columns, f"sha2({lines_sql}, 256) AS repaired_sha256"
        )
        if self.split is not None:
            segments = self.split.selectExpr(
                *columns, f"{lines_sql} AS lines", "segment"
            )
            ordered = segments.repartition("conversation").sortWithinPartitions(
                "conversation", "segment"
            )
            report_df = report_df.unionByName(
                ordered.drop("segment").mapInArrow(_merge_segments, report_df.schema)
            )
        if roster is not None:
            report_df = (
                roster.selectExpr("struct(conv_id) AS conversation")
                .distinct()
                .join(report_df, "conversation", "left")
            )
        defaults = dict.fromkeys(METRIC_COLUMNS, 0) | {
            "audit": "",
            "repaired_sha256": hashlib.sha256().hexdigest(),
        }
        return report_df.select("conversation.conv_id", *defaults).fillna(defaults)


def repair_conversations(
    turns: DataFrame, segment_turns: int = MAX_SEGMENT_TURNS
) -> RepairResult:
    """Repair a table of (conv_id, turn, role, text). ``segment_turns`` bounds task size without affecting the result.

    Turns are ordered by number, nulls first, then by role and text. A null role or text is treated as
    empty, and rows with a null conv_id form one conversation. A repeated row counts as a duplicate.
    Texts are compared in full regardless of length, other columns are ignored, and empty input gives
    empty output. Ties between equal-cost repairs go to the audit string that sorts first.
    """
    if segment_turns < 2:
        raise ValueError("a segment must hold at least two turns")
    rows = turns.selectExpr(
        "struct(conv_id) AS conversation",
        "bigint(turn) AS turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    long_keys = materialize(
        rows.groupBy("conversation")
        .count()
        .filter(f"count > {segment_turns}")
        .drop("count")
    )
    if long_keys.isEmpty():
        return RepairResult(_repair_segments(_segment_short_conversations(rows)), None)
    short_df, long_df = (
        join_dimension(rows, long_keys, ["conversation"], how)
        for how in ("left_anti", "left_semi")
    )
    segments = materialize(_segment_long_conversations(long_df, segment_turns))
    layers = segments.select(
        "conversation", "segment", _shape_to_edges("shape").alias("edges")
    )
    with_states = segments.join(
        _resolve_boundary_states(layers, segment_turns), ["conversation", "segment"]
    )
    return RepairResult(
        _repair_segments(_segment_short_conversations(short_df)),
        _repair_segments(with_states),
    )


def _segment_short_conversations(rows: DataFrame) -> DataFrame:
    """Build one segment per short conversation. Both windows and the aggregation share a single shuffle."""
    dedup_key = "struct(role, text)"
    is_duplicate_sql = f"{dedup_key} <=> lag({dedup_key}) OVER (PARTITION BY conversation ORDER BY role, text, turn) AS repeats"
    turn_window = (
        f"PARTITION BY conversation ORDER BY {', '.join(_TURN_SORT_COLUMNS)}, repeats"
    )
    numbered = rows.selectExpr("*", is_duplicate_sql).selectExpr(
        "*",
        "0L AS segment",
        f"row_number() OVER ({turn_window}) AS position",
        f"lag(struct(turn, role)) OVER ({turn_window}) AS previous",
    )
    return _aggregate_segments(numbered).withColumns(
        {"source": F.lit(START), "target": F.lit(DONE)}
    )


def _segment_long_conversations(rows: DataFrame, segment_turns: int) -> DataFrame:
    """Segment long conversations by joining on row position, which is unique even if conversations or turns repeat."""
    # Identical rows are interchangeable; the serial only lets the range sort spread them across partitions.
    with_serial = materialize(
        rows.withColumn("serial", F.monotonically_increasing_id())
    )
    numbered = add_row_numbers(
        with_serial, ["conversation", *_TURN_SORT_COLUMNS, "serial"]
    ).rows
    first_seen = numbered.groupBy("conversation", "role", F.sha2("text", 256)).agg(
        F.min("position").alias("position")
    )
    lagged = numbered.selectExpr(
        "conversation", "position + 1 AS position", "struct(turn, role) AS previous"
    )
    join_keys = ["conversation", "position"]
    joined = numbered.join(
        first_seen.selectExpr(*join_keys, "true AS first"), join_keys, "left"
    ).join(lagged, join_keys, "left")
    return _aggregate_segments(
        joined.selectExpr(
            "*", "first IS NULL AS repeats", f"position div {segment_turns} AS segment"
        )
    )


def _aggregate_segments(numbered: DataFrame) -> DataFrame:
    """Aggregate each segment into its ordered turns, its defect counts and the ``shape`` string for the solver."""
    defect_sql = """CASE WHEN mark = '' THEN 'blank' WHEN repeats THEN 'duplicate'
        WHEN mark NOT IN ('.', '!', '?') THEN 'truncated' ELSE 'none' END"""
    classified = numbered.withColumn("mark", F.expr(_LAST_CHAR_SQL)).withColumn(
        "fault", F.expr(defect_sql)
    )
    transition_sql = "left(previous.role, 1) || left(role, 1)"
    initials_sql = (
        "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?') || left(fault, 1)"
    )
    grouped = classified.groupBy("conversation", "segment").agg(
        F.expr(
            f"sort_array(collect_list(struct(position, turn, role, text, {initials_sql} AS initials))) AS turns"
        ),
        F.expr("sum(greatest(turn - previous.turn - 1, 0)) AS gaps"),
        *[F.expr(f"count_if(fault = '{name}') AS {name}") for name in DEFECT_TYPES],
        F.expr(f"count_if({transition_sql} NOT IN ('su', 'ua', 'au')) AS illegal"),
    )
    return grouped.withColumn("shape", F.array_join("turns.initials", ""))


def _resolve_boundary_states(layers: DataFrame, fan_in: int) -> DataFrame:
    """Return the ``source`` and ``target`` states on the optimal path for each (conversation, segment, edges) row."""
    grouped = layers.groupBy("conversation", F.expr(f"segment div {fan_in} AS parent"))
    parents = materialize(
        grouped.agg(
            F.expr("sort_array(collect_list(struct(segment, edges))) AS children")
        )
    )
    if parents.groupBy("conversation").count().filter("count > 1").isEmpty():
        parents = parents.withColumns({"source": F.lit(START), "target": F.lit(DONE)})
    else:
        edges = _compose_layers("children.edges").alias("edges")
        parent_states = _resolve_boundary_states(
            parents.select("conversation", F.col("parent").alias("segment"), edges),
            fan_in,
        )
        parents = parents.join(
            parent_states.withColumnRenamed("segment", "parent"),
            ["conversation", "parent"],
        )
    with_states = parents.withColumn(
        "states", _trace_boundary_states("children.edges", "source", "target")
    )
    exploded = with_states.selectExpr(
        "conversation", "inline(arrays_zip(children, states))"
    )
    return exploded.select("conversation", "children.segment", "states.*")


def _repair_segments(segments: DataFrame) -> DataFrame:
    """Find the minimum-cost edits between each segment's boundary states and apply them to its turns."""

    @F.arrow_udf(
        "cost bigint, edits array<struct<letter: string, place: int, role: string>>"
    )
    def solve(problems: pa.Array) -> pa.Array:
        # Most conversations share a few shapes, so solve each distinct input only once.
        encoded = problems.dictionary_encode()
        solutions = [
            edit_paths.find_min_cost_edits(key[2:], *map(int, key[:2]))
            for key in encoded.dictionary.to_pylist()
        ]
        return pa.array(
            solutions, pa.struct([("cost", pa.int64()), ("edits", _ARROW_EDITS_TYPE)])
        ).take(encoded.indices)

    repaired_sql = """transform(filter(plan.edits, edit -> edit.letter != 'D'), edit -> struct(
        nvl(edit.role, get(turns, edit.place).role) AS role, nvl(get(turns, edit.place).text, '') AS text,
        edit.letter AS edit, get(turns, edit.place).turn AS source_turn)) AS repaired"""
    with_plan = segments.withColumn(
        "plan", solve(F.concat("source", "target", "shape"))
    )
    return with_plan.withColumn("cost", F.col("plan.cost")).selectExpr(
        "conversation",
        "segment",
        *METRIC_COLUMNS,
        "array_join(plan.edits.letter, '') AS audit",
        repaired_sql,
    )


def _shape_to_edges(shape: str) -> Column:
    def condense(shapes: pa.Array) -> pa.Array:
        segment_layers = map(edit_paths.turn_layers, shapes.to_pylist())
        return pa.array(
            list(map(edit_paths.condensed, segment_layers)), _ARROW_EDGES_TYPE
        )

    return F.arrow_udf(condense, _EDGES_TYPE)(shape)


def _compose_layers(layers: str) -> Column:
    def condense(layer_groups: pa.Array) -> pa.Array:
        return pa.array(
            [edit_paths.condensed(_layers_from_arrow(group)) for group in layer_groups],
            _ARROW_EDGES_TYPE,
        )

    return F.arrow_udf(condense, _EDGES_TYPE)(layers)


def _trace_boundary_states(layers: str, source: str, target: str) -> Column:
    def trace_states(
        layer_groups: pa.Array, sources: pa.Array, targets: pa.Array
    ) -> pa.Array:
        states = map(
            edit_paths.crossings,
            map(_layers_from_arrow, layer_groups),
            sources.to_pylist(),
            targets.to_pylist(),
        )
        return pa.array(list(states), pa.list_(pa.struct(_STATE_FIELDS)))

    return F.arrow_udf(trace_states, "array<struct<source: int, target: int>>")(
        layers, source, target
    )


def _layers_from_arrow(run: pa.ListScalar) -> list[list[Edge]]:
    return [[Edge(**edge) for edge in layer] for layer in run.as_py()]


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted segments into one report row per conversation. SHA-256 is sequential, so lines are hashed in order."""
    schema = None

    def iter_rows() -> Iterator[dict]:
        nonlocal schema
        for batch in batches:
            schema = batch.rename_columns({"lines": "repaired_sha256"}).schema
            yield from batch.to_pylist()

    for conversation, segments in groupby(iter_rows(), lambda row: row["conversation"]):
        totals, audits, digest, separator = (
            dict.fromkeys(METRIC_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for segment in segments:
            totals = {name: total + segment[name] for name, total in totals.items()}
            audits.append(segment["audit"])
            if segment["lines"]:
                digest.update(separator + segment["lines"].encode())
                separator = b"\n"
        row = {
            "conversation": conversation,
            **totals,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([row], schema)
