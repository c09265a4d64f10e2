"""A streaming rate limiter that can run indefinitely, because all of its state has a TTL.

Counters and recent request IDs are kept in Spark's state store and evicted by a watermark. A
micro-batch reads and writes only the counters that it affects, and partial aggregation reduces a
high-volume client to one count per task. The stream is a union of the updated counter totals and
the requests themselves; each request's running count is derived by counting back from its counter's
total in log order.

Expiry uses event time: a request's ``clock`` is the maximum event time of all requests up to and
including it. Results therefore don't depend on batch boundaries or on when Spark evicts state.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from snagmill.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
)
from snagmill.live.submissions import RATE_LIMIT_KEY, IntakePolicy, add_rate_limit_key
from snagmill.operators.joins import join_dimension, union_all
from snagmill.operators.ordering import add_row_numbers, with_preceding_aggregates
from snagmill.runtime import run_concurrently, materialize
from snagmill.sources.store import Store
from snagmill.streaming.sinks import MicroBatch, Pace, run_stream

DECISIONS_PATH = "rate_limits/expiring_decisions"
BATCH_COUNTS_PATH = "rate_limits/expiring_tallies"
STATE_METRICS_PATH = "rate_limits/expiring_state"

_DECISION_SCHEMA = "request_id bigint, window_start timestamp, request_count bigint, verdict string, late boolean"
_BATCH_COUNTS_SCHEMA = (
    "clock bigint, requests bigint, late_requests bigint, expired_requests bigint"
)
_STATE_OPERATORS = {
    "stateStoreSave": "counters",
    "dedupeWithinWatermark": "request_ids",
}
_MIN_EVENT_TIME = -(2**62)


def rate_limit_per_minute(
    requests_df: DataFrame,
    initial_counts_df: DataFrame,
    store: Store,
    policy: IntakePolicy,
    trigger: Pace = Pace(),
    ttl_micros: int = MICROS_PER_DAY,
) -> DataFrame:
    """Rate-limit requests per client in fixed one-minute windows and return all decisions.

    Both inputs are streams; ``initial_counts_df`` seeds the counters and must arrive in the first
    batch. A counter expires ``ttl_micros`` after its window starts. Decisions contain no client
    identifiers. Per-batch request counts are written to `BATCH_COUNTS_PATH`, and cumulative totals
    and state size to `STATE_METRICS_PATH`.
    """
    keyed_df = add_rate_limit_key(requests_df, policy.pepper).select(
        "request_id", "received_at", *RATE_LIMIT_KEY
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        materialized_df = materialize(batch_df)
        batch_requests_df = materialized_df.filter("request_id IS NOT NULL").drop(
            "total"
        )
        if batch_requests_df.isEmpty():
            return
        new_requests_df = batch.unseen(
            batch_requests_df.distinct(), "request_id", DECISIONS_PATH
        )
        timestamped_df = _with_max_event_time(
            new_requests_df, _get_latest_event_time(batch.earlier(BATCH_COUNTS_PATH))
        )
        totals_df = materialized_df.filter("request_id IS NULL").select(
            *RATE_LIMIT_KEY, "total"
        )
        decisions_df = materialize(
            _assign_verdicts(
                _with_running_count(timestamped_df, totals_df),
                policy.requests_per_minute,
                ttl_micros,
            )
        )
        batch_counts_df = decisions_df.selectExpr(
            "max(clock) AS clock",
            "count(*) AS requests",
            "count_if(late) AS late_requests",
            "count_if(verdict = 'expired') AS expired_requests",
        )
        run_concurrently(
            store.spark,
            partial(batch.append, DECISIONS_PATH, decisions_df.drop("clock")),
            partial(batch.append, BATCH_COUNTS_PATH, batch_counts_df),
        )

    stream_df = union_all(
        [keyed_df, _compute_running_totals(keyed_df, initial_counts_df, ttl_micros)]
    )
    run_stream(
        stream_df,
        store,
        DECISIONS_PATH,
        process_batch,
        trigger,
        partial(_record_state_metrics, store),
    )
    expiry_cutoff = _get_latest_event_time(store.find(BATCH_COUNTS_PATH)) - ttl_micros
    is_retained = F.unix_micros("window_start") >= expiry_cutoff
    return store.read(DECISIONS_PATH, _DECISION_SCHEMA).withColumn(
        "counter_kept", is_retained
    )


def _compute_running_totals(
    requests_df: DataFrame, initial_counts_df: DataFrame, ttl_micros: int
) -> DataFrame:
    """Return the ``total`` of each counter that a batch updates. The watermark drops only expired rows."""
    watermarked_df = requests_df.withWatermark(
        "window_start", f"{ttl_micros // MICROS_PER_SECOND + 1} seconds"
    )
    deduplicated_df = watermarked_df.dropDuplicatesWithinWatermark(
        ["request_id"]
    ).selectExpr(*RATE_LIMIT_KEY, "1L AS served")
    counts_df = deduplicated_df.union(
        initial_counts_df.selectExpr(*RATE_LIMIT_KEY, "bigint(request_count)")
    )
    return counts_df.groupBy(*RATE_LIMIT_KEY).agg(F.sum("served").alias("total"))


def _get_latest_event_time(batch_counts_df: DataFrame | None) -> int:
    latest = (
        None
        if batch_counts_df is None
        else batch_counts_df.agg(F.max("clock")).first()[0]
    )
    return _MIN_EVENT_TIME if latest is None else latest


def _with_max_event_time(requests_df: DataFrame, previous_max_time: int) -> DataFrame:
    numbered = add_row_numbers(requests_df, ["request_id"])
    event_times_df = numbered.rows.selectExpr(
        "*", "0 AS log", "unix_micros(received_at) AS latest"
    )
    preceding_max_df = with_preceding_aggregates(
        event_times_df, "log", "position", numbered.slice_rows(), {"latest": F.max}
    )
    clock_expr = (
        f"greatest({previous_max_time}L, latest, unix_micros(received_at)) AS clock"
    )
    return preceding_max_df.selectExpr("request_id", *RATE_LIMIT_KEY, clock_expr)


def _with_running_count(requests_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add ``raised``, the counter value after each request. A range-partitioned sort avoids skew on hot keys."""
    numbered_df = add_row_numbers(
        materialize(requests_df), [*RATE_LIMIT_KEY, "request_id"]
    ).rows
    last_positions_df = (
        numbered_df.groupBy(*RATE_LIMIT_KEY)
        .agg(F.max("position").alias("last"))
        .join(totals_df, list(RATE_LIMIT_KEY))
    )
    return join_dimension(
        numbered_df, last_positions_df, RATE_LIMIT_KEY, hot_in=numbered_df
    ).withColumn("raised", F.expr("total - (last - position)"))


def _assign_verdicts(
    running_counts_df: DataFrame, limit: int, ttl_micros: int
) -> DataFrame:
    age_expr = "clock - unix_micros(window_start)"
    return running_counts_df.withColumn(
        "expired", F.expr(f"{age_expr} > {ttl_micros}")
    ).selectExpr(
        "request_id",
        "window_start",
        "IF(expired, NULL, raised) AS request_count",
        f"CASE WHEN expired THEN 'expired' WHEN raised <= {limit} THEN 'allowed' ELSE 'refused' END AS verdict",
        f"{age_expr} >= {MICROS_PER_MINUTE} AS late",
        "clock",
    )


def _record_state_metrics(store: Store, progress: StreamingQueryProgress) -> None:
    state_row_counts = {
        _STATE_OPERATORS[operator.operatorName]: operator.numRowsTotal
        for operator in progress.stateOperators
    }
    batch_counts_df = store.read(BATCH_COUNTS_PATH, _BATCH_COUNTS_SCHEMA).drop("clock")
    totals = batch_counts_df.selectExpr(
        *[f"nvl(sum({name}), 0) AS {name}" for name in batch_counts_df.columns]
    ).first()
    store.write_document(
        STATE_METRICS_PATH,
        {"batch": progress.batchId, **state_row_counts, **totals.asDict()},
    )
    store.drop_superseded(STATE_METRICS_PATH)
