"""Idempotent ``foreachBatch`` sinks that provide exactly-once semantics on plain Parquet.

Each micro-batch appends one named part to each table and reads tables as of the start of the batch.
A batch replayed after a restart sees the same state and writes the same parts, so nothing is duplicated.
This also holds if a refresh or purge has since compacted its parts into a rewritten table.

Committed parts use tiered compaction: 8 batches are merged into one part, 8 of those into one, and so on.
After n batches a table has at most about 7 log8(n) directories, and each row has been rewritten log8(n) times.
Upserted rows are sorted by key so that a batch can skip Parquet pages that hold none of its keys.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from snagmill.operators.joins import top_n_per_key, join_dimension
from snagmill.runtime import run_concurrently, scratch_scope, input_fits_within
from snagmill.sources.store import Store

PARTS_PER_COMPACTION = 8
# Up to LISTED_KEYS keys are collected and pushed down as at most KEY_RANGES ranges; more use a single min/max range.
LISTED_KEYS, KEY_RANGES = 1_000, 64
# Up to this size, a full scan of the state is faster than collecting the keys for a pushdown filter.
SMALL_STATE_BYTES = 1 << 20

_VERSION_COLUMN = "_batch"
_PROGRESS_POLL_SECONDS = 10


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query. By default it processes all available data and then stops.

    ``every`` (such as '30 seconds') sets a processing-time trigger. ``files_per_batch`` caps the micro-batch
    size; jobs that depend on log order then require the files to have been written in that order.
    """

    every: str | None = None
    files_per_batch: int | None = None


@dataclass(frozen=True)
class MicroBatch:
    """Store access scoped to one micro-batch. Tracks the tables it writes and the key of each upsert table."""

    store: Store
    number: int
    tables: dict[str, Sequence[str]] = field(default_factory=dict)

    @property
    def part(self) -> str:
        return f"batch{self.number}"

    def earlier(self, name: str) -> DataFrame | None:
        """Read an append table, excluding this batch's own part."""
        return self.store.find(name, without=self.part)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        self.tables.setdefault(name, ())
        return self.store.append(name, rows, self.part)

    def has_written(self, name: str) -> bool:
        return self.store.paths(name) != self.store.paths(name, without=self.part)

    def append_missing(self, name: str, rows: DataFrame, key: str) -> None:
        """Append rows with new keys to a table shared with other jobs, unless this batch already wrote to it."""
        if not self.has_written(name):
            self.append(name, self.unseen(rows, key, name))

    def unseen(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """Return the rows whose key was not appended to ``name`` by an earlier batch.

        Only this batch's key range is scanned, so with increasing keys, min/max statistics prune old files.
        """
        existing_df = self.earlier(name)
        if existing_df is None:
            return rows
        min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
        return join_dimension(
            rows,
            existing_df.filter(F.col(key).between(min_key, max_key)),
            [key],
            "left_anti",
        )

    def state(
        self,
        name: str,
        key: Sequence[str],
        keys_df: DataFrame,
        recency_filter: str = "true",
    ) -> DataFrame | None:
        """Return the latest records of an upsert table, prior to this batch, that match a row of ``keys_df``.

        Min/max statistics prune files and pages that hold none of the requested values of the first key column or,
        if the key includes a date or timestamp, that end before the earliest requested one.
        Those with no row matching ``recency_filter`` are pruned too. If a row satisfies that SQL predicate,
        every later version of the row must satisfy it as well.
        """
        versions_df = self.earlier(name)
        if versions_df is None:
            return None
        prior_df = versions_df.filter(F.col(_VERSION_COLUMN) < self.number).filter(
            recency_filter
        )
        for column, dtype in keys_df.dtypes:
            if dtype in ("date", "timestamp"):
                prior_df = prior_df.filter(
                    F.col(column)
                    >= keys_df.select(F.min(column)).toArrow()[0][0].as_py()
                )
            elif column == key[0] and not input_fits_within(
                versions_df, SMALL_STATE_BYTES
            ):
                prior_df = prior_df.filter(_build_pushdown_filter(keys_df, column))
        return _get_latest_records(
            prior_df.join(keys_df, keys_df.columns, "left_semi"), key
        ).drop(_VERSION_COLUMN)

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``rows`` by appending them as new versions, without rewriting existing data."""
        self.tables[name] = key
        self.append(
            name,
            rows.withColumn(
                _VERSION_COLUMN, F.lit(self.number).cast("bigint")
            ).sortWithinPartitions(*key),
        )

    def accumulate(
        self,
        name: str,
        delta_df: DataFrame,
        key: Sequence[str],
        agg_exprs: Sequence[str],
    ) -> None:
        """Merge partial aggregates into an upsert table using the SQL aggregate expressions in ``agg_exprs``."""
        state_df = self.state(name, key, delta_df.select(*key))
        combined_df = (
            delta_df
            if state_df is None
            else state_df.unionByName(delta_df, allowMissingColumns=True)
        )
        self.upsert(name, combined_df.groupBy(*key).agg(*map(F.expr, agg_exprs)), key)

    def merge_earlier(self) -> None:
        """Compact the tier ending just before this batch, if any. The batch's own part is excluded to allow replay."""
        tier_size = 1
        while self.number and self.number % (tier_size * PARTS_PER_COMPACTION) == 0:
            tier_size *= PARTS_PER_COMPACTION
        if tier_size > 1:
            compact = partial(
                self.store.merge_batches,
                span=range(self.number - tier_size, self.number),
            )
            compactions = [
                partial(compact, name, arrange=partial(_compact_rows, key))
                for name, key in self.tables.items()
            ]
            run_concurrently(self.store.spark, *compactions)


def _compact_rows(key: Sequence[str], rows: DataFrame) -> DataFrame:
    """Keep the latest record per key for an upsert table; only rebalance file sizes for an append table."""
    return (
        _get_latest_records(rows, key).orderBy(*key) if key else rows.hint("rebalance")
    )


def _build_pushdown_filter(rows: DataFrame, column: str) -> Column:
    """Build a literal predicate, suitable for pushdown, that matches every non-null value of ``column`` in ``rows``."""
    values = [
        value
        for (value,) in rows.select(column).dropna().distinct().take(LISTED_KEYS + 1)
    ]
    if len(values) > LISTED_KEYS:
        return F.col(column).between(*rows.agg(F.min(column), F.max(column)).first())
    # Use several ranges because Parquet pushdown collapses a long IN list into a single min/max range.
    chunks = batched(sorted(values), math.ceil(len(values) / KEY_RANGES) or 1)
    return reduce(
        operator.or_,
        [F.col(column).between(chunk[0], chunk[-1]) for chunk in chunks],
        F.lit(False),
    )


def _get_latest_records(versions_df: DataFrame, key: Sequence[str]) -> DataFrame:
    return top_n_per_key(versions_df, key, [f"{_VERSION_COLUMN} DESC"])


def init_upsert_table(store: Store, name: str, rows: DataFrame) -> None:
    """Seed an upsert table with initial rows if it does not already exist."""
    if not store.paths(name):
        store.write(name, rows.withColumn(_VERSION_COLUMN, F.lit(-1).cast("bigint")))


def overwrite_upsert_table(
    store: Store, name: str, rows: DataFrame, key: Sequence[str], batch_column: str
) -> None:
    """Overwrite an upsert table while its stream is stopped. Each row is the state as of its ``batch_column`` ID."""
    store.write(
        name, rows.withColumnRenamed(batch_column, _VERSION_COLUMN).orderBy(*key)
    )


def read_upsert_table(
    store: Store, name: str, schema: str, key: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key."""
    return _get_latest_records(
        store.read(name, f"{schema}, {_VERSION_COLUMN} bigint"), key
    ).drop(_VERSION_COLUMN)


def run_stream(
    stream_df: DataFrame,
    store: Store,
    checkpoint_name: str,
    batch_handler: Callable[[DataFrame, MicroBatch], None],
    trigger_config: Pace = Pace(),
    on_progress: Callable[[StreamingQueryProgress], None] | None = None,
) -> None:
    """Run ``batch_handler`` on each micro-batch of ``stream_df``, resuming from the store's named checkpoint.

    ``on_progress`` receives the progress of the latest completed batch every few seconds and on termination.
    """

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            batch = MicroBatch(store, batch_id)
            batch_handler(rows, batch)
            batch.merge_earlier()

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{checkpoint_name}")
        .trigger(**trigger)
        .start()
    )
    try:
        if on_progress:
            _poll_progress(query, on_progress)
        query.awaitTermination()
    finally:
        query.stop()


def _poll_progress(
    query: StreamingQuery, on_progress: Callable[[StreamingQueryProgress], None]
) -> None:
    last_timestamp, terminated = None, False
    while not terminated:
        terminated = query.awaitTermination(_PROGRESS_POLL_SECONDS)
        if (progress := query.lastProgress) and progress.timestamp != last_timestamp:
            on_progress(progress)
            last_timestamp = progress.timestamp
