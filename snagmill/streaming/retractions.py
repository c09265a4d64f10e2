"""An incremental facility mart that adds ingested facts and retracts purged ones.

A ledger records the facts' contributions to each group and when they expire; it contains no report
identifiers. The mart's checkpoint tracks the last ledger batch applied and the expiry cutoff
(``horizon``) up to which entries have been retracted. Ingestion and purging both advance the
checkpoint by applying the signed deltas between the old checkpoint and the new one. The checkpoint is
committed in the same rows as the updated totals, so each step is idempotent.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmill.domain import UNSPECIFIED
from snagmill.functions.times import MICROS_PER_DAY, instant, add_microseconds
from snagmill.live import submissions, upkeep, views
from snagmill.live.submissions import IntakePolicy
from snagmill.operators.joins import top_n_per_key, join_dimension, union_all
from snagmill.runtime import materialize
from snagmill.sources.store import Store
from snagmill.streaming.gate import Gate
from snagmill.streaming.sinks import MicroBatch, Pace, run_stream

MART_PATH = "marts/retained_facility"
LEDGER_PATH = "marts/retained_ledger"
VERDICTS_PATH = "marts/request_verdicts"

GROUP = ["facility", "category"]

_SUM_COLUMNS = ("reports", "urgent_reports", "rating_total")
_TOTALS_SCHEMA = """facility string, category string, reports bigint, urgent_reports bigint, rating_total bigint,
    refreshed_at timestamp"""
_LEDGER_SCHEMA = f"{_TOTALS_SCHEMA}, expiry bigint, batch bigint"
_MART_SCHEMA = f"{_TOTALS_SCHEMA}, purged_reports bigint, step bigint, batch bigint, horizon bigint"
_INITIAL_LOAD_BATCH = -1
_NO_EXPIRY = 2**63 - 1


class MartCheckpoint(NamedTuple):
    """Mart state after ``step`` updates: ledger entries through ``batch``, minus those expired by ``horizon``."""

    step: int = 0
    batch: int = _INITIAL_LOAD_BATCH - 1
    horizon: int = -_NO_EXPIRY

    @property
    def purged(self) -> str:
        return f"(batch <= {self.batch} AND expiry <= {self.horizon}L)"


class RetainedMart:
    """Totals per facility and category over the facts that have not been purged."""

    def __init__(self, store: Store):
        self.store = store

    def seed(
        self, facts_df: DataFrame, locations_df: DataFrame, reports_df: DataFrame
    ) -> None:
        """Initialize the mart from existing facts, if not already done. Facts with no matching report never expire."""
        if not self.store.paths(LEDGER_PATH):
            with_expiry_df = facts_df.join(
                reports_df.selectExpr("id AS complaint_id", "expires_at"),
                "complaint_id",
                "left",
            )
            with_facility_df = join_dimension(
                with_expiry_df,
                locations_df.select("location_key", "facility"),
                ["location_key"],
                hot_in=facts_df,
            )
            self.store.write(
                LEDGER_PATH,
                _build_ledger_entries(
                    with_facility_df.fillna(UNSPECIFIED, "facility"),
                    _INITIAL_LOAD_BATCH,
                ),
            )
        if (updates_df := self._changed_groups(batch=_INITIAL_LOAD_BATCH)) is not None:
            self.store.append(MART_PATH, updates_df)

    def take_in(
        self, requests_df: DataFrame, policy: IntakePolicy, trigger: Pace = Pace()
    ) -> None:
        """Ingest a stream of requests, adding one fact per accepted submission."""

        def build_facts(submissions_df: DataFrame) -> DataFrame:
            received_at = F.col("received_at")
            timestamp_columns = {
                "loaded_at": received_at,
                "expires_at": add_microseconds(
                    received_at, policy.retention_days * MICROS_PER_DAY
                ),
            }
            return submissions.triage(submissions_df).withColumns(timestamp_columns)

        def write_batch(facts_df: DataFrame, batch: MicroBatch) -> None:
            if not batch.has_written(MART_PATH):
                batch.append(LEDGER_PATH, _build_ledger_entries(facts_df, batch.number))
                batch.upsert(MART_PATH, self._changed_groups(batch=batch.number), GROUP)

        columns = (
            "request_id",
            *GROUP,
            "impact_rating",
            "predicted_risk",
            "loaded_at",
            "expires_at",
        )
        batch_handler = Gate(VERDICTS_PATH, upkeep.MART_SERVED, policy).handler(
            build_facts, columns, write_batch
        )
        run_stream(requests_df, self.store, MART_PATH, batch_handler, trigger)

    def purge(self, now: datetime | str) -> None:
        """Retract facts that expire at or before ``now``. Any such facts that arrive later are purged on arrival."""
        horizon = (
            self.store.spark.range(1).select(F.unix_micros(instant(now))).first()[0]
        )
        if (updates_df := self._changed_groups(horizon=horizon)) is not None:
            self.store.append(MART_PATH, updates_df)

    def read(self) -> DataFrame:
        """Return the latest row for each group that still has unpurged facts."""
        groups_df = top_n_per_key(self._versions(), GROUP, ["step DESC"]).filter(
            "reports > 0"
        )
        return groups_df.selectExpr(
            *GROUP, "reports", "purged_reports", *views.MART_MEASURES
        )

    def _versions(self) -> DataFrame:
        return self.store.read(MART_PATH, _MART_SCHEMA)

    def _changed_groups(self, **target: int) -> DataFrame | None:
        """Return the group rows updated by advancing the checkpoint to ``target``, or None if already reached."""
        checkpoint_row = (
            self._versions()
            .selectExpr(*[f"max({name})" for name in MartCheckpoint._fields])
            .first()
        )
        old_checkpoint = (
            MartCheckpoint()
            if checkpoint_row[0] is None
            else MartCheckpoint(*checkpoint_row)
        )
        if all(
            value <= getattr(old_checkpoint, name) for name, value in target.items()
        ):
            return None
        new_checkpoint = old_checkpoint._replace(step=old_checkpoint.step + 1, **target)
        ledger_df = self.store.read(LEDGER_PATH, _LEDGER_SCHEMA)
        added_df = ledger_df.filter(
            f"batch > {old_checkpoint.batch} AND batch <= {new_checkpoint.batch}"
        ).select(*GROUP, *_SUM_COLUMNS, "refreshed_at")
        retracted_df = ledger_df.filter(
            f"{new_checkpoint.purged} AND NOT {old_checkpoint.purged}"
        ).selectExpr(
            *GROUP,
            *[f"-{name} AS {name}" for name in _SUM_COLUMNS],
            "reports AS purged_reports",
            "refreshed_at AS gone_at",
        )
        delta_df = materialize(_aggregate_totals(union_all([added_df, retracted_df])))
        affected_df = top_n_per_key(
            self._versions().join(delta_df, GROUP, "left_semi"), GROUP, ["step DESC"]
        )
        merged_df = _recompute_latest_load(
            materialize(_aggregate_totals(union_all([affected_df, delta_df]))),
            ledger_df,
            new_checkpoint,
        )
        return merged_df.withColumns(
            {
                name: F.lit(value).cast("bigint")
                for name, value in new_checkpoint._asdict().items()
            }
        )


def _build_ledger_entries(facts_df: DataFrame, batch_id: int) -> DataFrame:
    """Aggregate facts into ledger rows, sorted by expiry so that a purge can skip irrelevant files."""
    with_expiry_df = facts_df.withColumn(
        "expiry", F.expr(f"nvl(unix_micros(expires_at), {_NO_EXPIRY}L)")
    )
    entries_df = with_expiry_df.groupBy(*GROUP, "expiry").agg(
        *map(F.expr, views.FACT_COUNTS)
    )
    return entries_df.withColumn("batch", F.lit(batch_id).cast("bigint")).orderBy(
        "expiry", *GROUP
    )


def _aggregate_totals(df: DataFrame) -> DataFrame:
    agg_exprs = (
        *views.FACT_TOTALS,
        "nvl(sum(purged_reports), 0) AS purged_reports",
        "max(gone_at) AS gone_at",
    )
    return df.groupBy(*GROUP).agg(*map(F.expr, agg_exprs))


def _recompute_latest_load(
    groups_df: DataFrame, ledger_df: DataFrame, checkpoint: MartCheckpoint
) -> DataFrame:
    """Recompute ``refreshed_at`` for groups whose latest fact was purged, since a maximum can't be retracted."""
    stale_condition = "nvl(gone_at >= refreshed_at, false)"
    stale_df = groups_df.filter(stale_condition).drop("gone_at", "refreshed_at")
    if stale_df.isEmpty():
        return groups_df.drop("gone_at")
    retained_df = ledger_df.filter(
        f"batch <= {checkpoint.batch} AND expiry > {checkpoint.horizon}L"
    )
    latest_load_df = (
        join_dimension(retained_df, stale_df, GROUP, "left_semi")
        .groupBy(*GROUP)
        .agg(F.expr(views.LATEST_LOAD))
    )
    return (
        groups_df.filter(f"NOT {stale_condition}")
        .drop("gone_at")
        .unionByName(stale_df.join(latest_load_df, GROUP, "left"))
    )
