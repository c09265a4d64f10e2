"""The three data marts, registered as catalog tables for SQL access and refreshed incrementally per delivery.

The health mart is partitioned by day. A refresh reads only the partitions affected by its delivery, merges
the new reports into their aggregates and writes those partitions to a new directory. After the commit, the
catalog's partition locations are updated. Overwriting in place would lose a partition if the job failed
between the delete and the rename, and would remove files that running queries are still reading.

The other two marts are derived from per-room aggregates, so a refresh never rescans earlier reports.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmill.domain import LOCATION_COLUMNS
from snagmill.functions.expressions import sql_text
from snagmill.runtime import (
    collect_summary,
    run_concurrently,
    materialize,
    create_local_table,
    estimate_task_count,
)
from snagmill.sources.store import Store
from snagmill.warehouse import olap
from snagmill.warehouse.olap import HEALTH_DIMENSIONS

REFRESHES_PATH = "marts/named"
HEALTH = "health_mart"
SUMMARY = "location_summary_mart"
ROLLUP = "location_rollup"
INPUT_COLUMNS = ("arrival_no", *olap.HEALTH_INPUT)

# Sums are stored alongside the means so that merging adds no rounding error. The tables don't expose the last two.
_SUM_EXPRS = {
    "complaint_count": "1L",
    "unresolved_count": "bigint(nvl(status != 'Resolved', false))",
    "impact_total": "bigint(impact_rating)",
    "hours_total": "resolution_hours",
}
_MEAN_EXPRS = (
    "hours_total / complaint_count AS mean_resolution_hours",
    "impact_total / complaint_count AS mean_impact",
)
_HEALTH_COLUMNS = f"""{', '.join(f'{name} string' for name in HEALTH_DIMENSIONS[1:])}, complaint_count bigint,
    mean_impact double, mean_resolution_hours double, unresolved_count bigint, full_date date"""
_HISTORY_SCHEMA = "delivery string, full_date date, reports bigint"
_CELLS_PER_TASK = 2_000_000


class CatalogMarts:
    """Manage a store's marts in a catalog ``database``, whose name defaults to one derived from the store's path."""

    def __init__(self, store: Store, database: str | None = None):
        self.store = store
        self.spark = store.spark
        self._root = store.files.qualified(f"{store.root}/{REFRESHES_PATH}")
        self.database = (
            database or f"marts_{hashlib.sha256(self._root.encode()).hexdigest()[:12]}"
        )
        if not re.fullmatch(r"\w+", self.database):
            raise ValueError(f"{self.database!r} is no plain database name")

    def take_in(self, delivery: str, reports_df: DataFrame) -> None:
        """Ingest cleaned reports with `INPUT_COLUMNS` and publish the marts. Already ingested reports are skipped."""
        new_reports_df = materialize(self._unseen(reports_df.select(*INPUT_COLUMNS)))
        counts_by_day = {
            row["full_date"]: row["count"]
            for row in collect_summary(new_reports_df.groupBy("full_date").count())
        }
        if counts_by_day:
            self._refresh(delivery, new_reports_df, counts_by_day)
        self.publish()

    def publish(self) -> None:
        """Sync the catalog with the last committed refresh. Call this first in a session without a metastore."""
        refresh_dirs = self._folders()
        health_table = f"{self.database}.{HEALTH}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {sql_text(self._root)}"
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {health_table} ({_HEALTH_COLUMNS}) USING parquet PARTITIONED BY (full_date)
            LOCATION {sql_text(self._root)} TBLPROPERTIES (store = {sql_text(self._root)}, refreshes = 0)"""
        )
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {health_table}").collect()
        )
        if properties.get("store") != self._root:
            raise ValueError(
                f"{health_table} doesn't belong to the marts in {self.store.root}"
            )
        self._point_days(
            health_table,
            self._day_folders(refresh_dirs[int(properties["refreshes"]) :]),
        )
        for name, mart_df in _build_room_marts(self._rooms(refresh_dirs)).items():
            table = f"{self.database}.{name}"
            table_dir = f"{refresh_dirs[-1] if refresh_dirs else self._root}/{name}"
            self.store.files.make_folder(table_dir)
            location_clause = f"LOCATION {sql_text(table_dir)}"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({_schema_to_ddl(mart_df)}) USING parquet {location_clause}"
            )
            self.spark.sql(f"ALTER TABLE {table} SET {location_clause}")
        self.spark.sql(
            f"ALTER TABLE {health_table} SET TBLPROPERTIES (refreshes = {len(refresh_dirs)})"
        )

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def history(self) -> DataFrame:
        """Return the number of ``reports`` that each ``delivery`` added to each day."""
        return self.spark.read.schema(_HISTORY_SCHEMA).parquet(
            *[f"{path}/days" for path in self._folders()]
        )

    def days_since(self, delivery: str) -> DataFrame:
        """Return the health mart's daily measures and how each partition changed after the initial ``delivery``."""
        baseline_df = self.history().filter(F.col("delivery") == delivery)
        before_df = baseline_df.groupBy("full_date").agg(
            F.sum("reports").alias("before")
        )
        after_df = self.spark.sql(
            f"""SELECT full_date, sum(complaint_count) AS reports_after, count(*) AS mart_rows,
                sum(unresolved_count) AS unresolved_count,
                sum(mean_impact * complaint_count) / sum(complaint_count) AS mean_impact,
                sum(mean_resolution_hours * complaint_count) / sum(complaint_count) AS mean_resolution_hours
            FROM {self.database}.{HEALTH} GROUP BY full_date"""
        )
        action_expr = "CASE WHEN before IS NULL THEN 'added' WHEN before = reports_after THEN 'kept' ELSE 'replaced' END"
        return after_df.join(before_df, "full_date", "left").selectExpr(
            "full_date",
            f"{action_expr} AS action",
            "nvl(before, 0) AS reports_before",
            *after_df.columns[1:],
        )

    def roll_up(self, level: str) -> DataFrame:
        """Return report counts at one level of the location hierarchy, such as 'zone'."""
        return olap.slice_on(self.table(ROLLUP), "level", level.upper())

    def dice(self, members: Mapping[str, Sequence[Any]]) -> DataFrame:
        """Filter the health mart to the given dimension members. A single member of one dimension gives a slice."""
        cells_df = olap.dice(self.table(HEALTH), members)
        return cells_df.select("full_date", *cells_df.columns[:-1])

    def pivot(
        self, row_dimension: str, column_dimension: str, values: Sequence[Any]
    ) -> DataFrame:
        """Pivot report counts to one row per ``row_dimension`` member and one column for each of ``values``."""
        return (
            self.table(HEALTH)
            .groupBy(row_dimension)
            .pivot(column_dimension, list(values))
            .sum("complaint_count")
            .fillna(0)
        )

    def _folders(self) -> list[str]:
        return [
            self.store.files.qualified(path)
            for path in self.store.paths(REFRESHES_PATH)
        ]

    def _unseen(self, reports_df: DataFrame) -> DataFrame:
        """Drop already ingested reports. Only their ``arrival_no`` range is scanned, so statistics prune old files."""
        if not (refresh_dirs := self._folders()):
            return reports_df
        min_arrival, max_arrival = reports_df.agg(
            F.min("arrival_no"), F.max("arrival_no")
        ).first()
        ingested_df = self.spark.read.schema("arrival_no bigint").parquet(
            *[f"{path}/arrivals" for path in refresh_dirs]
        )
        return reports_df.join(
            ingested_df.filter(F.col("arrival_no").between(min_arrival, max_arrival)),
            "arrival_no",
            "left_anti",
        )

    def _refresh(
        self,
        delivery: str,
        new_reports_df: DataFrame,
        counts_by_day: Mapping[date, int],
    ) -> None:
        refresh_dirs = self._folders()
        cells_df = delta_df = new_reports_df.selectExpr(
            *HEALTH_DIMENSIONS,
            *[f"{expr} AS {name}" for name, expr in _SUM_EXPRS.items()],
        )
        partition_dirs = self._day_folders(refresh_dirs)
        if affected_dirs := [
            partition_dirs[str(day)]
            for day in counts_by_day
            if str(day) in partition_dirs
        ]:
            partition_date = F.regexp_extract(
                "_metadata.file_path", "full_date=([^/]+)/[^/]+$", 1
            ).cast("date")
            existing_df = self.spark.read.parquet(*affected_dirs).withColumn(
                "full_date", partition_date
            )
            cells_df = delta_df.union(existing_df.select(*delta_df.columns))
        num_tasks = estimate_task_count(
            self.spark, sum(counts_by_day.values()), _CELLS_PER_TASK
        )
        health_df = (
            _aggregate_totals(cells_df, HEALTH_DIMENSIONS)
            .selectExpr("*", *_MEAN_EXPRS)
            .repartitionByRange(num_tasks, *HEALTH_DIMENSIONS)
        )
        rooms_df = materialize(
            _aggregate_totals(
                self._rooms(refresh_dirs).union(
                    delta_df.select(*LOCATION_COLUMNS, *_SUM_EXPRS)
                ),
                LOCATION_COLUMNS,
            )
        )
        history_df = create_local_table(
            self.spark,
            [(delivery, *day_count) for day_count in counts_by_day.items()],
            _HISTORY_SCHEMA,
        ).coalesce(1)
        unpartitioned = {
            "arrivals": new_reports_df.select("arrival_no"),
            "days": history_df,
            "rooms": rooms_df,
            **_build_room_marts(rooms_df),
        }
        writers = {HEALTH: health_df.write.partitionBy("full_date")} | {
            name: df.write for name, df in unpartitioned.items()
        }
        with self.store.publishing(
            REFRESHES_PATH, f"refresh{len(refresh_dirs):08d}"
        ) as output_dir:
            run_concurrently(
                self.spark,
                *[
                    partial(writer.parquet, f"{output_dir}/{name}")
                    for name, writer in writers.items()
                ],
            )

    def _rooms(self, refresh_dirs: Sequence[str]) -> DataFrame:
        sums_ddl = "complaint_count bigint, unresolved_count bigint, impact_total bigint, hours_total double"
        schema = (
            f"{', '.join(f'{name} string' for name in LOCATION_COLUMNS)}, {sums_ddl}"
        )
        return self.spark.read.schema(schema).parquet(
            *[f"{path}/rooms" for path in refresh_dirs[-1:]]
        )

    def _day_folders(self, refresh_dirs: Sequence[str]) -> dict[str, str]:
        """Map each day written by these refreshes to its latest partition directory."""
        paths = [
            path
            for refresh_dir in refresh_dirs
            for path in self.store.files.glob(f"{refresh_dir}/{HEALTH}", "full_date=*")
        ]
        return {path.rpartition("=")[2]: path for path in paths}

    def _point_days(self, table: str, partition_dirs: Mapping[str, str]) -> None:
        registered_days = {
            row.partition.rpartition("=")[2]
            for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        for day in registered_days & partition_dirs.keys():
            self.spark.sql(
                f"ALTER TABLE {table} PARTITION (full_date = '{day}') SET LOCATION {sql_text(partition_dirs[day])}"
            )
        if new_days := partition_dirs.keys() - registered_days:
            partition_specs = [
                f"PARTITION (full_date = '{day}') LOCATION {sql_text(partition_dirs[day])}"
                for day in new_days
            ]
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(partition_specs)}")


def _aggregate_totals(totals_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    return totals_df.groupBy(*group_columns).agg(
        *[F.sum(name).alias(name) for name in _SUM_EXPRS]
    )


def _build_room_marts(rooms_df: DataFrame) -> dict[str, DataFrame]:
    return {
        SUMMARY: _aggregate_totals(rooms_df, LOCATION_COLUMNS[:3]).selectExpr(
            *LOCATION_COLUMNS[:3], "complaint_count", *_MEAN_EXPRS
        ),
        ROLLUP: olap.roll_up_counts(
            rooms_df.withColumnRenamed("complaint_count", "count")
        ),
    }


def _schema_to_ddl(df: DataFrame) -> str:
    return ", ".join(map(" ".join, df.dtypes))
