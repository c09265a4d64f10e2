"""Shared job inputs and the default settings from the example deployment."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from snagmill.functions.times import utc_date
from snagmill.learning.tfidf import with_terms
from snagmill.live.submissions import IntakePolicy
from snagmill.preparation import cleaning, integration, screening
from snagmill.runtime import (
    collect_summary,
    run_concurrently,
    materialize,
    repartition_small_input,
)
from snagmill.sources.tables import read_images, read_table, stream_table
from snagmill.streaming.sinks import Pace

DEFAULT_NOW = "2026-04-01T00:00:00Z"
DEFAULT_POLICY = IntakePolicy(origin="https://reports.example", pepper="example-pepper")


@dataclass(frozen=True)
class Inputs:
    """Provides the source tables in a directory and the derived tables that most jobs use.

    A standalone job computes only the columns it needs. To run several jobs, call `prepared` once
    and pass the result to each job instead of the directory path.
    """

    spark: SparkSession
    folder: str
    stored_screened: DataFrame | None = None
    stored_integrated: DataFrame | None = None
    tally: screening.ScreeningCounts | None = None

    @classmethod
    def of(cls, spark: SparkSession, data: InputSource) -> Inputs:
        return data if isinstance(data, cls) else cls(spark, str(data).rstrip("/"))

    def with_screening(self) -> Inputs:
        """Return these inputs with the screened reports materialized."""
        if self.stored_screened is not None:
            return self
        screened_df, counts = screening.store_with_counts(
            self.screened(wide=True), materialize
        )
        return replace(self, stored_screened=screened_df, tally=counts)

    def prepared(self) -> Inputs:
        """Return these inputs with both the screened reports and the integrated table materialized."""
        if self.stored_integrated is not None:
            return self
        inputs = self.with_screening()
        return replace(
            inputs,
            stored_integrated=materialize(repartition_small_input(inputs.integrated())),
        )

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def stream(self, name: str, trigger: Pace) -> DataFrame:
        return stream_table(self.spark, self.folder, name, trigger.files_per_batch)

    def images(self) -> DataFrame:
        return read_images(self.spark, self.folder)

    def stop_words(self) -> list[str]:
        return sorted(row["word"] for row in collect_summary(self.table("stop_words")))

    def screened(self, wide: bool = False) -> DataFrame:
        """Return the screened reports. Set ``wide`` if the text or most of the columns are used downstream."""
        if self.stored_screened is not None:
            return self.stored_screened
        screen_fn = screening.screen_in_place if wide else screening.screen
        return screen_fn(self.table("complaints_raw"), self.table("facility_master"))

    def clean(self, *columns: str, reused: bool = False) -> DataFrame:
        """Select columns of the cleaned reports (all by default). Set ``reused`` to make repeated reads cheap."""
        columns = columns or cleaning.CLEAN_COLUMNS
        if self.stored_integrated is not None:
            return self.stored_integrated.selectExpr(*columns)
        return cleaning.clean(
            self.screened(), columns, reused, stored=self.stored_screened is not None
        )

    def clean_beside(
        self, stats_fn: Callable[[DataFrame], Any], *columns: str
    ) -> tuple[DataFrame, Any]:
        """Return the cleaned columns, which are cheap to reread, and the result of ``stats_fn`` on them.

        ``stats_fn`` runs concurrently with occupancy imputation, so it should use only the other columns.
        """
        if self.stored_integrated is not None:
            reports_df = self.clean(*columns)
            return reports_df, stats_fn(reports_df)
        reports_df = cleaning.clean_without_imputation(
            self.screened(),
            columns,
            reused=True,
            stored=self.stored_screened is not None,
        )
        return tuple(
            run_concurrently(
                self.spark,
                partial(cleaning.filled, reports_df, columns),
                partial(stats_fn, reports_df),
            )
        )

    def with_service_use(self, *columns: str) -> DataFrame:
        """Select columns of the cleaned reports and their service usage metrics. The result is cheap to reread."""
        if self.stored_integrated is not None:
            return self.stored_integrated.selectExpr(*columns)
        return cleaning.clean(self._screened_with_service_use(), columns, reused=True)

    def tallied_service_use(
        self, *columns: str
    ) -> tuple[DataFrame, screening.ScreeningCounts]:
        """Like `with_service_use`, but also return the raw complaints' screening counts, collected in the same pass."""
        if self.tally is not None:
            return self.with_service_use(*columns), self.tally
        clean_fn = partial(cleaning.clean, columns=columns, reused=True)
        return screening.store_with_counts(self._screened_with_service_use(), clean_fn)

    def _screened_with_service_use(self) -> DataFrame:
        date_column = {"full_date": utc_date("instant")}
        raw_df = screening.with_parsed_timestamp(
            self.table("complaints_raw")
        ).withColumns(date_column)
        reports_df = self.screened(wide=True).withColumns(date_column)
        return integration.with_service_use(
            reports_df, self.table("service_events"), raw_df
        )

    def integrated(self) -> DataFrame:
        if self.stored_integrated is not None:
            return self.stored_integrated
        return integration.build_analysis_table(
            self.clean(), self.table("service_events")
        )

    def documents(self, *columns: str, pairs: bool = True) -> DataFrame:
        """Materialize columns of the cleaned reports with their text tokenized into ``terms``."""
        return materialize(
            with_terms(
                self.clean("complaint_clean", *columns), self.stop_words(), pairs
            )
        )


InputSource = str | Inputs
