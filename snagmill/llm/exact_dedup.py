"""Incremental exact deduplication across loads, backed by a persistent index of text digests."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmill.functions.expressions import sql_text
from snagmill.llm.documents import select_rows_by_key, document_key
from snagmill.llm.texts import WHITESPACE_CHARS
from snagmill.operators.joins import join_dimension
from snagmill.runtime import materialize_and_cleanup, materialize, new_scratch_path
from snagmill.sources.files import FileSystem, escape_glob

_FOLDER_PREFIX = "buckets-"


def text_digest(text: str | Column) -> Column:
    """Return the 32-byte SHA-256 of a text with whitespace removed; null is treated as empty."""
    return F.unhex(
        F.sha2(
            F.regexp_replace(F.coalesce(text, F.lit("")), f"[{WHITESPACE_CHARS}]", ""),
            256,
        )
    )


class DigestIndex:
    """An index with one row per distinct text: its digest, the id of its canonical row and the load that added it.

    The files are bucketed and sorted by digest, so a load is checked with a sort-merge anti-join that
    never shuffles the index. ``buckets`` (by default the session's shuffle partitions) is fixed by the
    first load; aim for about ten million digests per bucket, and switch to a `compacted` copy once the index
    outgrows that. Without a ``folder`` the index lasts only for this application. Loads must not run concurrently.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, buckets: int | None = None
    ):
        folder = folder or new_scratch_path(spark, "digests")
        fs = FileSystem(spark, folder)
        existing_buckets = [
            int(path.rpartition(_FOLDER_PREFIX)[2])
            for path in fs.glob(folder, f"{_FOLDER_PREFIX}*")
        ]
        if existing_buckets and buckets not in (None, existing_buckets[0]):
            raise ValueError(f"the index in {folder} has {existing_buckets[0]} buckets")
        self.spark = spark
        self.buckets = (
            existing_buckets[0]
            if existing_buckets
            else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.path = fs.qualified(f"{folder}/{_FOLDER_PREFIX}{self.buckets}")

    def admit(
        self,
        docs: DataFrame,
        load: str,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Append new texts to the index and return id, keep_id, group_size, kept and digest for each input row.

        Texts are compared with whitespace removed, so null, empty and blank texts form one group.
        A text indexed by an earlier load keeps its canonical row. Otherwise the row with the most code
        points is kept, with ties broken by smallest id (nulls last); among identical rows exactly one is
        ``kept``. ``group_size`` counts the rows in this load. Texts are hashed in full regardless of
        length, empty input gives empty output, and other columns are ignored.

        ``load`` identifies the batch. Replaying a batch under the same name, for instance after a failure,
        is idempotent: it adds no duplicates and returns the same result. Different rows under a reused name
        are not treated as a replay: they are dropped as duplicates if their texts are already indexed.
        """
        decisions = self._decide(docs, load, id_column, text_column)
        return decisions.select(
            F.col("key.id").alias(id_column), "keep_id", "group_size", "kept", "digest"
        )

    def deduplicate(
        self,
        docs: DataFrame,
        load: str,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Index the documents as in `admit` and return the kept rows with all their columns."""
        return select_rows_by_key(
            docs,
            self._decide(docs, load, id_column, text_column).filter("kept"),
            id_column,
            text_column,
        )

    def compacted(
        self, folder: str | None = None, buckets: int | None = None
    ) -> DigestIndex:
        """Write a compacted copy to ``folder``, with one sorted file per bucket instead of one per bucket and load.

        The copy may have more ``buckets`` and gives the same deduplication results. This index is not
        modified, and the call is safe to retry after a failure.
        """
        target_index = DigestIndex(self.spark, folder, buckets or self.buckets)
        with self.table() as source_table, target_index.table(
            dict(self.spark.table(source_table).dtypes)["keep_id"]
        ) as target_table:
            target_index.against(
                target_table, self.spark.table(source_table), "left_anti"
            ).write.insertInto(target_table)
        return target_index

    @contextmanager
    def table(self, id_type: str = "bigint") -> Iterator[str]:
        """Yield the name of a temporary external table over the index files, which exposes their bucketing to Spark.

        Ids keep the type set by the first load; ``id_type`` applies only to a new index.
        """
        if FileSystem(self.spark, self.path).has_match(self.path, "*.parquet"):
            id_type = dict(self.spark.read.parquet(escape_glob(self.path)).dtypes)[
                "keep_id"
            ]
        name = f"digest_index_{uuid.uuid4().hex}"
        self.spark.sql(
            f"""CREATE TABLE {name} (digest binary, keep_id {id_type}, load string) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {sql_text(self.path)}"""
        )
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def against(self, table: str, digests: DataFrame, how: str) -> DataFrame:
        """Sort-merge join rows with distinct digests to the index, shuffling only the ``digests`` side."""
        return digests.repartition(self.buckets, "digest").join(
            self.spark.table(table).hint("merge"), "digest", how
        )

    def _decide(
        self, docs: DataFrame, load: str, id_column: str, text_column: str
    ) -> DataFrame:
        def index_and_flag_rows(table: str) -> DataFrame:
            rows = materialize(
                docs.select(
                    document_key(id_column, text_column),
                    text_digest(text_column).alias("digest"),
                    F.coalesce(F.length(text_column), F.lit(0)).alias("length"),
                    F.monotonically_increasing_id().alias("serial"),
                )
            )
            best_row_sql = "min(struct(-length AS shortness, key.id IS NULL AS nameless, key, serial)) AS best"
            groups = materialize(
                rows.groupBy("digest").agg(
                    F.expr(best_row_sql), F.count("*").alias("group_size")
                )
            )
            new_groups = self.against(table, groups, "left_anti")
            new_groups.select("digest", "best.key.id", F.lit(load)).write.insertInto(
                table
            )
            is_canonical = (F.col("load") == load) & F.expr("keep_id <=> best.key.id")
            kept_serial = F.when(is_canonical, F.col("best.serial")).alias("stays")
            indexed = self.against(table, groups, "inner").select(
                "digest", "keep_id", "group_size", kept_serial
            )
            joined = join_dimension(rows, indexed, ["digest"], "inner", hot_in=rows)
            return joined.selectExpr(
                "key", "keep_id", "group_size", "serial <=> stays AS kept", "digest"
            )

        with self.table(docs.select(id_column).dtypes[0][1]) as table:
            return materialize_and_cleanup(
                self.spark, lambda: index_and_flag_rows(table)
            )
