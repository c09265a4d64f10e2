"""Jobs that run each operator with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, toxic), ``pages``
(page_id, url, html) and ``conversations`` (conv_id, turn, role, text). Tokenizer files are loaded
from the directory in the TOKENIZER_DIR environment variable, unless another is passed.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmill.llm import lm_scoring, mixing, packing, pii, toxicity, warc
from snagmill.llm.exact_dedup import DigestIndex
from snagmill.llm.jaccard_join import JaccardJoin
from snagmill.llm.pii_examples import generate_synthetic_examples
from snagmill.llm.secret_scan import SecretScanner
from snagmill.llm.texts import limit_arrow_batches
from snagmill.llm.token_counts import count_tokens
from snagmill.runtime import materialize, new_scratch_path, repartition_small_input

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 0

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_REPEATS = 2

ARCHIVE_ROUND_TRIP_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
        FROM pages
    ), firsts AS (
        SELECT *, IF(payload_bytes >= 100, nullif(min(page_id) OVER equal, page_id), NULL) AS refers_to
        FROM payloads
        WINDOW equal AS (PARTITION BY payload_digest)
    )
    SELECT page_id, payload_bytes, payload_digest,
        IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM firsts
"""

EXACT_DUPLICATES_SQL = r"""
    WITH digests AS (
        SELECT doc_id, length(coalesce(text, '')) AS length,
            sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
        FROM documents
    )
    SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
        row_number() OVER best = 1 AS kept, text_sha256
    FROM digests
    WINDOW best AS (PARTITION BY text_sha256 ORDER BY length DESC, doc_id)
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it across all cores if it has only a few files."""
    return repartition_small_input(_table(spark, data_dir, "documents"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``conversations`` table, which has one row per turn."""
    return _table(spark, data_dir, "conversations")


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's payload size and digest.

    No record size limit applies on read. Raises `warc.CorruptArchiveError` if a file has a corrupt byte range.
    """
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), archive_dir)
    entries_df = warc.read_archives(
        spark, archive_dir, max_record_bytes=sys.maxsize
    ).entries.select(
        F.expr("IF(damage IS NULL, NULL, struct(file, offset, length, damage)) AS gap"),
        "record_type",
        "record_id",
        "refers_to",
        F.col("fields")[warc.PAGE_ID_FIELD].cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    materialized_df = materialize(entries_df)
    if (
        corrupt_range := materialized_df.filter("gap IS NOT NULL")
        .select("gap.*")
        .first()
    ):
        raise warc.CorruptArchiveError(
            f"{corrupt_range.file}: {corrupt_range.damage} in {corrupt_range.length} bytes from {corrupt_range.offset}"
        )
    return warc.resolve_revisits(
        materialized_df.drop("gap"), ["page_id", "payload_bytes", "payload_digest"]
    ).selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "IF(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts_df = count_tokens(
        read_documents(spark, data_dir), _tokenizer(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: pattern match counts by kind, a digest of those spans, and all spans as kind:start:end."""
    spans_df = pii.detect_pii(
        read_documents(spark, data_dir),
        pii.train_tagger(generate_synthetic_examples(spark)),
    )
    return spans_df.withColumn(
        "base", F.filter("spans", lambda span: span.by_pattern)
    ).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in pii.PATTERN_KINDS
        ],
        f"sha2({_format_spans_sql('base')}, 256) AS base_sha256",
        f"{_format_spans_sql('spans')} AS spans",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: pattern match counts by kind, a digest of those spans, and all spans as kind:start:end."""
    scanner = SecretScanner()
    spans_df = scanner.scan(read_documents(spark, data_dir))
    kinds = [pattern.kind for pattern in scanner.patterns]
    return spans_df.withColumn(
        "base", F.filter("spans", lambda span: span.entropy.isNull())
    ).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ],
        f"sha2({_format_spans_sql('base')}, 256) AS base_sha256",
        f"{_format_spans_sql('spans')} AS spans",
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on four fifths of the labelled documents, holding out the rest for testing."""
    return toxicity.train_toxicity_model(
        _table(spark, data_dir, "documents"),
        _table(spark, data_dir, "labels").filter(~_in_fold(5, 0)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    scores_df = toxicity.score_toxicity(
        read_documents(spark, data_dir), build_toxicity_model(spark, data_dir)
    )
    return scores_df.select(
        "doc_id",
        _in_fold(5, 0).alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on six of seven folds, plus a unigram baseline."""
    docs = read_documents(spark, data_dir)
    is_held_out = _in_fold(7, 2)
    model = lm_scoring.train_language_model(docs.filter(~is_held_out))
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    scores_df = lm_scoring.score_texts(docs, model)
    return scores_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each chunk of ``docs`` to a sequence and offset, replacing its token ids with a checksum."""
    limit_arrow_batches(docs.sparkSession)
    chunks = packing.chunk_documents(
        docs,
        _tokenizer(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_chunks(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def build_weighted_mix(docs: DataFrame) -> mixing.SourceMix:
    """Mix ``docs`` using the production source weights."""
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SCALE, MAX_REPEATS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's word count and target, and the words and copies sampled."""
    plan_df = build_weighted_mix(
        _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    ).plan
    return plan_df.selectExpr(
        "id AS doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 4-word shingles and a Jaccard threshold of 0.85."""
    return JaccardJoin(shingle_words=4, threshold=0.85).components(
        read_documents(spark, data_dir)
    )


def exact_duplicates(
    spark: SparkSession,
    data_dir: str,
    index_path: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Deduplicate all documents against a digest index (a new one by default) and report which are kept.

    ``load_id`` identifies the ingestion batch and defaults to ``data_dir``.
    """
    decisions_df = DigestIndex(spark, index_path).admit(
        read_documents(spark, data_dir), load_id or data_dir
    )
    return decisions_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _format_spans_sql(spans_column: str) -> str:
    return f"array_join(transform({spans_column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"


def _tokenizer(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return a fold membership predicate on the id's CRC32, reproducible in any engine. Null ids are in no fold."""
    return F.expr(f"crc32(CAST(doc_id AS string)) % {num_folds} <=> {fold}")
