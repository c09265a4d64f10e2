"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source table directory, and all but
the last preserve the schema of ``docs``. Null and empty texts are non-toxic, are duplicates of each other,
count as zero words in mixing and are packed as a single end token. Empty input produces empty output.
Texts of any length are classified and compared in full; only packing splits them. Repeated rows are
deduplicated, with ties broken by the smaller id. Extra columns pass through until packing drops them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from snagmill.llm import queries
from snagmill.llm.exact_dedup import DigestIndex
from snagmill.llm.jaccard_join import JaccardJoin
from snagmill.llm.toxicity import drop_toxic
from snagmill.runtime import materialize_and_cleanup


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, queries.build_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace differences."""
    return DigestIndex(spark).deduplicate(docs, load=sf_dir)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, using a Jaccard threshold of 0.8 on 5-word shingles."""
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return queries.build_weighted_mix(docs).documents


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. A document sampled twice is packed twice."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
