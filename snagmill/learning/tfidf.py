"""Vocabulary fitting and L2-normalized TF-IDF vectors for report texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmill.functions.text import tokenize_training_text, append_bigrams
from snagmill.operators.arrays import SparseRows, to_numpy

VOCABULARY_SIZE = 4500
MIN_DOC_FREQ = 2


def with_terms(
    reports: DataFrame, stop_words: Sequence[str], include_bigrams: bool = True
) -> DataFrame:
    """Replace ``complaint_clean`` with a ``terms`` array of its unigrams and, optionally, bigrams."""
    tokenized_df = reports.withColumn(
        "terms", tokenize_training_text("complaint_clean", stop_words)
    ).drop("complaint_clean")
    return (
        tokenized_df.withColumn("terms", append_bigrams("terms"))
        if include_bigrams
        else tokenized_df
    )


def compute_term_stats(
    documents: DataFrame,
    vocab_size: int = VOCABULARY_SIZE,
    min_documents: int = MIN_DOC_FREQ,
) -> DataFrame:
    """Return the ``vocab_size`` most frequent terms with their index, counts and smoothed IDF.

    Uses one scan and one shuffle of partial counts. An empty-string sentinel term carries the total document count.
    """
    term_counts_df = (
        documents.select("terms")
        .mapInArrow(_count_terms, "term string, documents bigint, occurrences bigint")
        .groupBy("term")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("occurrences").alias("occurrences"),
        )
        .filter(f"documents >= {min_documents}")
    )
    return (
        term_counts_df.orderBy(F.expr("term != ''"), F.desc("occurrences"), "term")
        .limit(vocab_size + 1)
        .selectExpr(
            "term",
            "row_number() OVER (ORDER BY term) - 2 AS term_index",
            "documents",
            "occurrences",
            "ln((1 + first(documents) OVER (ORDER BY term)) / (1 + documents)) + 1 AS idf",
        )
        .filter("term != ''")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts per batch and term, so Spark sums far fewer rows than one per occurrence."""
    col_names = ["term", "documents", "occurrences"]
    for batch in batches:
        term_lists = batch["terms"].drop_null()
        encoded = pc.list_flatten(term_lists).fill_null("").dictionary_encode()
        term_ids, num_terms = to_numpy(encoded.indices), len(encoded.dictionary)
        doc_term_keys = np.sort(
            np.repeat(
                np.arange(len(term_lists)) * num_terms,
                to_numpy(pc.list_value_length(term_lists)),
            )
            + term_ids
        )
        deduped_term_ids = doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0] % max(
            1, num_terms
        )
        counts = [
            np.bincount(ids, minlength=num_terms)
            for ids in (deduped_term_ids, term_ids)
        ]
        counts_batch = pa.record_batch(
            [encoded.dictionary.cast(pa.string()), *counts], col_names
        )
        yield counts_batch.filter(pc.not_equal(counts_batch["term"], ""))
        yield pa.record_batch([[""], [len(term_lists)], [0]], col_names)


@dataclass(frozen=True)
class Vocabulary:
    """Terms in index order with their IDF weights. The size is capped, so it is safe to send to every task."""

    terms: pa.Array
    idf: np.ndarray
    sublinear: bool = True

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        vocab_size: int = VOCABULARY_SIZE,
        min_documents: int = MIN_DOC_FREQ,
        sublinear: bool = True,
    ) -> Vocabulary:
        term_stats = (
            compute_term_stats(documents, vocab_size, min_documents)
            .toArrow()
            .sort_by("term_index")
        )
        return cls(
            term_stats["term"].combine_chunks(), to_numpy(term_stats["idf"]), sublinear
        )

    def __len__(self) -> int:
        return len(self.idf)

    def vectors(self, terms: pa.Array) -> SparseRows:
        """Convert a batch of term lists to L2-normalized TF-IDF vectors."""
        return self._vectors_and_counts(terms)[0]

    def _vectors_and_counts(self, terms: pa.Array) -> tuple[SparseRows, np.ndarray]:
        term_ids = to_numpy(
            pc.index_in(pc.list_flatten(terms), self.terms).fill_null(-1)
        )
        doc_ids = np.repeat(
            np.arange(len(terms)), to_numpy(pc.list_value_length(terms))
        )
        doc_term_keys, counts = np.unique(
            (doc_ids * len(self) + term_ids)[term_ids >= 0], return_counts=True
        )
        rows, indices = np.divmod(doc_term_keys, max(1, len(self)))
        weights = (1 + np.log(counts) if self.sublinear else counts) * self.idf[indices]
        weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
        return (
            SparseRows(
                np.searchsorted(rows, np.arange(len(terms) + 1)), indices, weights
            ),
            counts,
        )

    def weigh(self, documents: DataFrame) -> DataFrame:
        """Replace ``terms`` with the arrays ``indices``, ``counts`` and TF-IDF ``weights``, without a shuffle."""

        @F.arrow_udf("indices array<int>, counts array<int>, weights array<double>")
        def vectorize(terms: pa.Array) -> pa.Array:
            vectors, counts = self._vectors_and_counts(terms)
            flat_arrays = (
                vectors.indices.astype(np.int32),
                counts.astype(np.int32),
                vectors.values,
            )
            list_arrays = [
                pa.ListArray.from_arrays(vectors.offsets.astype(np.int32), values)
                for values in flat_arrays
            ]
            return pa.StructArray.from_arrays(
                list_arrays, ["indices", "counts", "weights"]
            )

        return (
            documents.withColumn("terms", vectorize("terms"))
            .select("*", "terms.*")
            .drop("terms")
        )


def compute_term_weights(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the count and TF-IDF weight of each in-vocabulary term in each report."""
    term_lookup_df = documents.sparkSession.createDataFrame(
        pa.table(
            {
                "term": vocabulary.terms,
                "indices": np.arange(len(vocabulary), dtype=np.int32),
            }
        )
    )
    exploded_df = vocabulary.weigh(documents).selectExpr(
        "complaint_id", "inline(arrays_zip(indices, counts, weights))"
    )
    return exploded_df.join(F.broadcast(term_lookup_df), "indices").selectExpr(
        "complaint_id", "term", "counts AS term_count", "weights AS weight"
    )
