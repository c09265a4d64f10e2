"""Score documents with a language model trained on the corpus itself.

Tokens are ASCII-lower-cased words, plus one end-of-text token per text. `MaxentModel` predicts every word from
its context: frequent words directly, and all others by hashing them into as many leaves as there are such words.
Words that collide in a leaf split its probability by their add-one counts. All unseen words map to a single
unknown word. Counts cover every word in the training texts: the most frequent are broadcast, and the rest are joined.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmill.llm.documents import collect_most_frequent
from snagmill.llm.maxent import MaxentModel, hash_to_leaf
from snagmill.llm.texts import (
    TokenizedTexts,
    hash_strings,
    split_words,
    iter_text_batches,
    make_text_udf,
)
from snagmill.operators.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    rebatch,
    to_numpy,
)
from snagmill.operators.joins import join_dimension
from snagmill.runtime import (
    materialize_and_cleanup,
    materialize,
    scratch_scope,
    estimate_task_count,
)

_BROADCAST_WORD_BYTES = 64
_MIN_ROWS = 1 << 16
_TOKENS_PER_ROW = 384
_TOKENS_PER_TASK = 50_000_000
_COUNTS_PER_BLOCK = 1 << 13
_BLOCKS_PER_BATCH = 64
_WORDS_PER_BATCH = 50_000


@dataclass(frozen=True)
class TrainingConfig:
    """Broadcast size limits and the gradient step schedule.

    The ``predicted_words`` most frequent words are assigned classes by frequency, and all others by hash. The
    weight table (32 bytes per row) grows with the corpus unless ``max_rows`` is set. Each of the ``steps``
    trains on a new batch of documents, twice the size of the previous one; together they make one epoch.
    """

    predicted_words: int = 16_000
    broadcast_words: int = 400_000
    max_rows: int | None = None
    steps: int = 5
    rate: float = 0.5
    damping: float = 6.0


class LanguageModel(NamedTuple):
    """``counts`` has every training (word, count); ``frequent`` has its top rows, the model's vocabulary first."""

    maxent: MaxentModel
    counts: DataFrame
    frequent: pa.Table
    texts: int
    words: int
    distinct_words: int

    @property
    def tokens(self) -> int:
        return self.words + self.texts

    @property
    def other_words_mass(self) -> int:
        """The total add-one count of all words in hashed leaves, plus one for the unknown word."""
        vocab_counts = to_numpy(self.frequent["count"])[: len(self.maxent.words)]
        return self.words + self.distinct_words + 1 - int((vocab_counts + 1).sum())


def train_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Count words and train on every text in full. Null texts are treated as empty, and duplicate rows all count.

    Gradients are summed over all tasks before each step, so the model does not depend on how the rows
    are partitioned, apart from rounding. Empty input gives a model with an empty vocabulary.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(text_column).alias("text"),
        F.xxhash64(id_column, text_column).alias("ticket"),
    )
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word string, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_words, n_distinct = counts.selectExpr("nvl(sum(count), 0)", "count(*)").first()
    frequent = collect_most_frequent(
        counts.filter(F.octet_length("word") <= _BROADCAST_WORD_BYTES),
        config.broadcast_words,
    )
    frequent = frequent.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ).combine_chunks()

    top_words = frequent.take(np.arange(min(len(frequent), config.predicted_words)))
    n_texts = docs.count()
    outcome_counts = (
        np.append(
            to_numpy(top_words["count"]),
            [n_texts, n_words - to_numpy(top_words["count"]).sum()],
        )
        + 1
    )
    n_weight_rows = min(
        config.max_rows or math.inf, _MIN_ROWS + n_words // _TOKENS_PER_ROW
    )
    vocab = top_words["word"].combine_chunks()
    maxent = MaxentModel.untrained(
        vocab,
        outcome_counts,
        n_weight_rows,
        _compute_leaf_counts(counts, vocab, n_distinct - len(vocab)),
    )
    n_buckets = 1 << config.steps - 1
    for step in range(config.steps):
        low, high = (1 << step) // 2, 1 << step
        step_texts = texts.filter(
            F.pmod("ticket", F.lit(n_buckets)).between(low, high - 1)
        ).select("text")
        n_tasks = estimate_task_count(
            spark, n_words * (high - low) // n_buckets, _TOKENS_PER_TASK
        )
        maxent = maxent.updated(
            _aggregate_feature_counts(step_texts.coalesce(n_tasks), maxent),
            config.rate,
            config.damping,
        )
    return LanguageModel(maxent, counts, frequent, n_texts, n_words, n_distinct)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, n_tokens, n_known (tokens seen in training) and two log10 probabilities of its text.

    ``score`` comes from the model, and ``base_score`` from an add-one smoothed unigram baseline. A null or
    empty text has only the end-of-text token. Null ids and duplicate rows are preserved, empty input gives
    empty output, and other columns are ignored.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (tuple(model.maxent), model.frequent)
    )
    log_other_mass = math.log10(model.other_words_mass)

    def score_batch(texts: pa.Array) -> pa.Array:
        maxent = MaxentModel(*broadcast.value[0])
        frequent = broadcast.value[1]
        words = _words(texts)
        ranks = to_numpy(
            pc.index_in(words.distinct, frequent["word"]).fill_null(len(frequent))
        )
        log_counts = np.log10(np.append(to_numpy(frequent["count"]), 0)[ranks] + 1)
        text_indices = offsets_to_row_indices(words.offsets)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                text_indices, word_values[words.codes], len(texts)
            ).astype(float)

        is_rare = ranks == len(frequent)
        is_hashed = ranks >= len(maxent.words)
        log_leaf_counts = maxent.log10_leaf_shares(words.distinct) + log_other_mass
        # Rare (non-broadcast) words are scored as unknown. If the join finds one, its gain and count correct the score.
        rare_positions = np.flatnonzero(is_rare[words.codes])
        rare_codes = words.codes[rare_positions]
        rare_tokens = rare_positions + text_indices[rare_positions]
        token_scores, unknown_scores = np.split(
            maxent.log10_probabilities(words, rare_tokens),
            [len(text_indices) + len(texts)],
        )
        gains = (
            token_scores[rare_tokens] - log_leaf_counts[rare_codes] - unknown_scores
        ).astype(np.float32)
        token_scores[rare_tokens] = unknown_scores
        text_scores = np.add.reduceat(
            token_scores, words.offsets[:-1] + np.arange(len(texts))
        )
        rare_words = pa.StructArray.from_arrays(
            [words.distinct.take(rare_codes), gains], ["word", "gain"]
        )
        columns = {
            "n_words": np.diff(words.offsets),
            "count_logs": sum_per_text(log_counts),
            "model_logs": text_scores
            + sum_per_text((log_counts - log_leaf_counts) * (is_hashed & ~is_rare)),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(sum_per_text(is_rare)), rare_words
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    rare_type = "array<struct<word: string, gain: float>>"
    return_type = f"struct<n_words: bigint, count_logs: double, model_logs: double, rare: {rare_type}>"
    raw_scores = docs.select(
        F.col(id_column).alias("id"),
        make_text_udf(score_batch, return_type)(text_column).alias("found"),
    )
    scored = materialize(
        raw_scores.selectExpr(
            "id",
            "found.*",
            "size(found.rare) AS n_rare",
            "monotonically_increasing_id() AS serial",
        )
    )
    rare_matches = join_dimension(
        scored.select("serial", F.inline("rare")), model.counts, ["word"], "inner"
    )
    corrections = rare_matches.groupBy("serial").agg(
        F.count("*").alias("rare_known"),
        F.expr("sum(log10(count + 1)) AS rare_logs"),
        F.sum("gain").alias("gains"),
    )
    has_end_token = int(model.texts > 0)
    n_tokens = F.col("n_words") + 1
    log_total = math.log10(model.tokens + model.distinct_words + has_end_token + 1)
    return (
        scored.join(corrections, "serial", "left")
        .fillna(0, ["rare_known", "rare_logs", "gains"])
        .select(
            F.col("id").alias(id_column),
            n_tokens.alias("n_tokens"),
            F.expr(f"n_words - n_rare + rare_known + {has_end_token} AS n_known"),
            (
                F.expr("count_logs + rare_logs")
                + math.log10(model.texts + 1)
                - n_tokens * log_total
            ).alias("base_score"),
            F.expr("model_logs + rare_logs + gains AS score"),
        )
    )


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts))


def _iter_word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenizedTexts]:
    return (
        _words(texts) for batch in batches for texts in iter_text_batches(batch["text"])
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _iter_word_batches(batches):
        yield pa.record_batch(
            [words.distinct, np.bincount(words.codes, minlength=len(words.distinct))],
            ["word", "count"],
        )


def _compute_leaf_counts(
    counts: DataFrame, vocab: pa.Array, n_leaves: int
) -> np.ndarray:
    """Return the summed add-one word counts per hashed leaf. Index 0 is the unknown word, with a count of 1."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(n_leaves + 1, np.float32)
        for table in rebatch(batches, _WORDS_PER_BATCH):
            oov_words = table.filter(pc.invert(pc.is_in(table["word"], vocab)))
            leaf_ids = hash_to_leaf(
                hash_strings(oov_words["word"].combine_chunks().cast(pa.string())),
                n_leaves,
            )
            np.add.at(
                total, leaf_ids, (to_numpy(oov_words["count"]) + 1).astype(np.float32)
            )
        return total

    total = _sum_across_partitions(
        counts.coalesce(
            estimate_task_count(counts.sparkSession, n_leaves, _TOKENS_PER_TASK)
        ),
        count_partition,
        n_leaves + 1,
    )
    total[0] = 1
    return total


def _aggregate_feature_counts(texts: DataFrame, maxent: MaxentModel) -> np.ndarray:
    """Sum `MaxentModel.feature_counts` over all texts."""
    broadcast = texts.sparkSession.sparkContext.broadcast(tuple(maxent))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return (
            MaxentModel(*broadcast.value)
            .summed_feature_counts(_iter_word_batches(batches))
            .ravel()
        )

    total = _sum_across_partitions(texts, count_partition, 2 * maxent.weights.size)
    broadcast.destroy()
    return total


def _sum_across_partitions(
    df: DataFrame, count_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``count_fn`` over all partitions. Each result is split into blocks, which are shuffled and reduced."""
    schema = "start bigint, counts binary"

    def to_record_batches(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for starts in itertools.batched(blocks, _BLOCKS_PER_BATCH):
            yield pa.record_batch(
                {
                    "start": starts,
                    "counts": [
                        blocks[start].astype(np.float32).tobytes() for start in starts
                    ],
                }
            )

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = count_fn(batches)
        blocks = {
            start: total[start : start + _COUNTS_PER_BLOCK]
            for start in range(0, len(total), _COUNTS_PER_BLOCK)
        }
        yield from to_record_batches(
            {start: block for start, block in blocks.items() if block.any()}
        )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, counts in zip(batch["start"].to_pylist(), batch["counts"]):
                blocks[start] = blocks.get(start, np.float64(0)) + np.frombuffer(
                    counts.as_buffer(), np.float32
                )
        yield from to_record_batches(blocks)

    spark = df.sparkSession
    total = np.zeros(size, np.float32)
    with scratch_scope(spark):
        # Materialize the sums and fetch them one partition at a time, so the driver never holds two full copies.
        sums = materialize_and_cleanup(
            spark,
            lambda: df.mapInArrow(emit_blocks, schema)
            .repartition("start")
            .mapInArrow(sum_blocks, schema),
        )
        for start, counts in sums.toLocalIterator():
            total[start : start + _COUNTS_PER_BLOCK] = np.frombuffer(counts, np.float32)
    return total
