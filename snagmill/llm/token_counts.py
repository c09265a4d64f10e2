"""Exact token counts without tokenizing, using a counting transducer run on all chunks of a text in parallel.

Each chunk defines a map from its entry state to its exit state and the number of tokens emitted.
These maps compose associatively, so a parallel prefix scan (Hillis and Steele 1986) combines the
chunks of a text of any length in a logarithmic number of steps.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmill.llm.texts import WorkerSingleton, make_text_udf
from snagmill.llm.transducer import (
    END,
    SPECIAL,
    START_STATE,
    CountingTransducer,
    parse_special_tokens,
)
from snagmill.operators.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

CHUNK_SYMBOLS = 128

_LOOKBACK_SYMBOLS = 12


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row.

    Null and empty texts count as 0, and texts are never truncated. Rows are processed independently, so
    null ids and duplicate rows are preserved and empty input gives empty output. Other columns are ignored.
    """
    token_count_udf = make_token_count_udf(docs.sparkSession, tokenizer_path)
    n_bytes = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("bigint")
    return docs.select(
        id_column,
        n_bytes.alias("n_bytes"),
        token_count_udf(text_column).alias("n_tokens"),
    )


def make_token_count_udf(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[str | Column], Column]:
    """Build a UDF whose token counts match the byte-level BPE tokenizer in a ``tokenizer.json``.

    No BOS or EOS tokens are added. A special token that appears in the text counts as one token.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    special_tokens = parse_special_tokens(tokenizer_json)
    transducer = WorkerSingleton(spark, CountingTransducer, tokenizer_json)
    return make_text_udf(
        lambda texts: pa.array(
            scan_texts(transducer.get(), texts.to_pylist(), special_tokens)
        ),
        "bigint",
    )


def scan_texts(
    transducer: CountingTransducer,
    texts: Sequence[str],
    special_tokens: Sequence[str],
    chunk_size: int = CHUNK_SYMBOLS,
) -> np.ndarray:
    """Count the tokens in each text with a prefix scan over chunks of ``chunk_size`` code points."""
    transducer.trim()
    if special_tokens:
        pattern = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        texts = [pattern.sub(SPECIAL, text) for text in texts]
    offsets = lengths_to_offsets([len(text) // chunk_size + 1 for text in texts])
    padded = "".join(
        text + END * (chunk_size - len(text) % chunk_size) for text in texts
    )
    chunks = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), "<u4").reshape(
        -1, chunk_size
    )

    entry_keys, successors, counts = _compute_state_maps(transducer, chunks, offsets)
    # Pointer jumping: after round r, each entry holds the composition of the 2^r maps starting at it.
    while (active := np.flatnonzero(successors >= 0)).size:
        next_indices = successors[active]
        counts[active] += counts[next_indices]
        successors[active] = successors[next_indices]
    return counts[np.searchsorted(entry_keys, START_STATE << 32 | offsets[:-1])]


def _compute_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each chunk's state map, covering every exit state of the previous chunk.

    Returns the sorted entry keys (``state << 32 | chunk``), the index of each entry's successor
    (-1 at the end of a text) and the number of tokens each entry emits.

    The last few symbols before a chunk nearly always determine its entry state. In a long periodic run they
    don't, so each new state is run speculatively on the following chunks, doubling the lookahead every round.
    """
    chunk_ids = np.arange(len(chunks))
    remaining_chunks = offsets[1:][offsets_to_row_indices(offsets)] - chunk_ids
    predicted_states = np.roll(
        _run_transducer(
            transducer,
            np.full(len(chunks), START_STATE),
            chunks[:, -_LOOKBACK_SYMBOLS:],
        )[0],
        1,
    )
    pending_keys = predicted_states << 32 | chunk_ids
    lookahead = 1
    entry_keys = exit_keys = counts = np.empty(0, np.int64)
    while pending_keys.size:
        chunk_ids = pending_keys & 0xFFFFFFFF
        states, emitted = _run_transducer(
            transducer, pending_keys >> 32, chunks[chunk_ids]
        )
        next_keys = np.where(
            remaining_chunks[chunk_ids] > 1, states << 32 | chunk_ids + 1, -1
        )
        entry_keys = np.append(entry_keys, pending_keys)
        exit_keys = np.append(exit_keys, next_keys)
        counts = np.append(counts, emitted)
        missing_keys = np.setdiff1d(next_keys[next_keys >= 0], entry_keys)
        key_gaps = np.diff(missing_keys, append=np.iinfo(np.int64).max)
        spans = np.minimum(
            np.minimum(key_gaps, remaining_chunks[missing_keys & 0xFFFFFFFF]), lookahead
        )
        pending_keys = np.setdiff1d(concat_ranges(missing_keys, spans), entry_keys)
        lookahead = min(2 * lookahead, len(chunks))
    order = np.argsort(entry_keys)
    entry_keys = entry_keys[order]
    exit_keys = exit_keys[order]
    return (
        entry_keys,
        np.where(exit_keys >= 0, np.searchsorted(entry_keys, exit_keys), -1),
        counts[order],
    )


def _run_transducer(
    transducer: CountingTransducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(len(states), np.int64)
    for symbols in np.ascontiguousarray(chunks.T):
        states, emitted = transducer.advance(states, symbols)
        counts += emitted
    return states, counts
