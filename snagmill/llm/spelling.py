"""Group spelling variants by linking rare words, through single edits, to a much more frequent spelling."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmill.llm import pivotal_grams
from snagmill.operators.graphs import find_roots
from snagmill.runtime import materialize

LETTERS = r"A-Za-zÀ-ÿ"

SPELLING_VARIANTS_SQL = r"""
    WITH RECURSIVE runs AS (
        SELECT unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS run FROM documents
    ), words AS (
        SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word, count(*) AS n
        FROM runs WHERE length(run) >= 5 GROUP BY word HAVING n >= 3
    ), cuts AS (
        SELECT word, n, place, word[:place - 1] || word[place + 1:] AS rest
        FROM (SELECT *, unnest(range(1, length(word) + 1)) AS place FROM words)
    ), near AS (
        SELECT a.word, b.word AS other, b.n FROM cuts a JOIN cuts b USING (place, rest) WHERE a.word != b.word
        UNION SELECT a.word, b.word, b.n FROM cuts a JOIN words b ON a.rest = b.word
        UNION SELECT b.word, a.word, a.n FROM cuts a JOIN words b ON a.rest = b.word
    ), forms AS (
        SELECT word, words.n, count(other) AS n_near, IF(max(near.n) >= 2 * words.n, max(near.n), NULL) AS form_n,
            IF(max(near.n) >= 2 * words.n, first(other ORDER BY near.n DESC, other), NULL) AS form
        FROM words LEFT JOIN near USING (word) GROUP BY word, words.n
    ), roots AS (
        SELECT word, word AS root FROM forms WHERE form IS NULL
        UNION ALL SELECT forms.word, root FROM forms JOIN roots ON form = roots.word
    )
    SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
"""


def extract_word_occurrences(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    letters: str = LETTERS,
    min_length: int = 1,
) -> DataFrame:
    """Return one (id, word) row per maximal run of at least ``min_length`` ``letters``, lowercasing A-Z.

    Texts are processed in full. Null and empty texts yield no words, duplicate rows are not removed,
    ids are passed through and other columns are ignored.
    """
    words = F.regexp_extract_all(
        text_column, F.lit(f"[{letters}]{{{min_length},}}+"), 0
    )
    # `lower` is much faster than `translate`, but is equivalent only for ASCII words.
    lowercased = F.when(
        F.length("word") == F.octet_length("word"), F.lower("word")
    ).otherwise(F.translate("word", string.ascii_uppercase, string.ascii_lowercase))
    return docs.select(id_column, F.explode(words).alias("word")).withColumn(
        "word", lowercased
    )


def group_variants(
    occurrences_df: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
) -> DataFrame:
    """Return form, root, n, n_near and form_n for each ``word`` that meets ``min_length`` and ``min_count``.

    ``n`` is the word's frequency and ``n_near`` its number of neighbours at edit distance 1. The most
    frequent neighbour (ties broken by code point order) becomes its ``form`` if it is at least
    ``dominance`` times as frequent, and ``form_n`` is that frequency; otherwise both are null.
    ``root`` is the last word in the chain of ``form`` links.

    Null words and other columns are ignored, there is no maximum word length, and empty input
    produces empty output.
    """
    if min_length < pivotal_grams.MIN_LENGTH or dominance <= 1:
        raise ValueError(
            f"min_length must be at least {pivotal_grams.MIN_LENGTH}, and dominance above 1"
        )
    counts_df = (
        occurrences_df.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    words_df = materialize(counts_df.filter(F.col("n") >= min_count))
    neighbors_df = (
        pivotal_grams.find_single_edit_pairs(words_df)
        .selectExpr("stack(2, one.word, other, other.word, one) AS (word, near)")
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.expr("min_by(near, struct(-near.n, near.word)) AS best"),
        )
    )
    best_match_df = words_df.join(neighbors_df, "word", "left").withColumn(
        "best", F.expr(f"IF(best.n >= {dominance} * n, best, NULL)")
    )
    forms_df = materialize(
        best_match_df.selectExpr(
            "word",
            "best.word AS form",
            "n",
            "nvl(n_near, 0) AS n_near",
            "best.n AS form_n",
        )
    )
    roots_df = find_roots(
        forms_df.filter("form IS NOT NULL").selectExpr("word AS node", "form AS parent")
    )
    return forms_df.join(
        roots_df.withColumnRenamed("node", "word"), "word", "left"
    ).selectExpr("word", "form", "nvl(root, word) AS root", "n", "n_near", "form_n")
