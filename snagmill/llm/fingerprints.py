"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts' word shingles.

Uses one-permutation hashing (Li, Owen and Zhang 2012) with optimal densification (Shrivastava 2017), stored
as b-bit values (Li and Koenig 2010). Everything is a native column expression, with no shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snagmill.llm.texts import WORD_PATTERN

# A shingle hash holds the bin index in its high bits and the value in this many low bits.
_VALUE_BITS = 40
_VALUE_MASK = (1 << _VALUE_BITS) - 1


@dataclass(frozen=True)
class OnePermutationMinHash:
    """A MinHash scheme with ``bins`` values of ``bits`` bits each, over lower-cased shingles of ``shingle_words`` words.

    A text with fewer words is a single shingle. Null, empty and blank texts share the fingerprint of the
    empty shingle. The standard error of a similarity estimate is about ``0.5 / sqrt(bins)``.
    """

    bins: int = 128
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or not 0 < self.bins <= 1 << 16
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and up to 65,536 bins must fill whole 64-bit words"
            )

    def fingerprint(self, text: str | Column) -> Column:
        """Return the fingerprint as an array of ``bins * bits / 64`` packed integers."""
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
        )
        hashes = F.transform(words, lambda word: F.xxhash64(word))
        for step in (
            self._binned_shingles,
            self._minima,
            self._densified,
            self._packed,
        ):
            hashes = _let(hashes, step)
        return hashes

    def likeness(self, left: str | Column, right: str | Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) as the fraction of matching values, corrected for chance collisions."""
        low_bit_mask = F.lit(
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        ).cast("bigint")

        def count_mismatches(xor_word: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(xor_word, shift) for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        xor_words = F.zip_with(left, right, lambda a, b: a.bitwiseXOR(b))
        mismatches = F.aggregate(
            xor_words, F.lit(0), lambda acc, x: acc + count_mismatches(x)
        )
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    def _binned_shingles(self, word_hashes: Column) -> Column:
        starts = F.sequence(
            F.lit(1),
            F.greatest(F.size(word_hashes) - (self.shingle_words - 1), F.lit(1)),
        )

        def hash_shingle(start: Column) -> Column:
            shingle_hash = F.xxhash64(
                F.lit(self.seed), F.slice(word_hashes, start, self.shingle_words)
            )
            return F.pmod(shingle_hash, F.lit(self.bins << _VALUE_BITS))

        return F.sort_array(F.transform(starts, hash_shingle))

    def _minima(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda x, i: (i == 0)
            | (_bin_index(x) != _bin_index(F.get(sorted_hashes, i - 1))),
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its own pseudo-random ordering of all bins."""

        def fill_bin(empty_bin: Column) -> Column:
            def rank_donor(donor: Column) -> Column:
                priority = F.xxhash64(empty_bin * self.bins + _bin_index(donor))
                return F.shiftleft(priority, _VALUE_BITS).bitwiseOR(
                    donor.bitwiseAND(_VALUE_MASK)
                )

            value = F.array_min(F.transform(minima, rank_donor)).bitwiseAND(_VALUE_MASK)
            return F.shiftleft(empty_bin, _VALUE_BITS).bitwiseOR(value)

        all_bins = F.sequence(F.lit(0).cast("bigint"), F.lit(self.bins - 1))
        empty_bins = F.array_except(all_bins, F.transform(minima, _bin_index))
        return F.sort_array(F.concat(minima, F.transform(empty_bins, fill_bin)))

    def _packed(self, values: Column) -> Column:
        """Pack values into 64-bit words, rehashing each with its bin so bins sharing a donor collide independently."""
        values_per_word = 64 // self.bits

        def append_value(word: Column, value: Column) -> Column:
            return F.shiftleft(word, self.bits).bitwiseOR(
                F.xxhash64(value).bitwiseAND((1 << self.bits) - 1)
            )

        starts = F.sequence(F.lit(1), F.lit(self.bins), F.lit(values_per_word))
        return F.transform(
            starts,
            lambda start: F.aggregate(
                F.slice(values, start, values_per_word),
                F.lit(0).cast("bigint"),
                append_value,
            ),
        )


def fingerprint_documents(
    docs: DataFrame,
    scheme: OnePermutationMinHash = OnePermutationMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and the ``fingerprint`` of its full text.

    Rows are processed independently, so null ids and duplicate rows are preserved, empty input gives
    empty output, and other columns are ignored.
    """
    return docs.select(id_column, scheme.fingerprint(text_column).alias("fingerprint"))


def to_hex(fingerprint: str | Column) -> Column:
    """Format a fingerprint as a lower-case hexadecimal string."""
    return F.array_join(
        F.transform(fingerprint, lambda word: F.lower(F.lpad(F.hex(word), 16, "0"))), ""
    )


def _bin_index(binned: Column) -> Column:
    return F.shiftright(binned, _VALUE_BITS)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` with ``value`` evaluated once; inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
