"""Task-local operations on word shingle sets: construction, signature generation and comparison within a tile."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snagmill.llm.texts import hash_strings, mix64, split_words
from snagmill.operators.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)


class ShingleSets(NamedTuple):
    """Sets of sorted 64-bit shingle hashes. Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build sets of ``width``-word shingles, lowercasing A-Z.

        A text with fewer words yields one shingle, and a text with no words yields an empty set.
        """
        words = split_words(pc.ascii_lower(texts))
        padded = np.insert(
            hash_strings(words.distinct)[words.codes],
            words.offsets[1:].repeat(width),
            0,
        )
        rolling_hashes = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            rolling_hashes *= np.uint64(0xD1342543DE82EF95)
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - width + 1, lengths > 0)
        hashes = mix64(
            rolling_hashes[
                concat_ranges(lengths_to_offsets(lengths + width)[:-1], counts)
            ]
        )
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        duplicates = np.setdiff1d(
            np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, offsets
        )
        return cls(
            np.delete(hashes, duplicates),
            offsets - np.searchsorted(duplicates, offsets),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Equal sets have equal digests."""
        return [
            hashlib.sha256(hashes).digest()[:16]
            for hashes in np.split(self.hashes, self.offsets[1:-1])
        ]


class BandSignatures(NamedTuple):
    """One entry per set and size band. ``signatures`` and ``blocks`` hold one list per entry."""

    sets: np.ndarray
    bands: np.ndarray
    signatures: pa.Array
    blocks: pa.Array


@dataclass(frozen=True)
class JaccardThreshold:
    """Matches sets whose Jaccard similarity is at least ``threshold``, using exact integer arithmetic."""

    threshold: Fraction

    def _differences(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two matching sets, given the size of the smaller one."""
        return (
            sizes
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def sign(self, sets: ShingleSets, common_labels: np.ndarray) -> BandSignatures:
        """Generate join keys such that any two distinct matching sets share at least one.

        Sizes are banded by powers of two, and a pair is joined in the band of its smaller set. Within a
        band, shingles are hashed into buckets. Sets that differ in d shingles agree on all but d buckets,
        so signatures for the first d + 1 buckets in any fixed order suffice (Arasu, Ganti and Kaushik 2006).
        Buckets with many rare shingles come first, so that shared boilerplate does not create candidate pairs.

        ``common_labels`` is positive for shingles that occur in many texts. A bucket with only such
        shingles would be a hot key, so it emits a block key based on its largest label instead of a signature.
        """
        sizes = sets.sizes
        min_match_sizes = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        min_bands, max_bands = (
            np.frexp(bound)[1].astype(np.int64) for bound in (min_match_sizes, sizes)
        )
        band_counts = (max_bands - min_bands + 1) * (self._differences(sizes) > 0)
        set_ids = offsets_to_row_indices(lengths_to_offsets(band_counts))
        bands = concat_ranges(min_bands, band_counts)
        band_max_sizes, sizes = (1 << bands) - 1, sizes[set_ids]
        bucket_counts = 2 * self._differences(band_max_sizes) + 8
        prefix_lengths = self._differences(np.minimum(sizes, band_max_sizes)) + 1

        shingle_indices = concat_ranges(sets.offsets[set_ids], sizes)
        bucket_offsets = lengths_to_offsets(bucket_counts)
        hashes = sets.hashes[shingle_indices]
        labels = common_labels[shingle_indices]
        bucket_ids = bucket_offsets[:-1].repeat(sizes) + (
            (hashes >> np.uint64(32)).view(np.int64) * bucket_counts.repeat(sizes) >> 32
        )
        hash_sums = np.zeros(bucket_offsets[-1], np.uint64)
        bucket_labels = np.zeros(bucket_offsets[-1], np.int64)
        np.add.at(hash_sums, bucket_ids, hashes)
        np.maximum.at(bucket_labels, bucket_ids, labels)
        shingle_counts, rare_counts = (
            np.bincount(ids, minlength=bucket_offsets[-1]).clip(max=15)
            for ids in (bucket_ids, bucket_ids[labels == 0])
        )

        sort_keys = np.sort(
            offsets_to_row_indices(bucket_offsets) << 40
            | (15 - rare_counts) << 36
            | (15 - shingle_counts) << 32
            | np.arange(bucket_offsets[-1])
        )
        sort_keys = sort_keys[concat_ranges(bucket_offsets[:-1], prefix_lengths)]
        entries = sort_keys >> 40
        prefix_buckets = sort_keys & 0xFFFFFFFF
        signatures = mix64(
            hash_sums[prefix_buckets]
            + mix64(bands[entries] << 32 | prefix_buckets - bucket_offsets[entries])
        )
        is_hot = rare_counts[prefix_buckets] == 0
        blocks = mix64(
            mix64(bucket_labels[prefix_buckets[is_hot]])
            + bands[entries[is_hot]].view(np.uint64)
        )

        def group_by_entry(values: np.ndarray, entry_ids: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(entry_ids, minlength=len(bands))),
                values.view(np.int64),
            )

        return BandSignatures(
            set_ids,
            bands,
            group_by_entry(signatures[~is_hot], entries[~is_hot]),
            group_by_entry(blocks, entries[is_hot]),
        )

    def links(
        self, sets: ShingleSets, probes: np.ndarray, targets: np.ndarray, spanning: bool
    ) -> np.ndarray:
        """Return one (probe, target, overlap) column per matching pair, or only a spanning forest if ``spanning``.

        Uses a bitmap filter: each bit that differs between two sets' hashed bitmaps implies a shingle
        found in only one of them (Sandes, Teodoro and Melo 2020). This gives an upper bound on the
        overlap, and only pairs that pass the filter have their sorted arrays intersected.
        """
        sizes = sets.sizes
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        num_bits = max(64, 2 << int(sizes.max()).bit_length())
        flags = np.zeros((len(sizes), num_bits), bool)
        flags[
            offsets_to_row_indices(sets.offsets),
            sets.hashes.view(np.int64) & num_bits - 1,
        ] = True
        bitmaps = np.packbits(flags, axis=1).view(np.uint64)

        components = np.arange(len(sizes))
        edges = [np.empty((3, 0), np.int64)]
        for probe in probes.tolist():
            candidates = targets[components[targets] != components[probe]]
            smaller = np.minimum(sizes[candidates], sizes[probe])
            larger = np.maximum(sizes[candidates], sizes[probe])
            candidates = candidates[smaller * denominator >= larger * numerator]
            if not candidates.size:
                continue
            total_sizes = sizes[candidates] + sizes[probe]
            max_overlaps = (
                total_sizes
                - np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
                    axis=1, dtype=np.int64
                )
            ) // 2
            candidates = candidates[
                max_overlaps * (numerator + denominator) >= total_sizes * numerator
            ]

            probe_hashes = sets.hashes[sets.offsets[probe] : sets.offsets[probe + 1]]
            candidate_sizes = sizes[candidates]
            candidate_hashes = sets.hashes[
                concat_ranges(sets.offsets[candidates], candidate_sizes)
            ]
            overlaps = np.diff(
                lengths_to_offsets(
                    probe_hashes.take(
                        np.searchsorted(probe_hashes, candidate_hashes), mode="clip"
                    )
                    == candidate_hashes
                )[lengths_to_offsets(candidate_sizes)]
            )
            is_match = (
                overlaps * (numerator + denominator)
                >= (candidate_sizes + sizes[probe]) * numerator
            )
            candidates = candidates[is_match]
            overlaps = overlaps[is_match]
            if spanning:
                matched_components, first_indices = np.unique(
                    components[candidates], return_index=True
                )
                components[np.isin(components, matched_components)] = components[probe]
                candidates = candidates[first_indices]
                overlaps = overlaps[first_indices]
            edges.append(
                np.stack([np.full(len(candidates), probe), candidates, overlaps])
            )
        return np.hstack(edges)
