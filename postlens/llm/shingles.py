"""Word shingle sets and their min-max hash signatures.

Min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013) keeps both the minimum and the maximum shingle
under each random permutation. For two sets, each collides with probability equal to their Jaccard
similarity, so a signature needs half as many permutations as MinHash and has lower variance.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from postlens.llm.batches import (
    Words,
    make_list_array,
    map_slices,
    lengths_to_offsets,
    make_struct_array,
)


@dataclass(frozen=True)
class MinMaxHash:
    """Converts texts to shingle sets and LSH band keys.

    A shingle set holds the 64-bit hashes of a text's distinct ``shingle_words``-word n-grams, after
    ASCII lowercasing. Shorter texts have one shingle, and texts without words have none. Each band
    covers the min and max of ``band_permutations`` permutations. With the defaults, the probability
    that two sets share no band is 5e-6 at a similarity of 0.8, and 7e-14 at 0.9.
    """

    shingle_words: int = 5
    bands: int = 40
    band_permutations: int = 3
    seed: int = 0

    def shingles(self, text: Column) -> Column:
        """Return the text's shingle set as a sorted array."""

        def shingle_texts(texts: pa.Array) -> pa.Array:
            sizes, shingles = self.sets_of(texts)
            return make_list_array(sizes, shingles.view(np.int64))

        return map_slices(text, shingle_texts, "array<bigint>")

    def sketch(self, text: Column) -> Column:
        """Return a struct of ``n_shingles``, a 128-bit set ``fingerprint`` and LSH ``buckets``."""
        schema = (
            "n_shingles long, fingerprint struct<a: long, b: long>, buckets array<long>"
        )
        return map_slices(text, self._sketches_of, schema)

    def sets_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the size of each text's shingle set, and all the sets concatenated."""
        words = Words.of(pc.ascii_lower(texts))
        vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        # Zero-pad after each text so that a short text still forms one full shingle.
        positions = np.arange(len(words.codes)) + words.owners * self.shingle_words
        padded = np.zeros(len(positions) + len(texts) * self.shingle_words, np.uint64)
        padded[positions] = pd.util.hash_array(vocabulary, categorize=False)[
            words.codes
        ]
        window_hashes = padded
        for shift in range(1, self.shingle_words):
            window_hashes = _splitmix64_finalize(window_hashes[:-1]) + padded[shift:]
        starts = lengths_to_offsets(words.counts + self.shingle_words)
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        shingle_sets = [
            _sorted_unique(window_hashes[start : start + count])
            for start, count in zip(starts, counts)
        ]
        return np.array(
            [len(shingle_set) for shingle_set in shingle_sets]
        ), np.concatenate(shingle_sets)

    def signatures_of(self, sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Return the min and max hash per set and permutation, or zeros for an empty set."""
        num_permutations = self.bands * self.band_permutations
        permutations = np.random.default_rng(self.seed).integers(
            2**32, size=(num_permutations, 2), dtype="u4"
        )
        non_empty = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[non_empty]
        hashes = _splitmix64_finalize(shingles).astype(np.uint32)
        signatures = np.zeros((len(sizes), num_permutations, 2), np.uint32)
        permuted = np.empty_like(hashes)
        for i, (mask, multiplier) in enumerate(permutations):
            np.multiply(
                np.bitwise_xor(hashes, mask, out=permuted),
                multiplier | np.uint32(1),
                out=permuted,
            )
            signatures[non_empty, i, 0] = np.minimum.reduceat(permuted, starts)
            signatures[non_empty, i, 1] = np.maximum.reduceat(permuted, starts)
        return signatures

    def _sketches_of(self, texts: pa.Array) -> pa.StructArray:
        sizes, shingles = self.sets_of(texts)
        packed_signatures = self.signatures_of(sizes, shingles).view(np.uint64)
        buckets = np.arange(self.bands, dtype=np.uint64)
        for band_values in np.split(
            packed_signatures[:, :, 0], self.band_permutations, axis=1
        ):
            buckets = _splitmix64_finalize(buckets) + band_values

        def sum_hashes_per_set(values: np.ndarray) -> np.ndarray:
            return np.diff(
                lengths_to_offsets(_splitmix64_finalize(values).view(np.int64))[
                    lengths_to_offsets(sizes)
                ]
            )

        return make_struct_array(
            n_shingles=sizes,
            fingerprint=make_struct_array(
                a=sum_hashes_per_set(shingles), b=sum_hashes_per_set(~shingles)
            ),
            buckets=make_list_array(
                np.full(len(sizes), self.bands), buckets.view(np.int64).ravel()
            ),
        )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
