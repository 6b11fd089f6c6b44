"""Compact MinHash fingerprints for estimating the Jaccard similarity of two documents.

Uses one-permutation hashing (Li, Owen and Zhang, 2012) with optimal densification (Shrivastava,
2017), keeping only the low bits of each value (b-bit MinHash; Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from comarca.functions.arguments import as_column
from comarca.llm.arrays import lengths_to_segment_ids, splitmix64
from comarca.llm.texts import hash_shingles, map_texts

_WORD_BITS = 32


@dataclass(frozen=True)
class Fingerprinter:
    """Builds fingerprints of `bins` values of `bits` bits each, over shingles of `width` words.

    Values are packed as bit planes, least significant first, so that fingerprints can be compared
    32 bins at a time with built-in functions.

    Both public methods return column expressions evaluated per row without a shuffle, so
    duplicate rows, extra columns and empty tables need no special handling.
    """

    bins: int = 256
    bits: int = 4
    width: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.bits <= 8 or self.bins < 1 or self.bins % _WORD_BITS:
            raise ValueError(
                f"bits must be from 1 to 8, and bins a multiple of {_WORD_BITS}"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the packed fingerprint of the full text as a binary column.

        A-Z are lower-cased, and a text of fewer than `width` words forms a single shingle. Nulls
        and texts without words get an all-zero fingerprint.
        """
        return map_texts(self._fingerprints, pa.binary(), text)

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints.

        The estimate is corrected for chance collisions in the low bits of different minima. A text
        without words has similarity 1 to another such text and 0 to any other. Returns null if
        either input is null.
        """
        collision_prob = 2.0**-self.bits
        left_col = as_column(left)
        right_col = as_column(right)

        def count_mismatches(pair: Column, word_index: Column) -> Column:
            starts = (
                (plane * self.bins + word_index * _WORD_BITS) / 8 + 1
                for plane in range(self.bits)
            )
            plane_diffs = (
                _extract_word(pair[0], start).bitwiseXOR(_extract_word(pair[1], start))
                for start in starts
            )
            return F.bit_count(reduce(lambda acc, x: acc.bitwiseOR(x), plane_diffs))

        pair_per_word = F.array_repeat(
            F.array(left_col, right_col), self.bins // _WORD_BITS
        )
        num_mismatches = F.aggregate(
            F.transform(pair_per_word, count_mismatches),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        estimate = F.greatest(
            1 - num_mismatches / (self.bins * (1 - collision_prob)), F.lit(0.0)
        )
        zero_fingerprint = F.lit(bytes(self.bins * self.bits // 8))
        return estimate * (
            (left_col == zero_fingerprint) == (right_col == zero_fingerprint)
        ).cast("int")

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        minima, filled = self._bin_minima(texts)
        self._densify(minima, filled)
        # Hash in the bin index so that minima copied by densification collide independently.
        values = splitmix64(minima + np.arange(self.bins, dtype=np.uint64)).astype(
            np.uint8
        )
        values[~filled.any(axis=1)] = 0
        planes = np.unpackbits(
            values[:, None, :], axis=1, count=self.bits, bitorder="little"
        )
        packed = np.packbits(planes.reshape(len(texts), self.bits * self.bins), axis=1)
        return pa.array(map(bytes, packed), pa.binary())

    def _bin_minima(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum shingle hash per text and bin, and a mask of the non-empty bins."""
        hashes, counts = hash_shingles(texts, self.width)
        hashes = splitmix64(hashes + np.uint64(self.seed))
        bins = ((hashes >> np.uint64(32)) * np.uint64(self.bins)) >> np.uint64(32)
        flat_indices = lengths_to_segment_ids(counts) * self.bins + bins.astype(
            np.int64
        )
        empty_sentinel = np.iinfo(np.uint64).max
        minima = np.full((len(texts), self.bins), empty_sentinel, np.uint64)
        np.minimum.at(minima.reshape(-1), flat_indices, hashes)
        return minima, minima != empty_sentinel

    def _densify(self, minima: np.ndarray, filled: np.ndarray) -> None:
        """Fill each empty bin in place from the first non-empty bin in its random probe order."""
        probe_hashes = splitmix64(np.arange(self.bins**2) + (self.seed << 32))
        rows, bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
        for probes in probe_hashes.reshape(self.bins, self.bins).argsort(axis=0):
            source_bins = probes[bins]
            found = filled[rows, source_bins]
            minima[rows[found], bins[found]] = minima[rows[found], source_bins[found]]
            rows, bins = rows[~found], bins[~found]


def _extract_word(fingerprint: Column, start: Column) -> Column:
    word_bytes = F.substring(fingerprint, start.cast("int"), _WORD_BITS // 8)
    return F.conv(F.hex(word_bytes), 16, 10).cast("long")
