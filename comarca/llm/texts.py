"""Tokenization and shingling helpers for Spark columns and for Arrow batches within tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from comarca.functions.arguments import as_column
from comarca.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    iter_batch_slices,
    concat_ranges,
    splitmix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SLICE_BYTES = 2 << 20
_HASH_CHUNK_SIZE = 1 << 15


def null_to_empty(text: Column | str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType, text: Column | str
) -> Column:
    """Apply a vectorized Arrow function to a text column in chunks of a few megabytes.

    Individual texts are never split, and nulls are passed to `func` as empty strings.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]).cast(return_type) for chunk in slices(texts)]
        )

    return F.arrow_udf(apply, from_arrow_type(return_type))(null_to_empty(text))


def slices(texts: pa.Array, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about `size` bytes to bound memory usage."""
    return iter_batch_slices(pc.binary_length(texts).to_numpy(), size)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts in order, and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    text_indices = lengths_to_segment_ids(pc.list_value_length(word_lists).to_numpy())
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(non_empty), text_indices[non_empty]


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all `width`-word shingles in text order, and the count per text.

    ASCII letters are lowercased. A text with fewer than `width` words yields one shingle, and a
    text with no words yields none.
    """
    words, text_indices = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )

    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    padded = np.zeros(len(words) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words)) + width * text_indices] = word_hashes[
        encoded.indices.to_numpy()
    ]
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset, multiplier in enumerate(splitmix64(np.arange(width)) | np.uint64(1)):
        window_hashes += padded[offset : offset + len(window_hashes)] * multiplier

    lengths = np.bincount(text_indices, minlength=len(texts))
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return (
        splitmix64(
            window_hashes[
                concat_ranges(lengths_to_offsets(lengths + width)[:-1], counts)
            ]
        ),
        counts,
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, deduplicated shingle hashes of each text."""
    hashes, counts = hash_shingles(texts, width)
    sorted_hashes = map(np.sort, np.split(hashes, lengths_to_offsets(counts)[1:])[:-1])
    return [
        np.concatenate([arr[:1], arr[1:][arr[1:] != arr[:-1]]]) for arr in sorted_hashes
    ]


def minhash_signatures(
    sets: list[np.ndarray], num_hashes: int, seed: int
) -> np.ndarray:
    """Return a seeded MinHash signature of `num_hashes` values per set; zeros for an empty set."""
    multipliers = splitmix64(np.arange(num_hashes) + (seed << 32)) | np.uint64(1)
    lengths = np.array([len(members) for members in sets], np.int64)
    non_empty_rows = np.flatnonzero(lengths)
    signatures = np.zeros((len(sets), num_hashes), np.uint64)
    chunk_ids = lengths_to_offsets(lengths[non_empty_rows])[:-1] // _HASH_CHUNK_SIZE
    for chunk_id in np.unique(chunk_ids):
        rows = non_empty_rows[chunk_ids == chunk_id]
        members = np.concatenate([sets[row] for row in rows])
        starts = lengths_to_offsets(lengths[rows])[:-1]
        min_hashes = [
            np.minimum.reduceat(members * multiplier, starts)
            for multiplier in multipliers
        ]
        signatures[rows] = splitmix64(np.array(min_hashes).T)
    return signatures
