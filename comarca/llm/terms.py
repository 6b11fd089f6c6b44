"""Tokenization, term counting and supervised feature selection for text similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.llm.arrays import lengths_to_offsets
from comarca.llm.texts import slices, split_words
from comarca.storage.scratch import materialize

TERM_COUNTS_TYPE = pa.list_(pa.struct({"term": pa.int32(), "count": pa.int32()}))

_ASCII_SYMBOLS_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7f\pL\pN\pM]"


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts and return the distinct terms, plus each token's term index and text index.

    Terms are lowercased runs of letters and digits.
    """
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SYMBOL_PATTERN, " "
    )
    validity, offsets, data = lowered.buffers()
    normalized_data = pa.py_buffer(
        data.to_pybytes().translate(_ASCII_SYMBOLS_TO_SPACES)
    )
    words, text_indices = split_words(
        pa.Array.from_buffers(
            lowered.type, len(lowered), [validity, offsets, normalized_data]
        )
    )
    encoded = words.dictionary_encode()
    return (
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy().astype(np.int64),
        text_indices,
    )


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Return a sparse vector of (`vocabulary` index, count) entries for each text."""
    terms, term_indices, text_indices = split_terms(texts)
    vocab_indices = (
        pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[term_indices]
    )
    in_vocab = vocab_indices >= 0
    stride = len(vocabulary) + 1
    pair_keys, counts = np.unique(
        text_indices[in_vocab] * stride + vocab_indices[in_vocab], return_counts=True
    )
    entries = pa.StructArray.from_arrays(
        [pair_keys % stride, counts], ["term", "count"]
    )
    offsets = lengths_to_offsets(np.bincount(pair_keys // stride, minlength=len(texts)))
    return pa.ListArray.from_arrays(offsets, entries)


def flatten_counts(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten `count_terms` output into per-text vector lengths, term indices and counts."""
    terms, counts = vectors.flatten().flatten()
    return pc.list_value_length(vectors).to_numpy(), terms.to_numpy(), counts.to_numpy()


def select_terms(
    examples: DataFrame,
    num_folds: int,
    max_terms: int,
    min_lift: float,
    min_strength: float,
) -> tuple[pa.Array, np.ndarray]:
    """Select terms that predict `label` 1 from materialized examples (`text`, `label`, `fold`).

    A term must be more than `min_lift` times as likely under label 1 as under label 0. Its strength
    is its log-likelihood ratio (Dunning, 1993) minus 2 ln(number of terms in multiple examples),
    which is roughly the largest ratio expected by chance.

    Returns the top `max_terms` terms above `min_strength` and a matrix with one row per term: its
    strength with each fold held out in turn, followed by its strength on all examples.
    """
    cell = (F.col("fold") * 2 + F.col("label")).alias("cell")
    cell_sizes = dict(examples.groupBy(cell).count().collect())
    cell_columns = [f"cell_{i}" for i in range(2 * num_folds)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(batch["text"]):
                yield _count_terms_by_cell(
                    batch["text"][chunk], batch["cell"].to_numpy()[chunk], cell_columns
                )

    schema = ", ".join(["term string", *(f"{name} long" for name in cell_columns)])
    partial_counts = examples.select("text", cell).mapInArrow(count_partition, schema)
    term_counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in cell_columns)
    )
    candidates = materialize(term_counts.filter(sum(map(F.col, cell_columns)) > 1))
    chance_threshold = 2 * np.log(candidates.count() + 1)

    def compute_strength(holdout_fold: int) -> Column:
        train_cells = [
            [2 * fold + label for fold in range(num_folds) if fold != holdout_fold]
            for label in (0, 1)
        ]
        doc_freqs = [
            sum(F.col(cell_columns[i]) for i in cells) for cells in train_cells
        ]
        totals = [sum(cell_sizes.get(i, 0) for i in cells) for cells in train_cells]
        exceeds_min_lift = (
            doc_freqs[1] * totals[0] > doc_freqs[0] * totals[1] * min_lift
        )
        return F.when(
            exceeds_min_lift,
            _log_likelihood_ratio(doc_freqs, totals) - chance_threshold,
        ).otherwise(-np.inf)

    scored = candidates.select(
        "term", F.array(*map(compute_strength, range(num_folds + 1))).alias("strengths")
    )
    max_strength = F.array_max("strengths")
    selected = (
        scored.filter(max_strength > min_strength)
        .sort(-max_strength, "term")
        .limit(max_terms)
        .toArrow()
    )
    strengths = (
        pc.list_flatten(selected["strengths"]).to_numpy().reshape(-1, num_folds + 1)
    )
    return selected["term"].combine_chunks().cast(pa.string()), strengths


def _count_terms_by_cell(
    texts: pa.Array, cells: np.ndarray, cell_columns: list[str]
) -> pa.RecordBatch:
    """Return the document frequency of each term in each (fold, label) cell."""
    terms, term_indices, text_indices = split_terms(texts)
    pair_keys = np.sort(term_indices * len(texts) + text_indices)
    term_indices, text_indices = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], max(len(texts), 1)
    )
    counts = np.bincount(
        cells[text_indices] * len(terms) + term_indices,
        minlength=len(cell_columns) * len(terms),
    )
    return pa.record_batch(
        [terms, *counts.reshape(len(cell_columns), len(terms))], ["term", *cell_columns]
    )


def _log_likelihood_ratio(with_term: list[Column], totals: list[int]) -> Column:
    def unnormalized_entropy(*counts: Column) -> Column:
        return _x_log_x(sum(counts)) - sum(map(_x_log_x, counts))

    without_term = [total - count for total, count in zip(totals, with_term)]
    return 2 * (
        unnormalized_entropy(*map(F.lit, totals))
        - unnormalized_entropy(*with_term)
        - unnormalized_entropy(*without_term)
    )


def _x_log_x(count: Column) -> Column:
    return count * F.log(F.greatest(count, F.lit(1)))
