"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples as evidence."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.llm.arrays import lengths_to_segment_ids
from comarca.llm.block_max import BlockMaxIndex, compute_normalized_tfidf
from comarca.llm.calibration import (
    fit_coefficients,
    predict_probabilities,
    build_vote_features,
)
from comarca.llm.terms import (
    TERM_COUNTS_TYPE,
    count_terms,
    flatten_counts,
    select_terms,
)
from comarca.llm.texts import map_texts, minhash_signatures, null_to_empty, shingle_sets
from comarca.operators.columns import quote_identifier
from comarca.storage.scratch import materialize

_EVIDENCE_TYPE = pa.struct(
    {"doc_id": pa.int64(), "similarity": pa.float64(), "toxic": pa.int32()}
)
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "evidence": pa.list_(_EVIDENCE_TYPE)}
)

_COPY_BANDS, _BAND_HASHES, _COPY_SHINGLE = 6, 3, 5
# Weight of a non-toxic pseudo-neighbour, which shrinks the vote of a few distant examples toward 0.
_SMOOTHING_WEIGHT = 0.5
_MIN_DISTANCE = 0.01


@dataclass(frozen=True)
class KnnScorer:
    """k-NN scorer that weights each vote by squared cosine similarity over cosine distance.

    Terms whose `idf` is 0 are ignored.
    """

    idf: np.ndarray
    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def of(cls, examples: pa.Table, idf: np.ndarray, neighbours: int) -> Self:
        """Build a scorer by indexing a table of `id`, `label` and term `counts`."""
        index = BlockMaxIndex(*_tfidf_vectors(examples["counts"].combine_chunks(), idf))
        return cls(
            idf,
            index,
            examples["id"].to_numpy(),
            examples["label"].to_numpy(),
            neighbours,
        )

    def vote(
        self, counts: pa.Array, text_lengths: np.ndarray
    ) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return each text's `build_vote_features` output and its neighbours, nearest first."""
        lengths, terms, weights = _tfidf_vectors(counts, self.idf)
        votes = np.zeros(len(counts))
        evidence = [[]] * len(counts)
        ends = np.cumsum(lengths)
        for row in np.flatnonzero(lengths):
            row_slice = slice(ends[row] - lengths[row], ends[row])
            indices, similarities, _ = self.index.nearest(
                terms[row_slice], weights[row_slice], self.neighbours
            )
            vote_weights = similarities**2 / (1 - similarities + _MIN_DISTANCE)
            votes[row] = (
                vote_weights
                @ self.labels[indices]
                / (vote_weights.sum() + _SMOOTHING_WEIGHT)
            )
            evidence[row] = list(
                zip(self.ids[indices], similarities, self.labels[indices])
            )
        lengths, terms, term_freqs = flatten_counts(counts)
        match_counts = np.bincount(
            lengths_to_segment_ids(lengths),
            term_freqs * (self.idf[terms] > 0),
            len(counts),
        )
        return build_vote_features(votes, match_counts, text_lengths), evidence


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model holding a `vocabulary`, a k-NN scorer and its `calibration` coefficients."""

    vocabulary: pa.Array
    jury: KnnScorer
    calibration: np.ndarray

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the whole text's toxicity `score`, from 0 to 1, and its `evidence`.

        The evidence lists the nearest examples with their cosine similarity and label, breaking
        ties by smaller id. A text that shares no term with any example, including a null or empty
        one, has no evidence and gets the score learned for such texts in training. The expression
        is evaluated per row without a shuffle, so duplicate rows, other columns and empty
        DataFrames need no special handling.
        """
        return map_texts(self._assess, _PREDICTION_TYPE, text)

    def _assess(self, texts: pa.Array) -> pa.Array:
        text_lengths = pc.utf8_length(texts).to_numpy()
        features, evidence = self.jury.vote(
            count_terms(texts, self.vocabulary), text_lengths
        )
        return pa.array(
            zip(predict_probabilities(features, self.calibration), evidence),
            _PREDICTION_TYPE,
        )


@dataclass(frozen=True)
class ToxicityTrainer:
    """Trainer for a k-NN model (k = `neighbours`) using exact TF-IDF cosine similarity.

    A few words can make a long text toxic, while similarity over all words would measure its topic.
    Vectors are therefore limited to at most `max_terms` terms that predict toxicity; see
    `select_terms`. Document frequencies are computed over the whole corpus. Votes are calibrated
    by Platt scaling with cross-validation over `folds` folds, each scored using only terms and
    examples from the other folds. The same folds select the term strength threshold from `cutoffs`:
    the highest one that performs about as well as the best.

    The model is serialized to every task, so its size is bounded: the examples are a seeded sample
    of at most `max_examples` labelled rows with at most `max_postings` postings in total.
    """

    neighbours: int = 15
    max_examples: int = 50_000
    max_postings: int = 2_000_000
    max_terms: int = 20_000
    min_lift: float = 4.0
    cutoffs: tuple[float, ...] = (-10, -4, 6)
    folds: int = 5
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    label_column: str = "toxic"

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit a model on the documents whose integer id has a 0 or 1 label in `labels`.

        Rows with a null id or label are not used as examples, and an id with both labels is toxic.
        Null text is treated as empty. Exact and near duplicates with the same label are
        deduplicated, since they would otherwise make all of their terms look predictive. Other
        columns are ignored. If there are no toxic examples, every text scores 0.
        """
        doc_id = F.col(quote_identifier(self.id_column)).cast("long").alias("id")
        texts = docs.select(
            doc_id, null_to_empty(quote_identifier(self.text_column)).alias("text")
        )
        label = (
            (F.col(quote_identifier(self.label_column)).cast("int") > 0)
            .cast("int")
            .alias("label")
        )
        sample = self._without_copies(
            self._sample(texts, labels.select(doc_id, label).dropna())
        )

        vocabulary, strengths = select_terms(
            sample, self.folds, self.max_terms, self.min_lift, min(self.cutoffs)
        )
        counts = map_texts(
            partial(count_terms, vocabulary=vocabulary), TERM_COUNTS_TYPE, "text"
        )
        idf = _compute_idf(texts, counts, len(vocabulary))
        featurized = sample.withColumns({"counts": counts, "size": F.length("text")})
        examples = self._collect(featurized.drop("text"))

        idfs_by_cutoff = [
            idf * (strengths.T > cutoff)
            for cutoff in sorted(self.cutoffs, reverse=True)
        ]
        errors, calibrations = zip(
            *(self._cross_validate(examples, idfs) for idfs in idfs_by_cutoff)
        )
        best_index = _select_within_one_std_error(errors)
        scorer = KnnScorer.of(examples, idfs_by_cutoff[best_index][-1], self.neighbours)
        return ToxicityModel(vocabulary, scorer, calibrations[best_index])

    def _cross_validate(
        self, examples: pa.Table, idfs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the squared errors and calibration coefficients from out-of-fold votes."""
        fold_ids = examples["fold"].to_numpy()
        features = []
        labels = []
        for fold in range(self.folds):
            scorer = KnnScorer.of(
                examples.filter(fold_ids != fold), idfs[fold], self.neighbours
            )
            holdout = examples.filter(fold_ids == fold)
            features.append(
                scorer.vote(
                    holdout["counts"].combine_chunks(), holdout["size"].to_numpy()
                )[0]
            )
            labels.append(holdout["label"].to_numpy())
        features = np.concatenate(features)
        labels = np.concatenate(labels)
        calibration = fit_coefficients(features, labels)
        return (
            np.square(predict_probabilities(features, calibration) - labels),
            calibration,
        )

    def _sample(self, texts: DataFrame, labels: DataFrame) -> DataFrame:
        """Sample at most `max_examples` rows, one per id, adding a `draw` hash and a `fold`."""
        sample_hash = F.xxhash64(F.lit(self.seed), "id")
        labels_by_id = labels.groupBy("id").agg(F.max("label").alias("label"))
        matched = labels_by_id.join(texts.select("id").distinct(), "id").withColumn(
            "draw", sample_hash
        )
        sampled_labels = F.broadcast(matched.orderBy("draw").limit(self.max_examples))
        sample = (
            texts.join(sampled_labels, "id")
            .groupBy(*sampled_labels.columns)
            .agg(F.max("text").alias("text"))
        )
        return materialize(sample.withColumn("fold", F.pmod("draw", F.lit(self.folds))))

    def _without_copies(self, sample: DataFrame) -> DataFrame:
        """Drop examples that share a MinHash band with one of the same label and a smaller id."""
        bands = map_texts(
            partial(_near_duplicate_bands, self.seed), pa.list_(pa.int64()), "text"
        )
        band = F.explode(bands).alias("band")
        first_in_band = sample.select("id", "label", band).groupBy("label", "band")
        first_in_band = first_in_band.agg(F.min("id").alias("id")).groupBy("id").count()
        deduplicated_ids = materialize(
            first_in_band.filter(F.col("count") == _COPY_BANDS)
        )
        return sample.join(F.broadcast(deduplicated_ids), "id", "left_semi")

    def _collect(self, examples: DataFrame) -> pa.Table:
        """Collect examples in `draw` order up to `max_postings` and return them sorted by id."""
        examples = materialize(examples)
        sizes = (
            examples.select("draw", F.size("counts").alias("terms"))
            .toArrow()
            .sort_by("draw")
        )
        excluded_hashes = sizes["draw"].to_numpy()[
            np.cumsum(sizes["terms"].to_numpy()) > self.max_postings
        ]
        within_limit = (
            examples.filter(F.col("draw") < int(excluded_hashes[0]))
            if len(excluded_hashes)
            else examples
        )
        return within_limit.toArrow().sort_by("id")


def _near_duplicate_bands(seed: int, texts: pa.Array) -> pa.Array:
    signatures = minhash_signatures(
        shingle_sets(texts, _COPY_SHINGLE), _COPY_BANDS * _BAND_HASHES, seed
    )
    return pa.array(
        list(
            signatures.reshape(-1, _COPY_BANDS, _BAND_HASHES).sum(axis=2).view(np.int64)
        )
    )


def _compute_idf(texts: DataFrame, counts: Column, vocab_size: int) -> np.ndarray:
    """Return each term's smoothed IDF: 1 + ln((1 + documents) / (1 + document frequency))."""
    doc_counts = texts.select(F.inline(counts)).groupBy("term").count().toArrow()
    doc_freqs = np.zeros(vocab_size)
    doc_freqs[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    return 1 + np.log((1 + texts.count()) / (1 + doc_freqs))


def _tfidf_vectors(
    counts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths, terms, term_freqs = flatten_counts(counts)
    mask = idf[terms] > 0
    lengths = np.bincount(lengths_to_segment_ids(lengths)[mask], minlength=len(lengths))
    return (
        lengths,
        terms[mask],
        compute_normalized_tfidf(lengths, terms[mask], term_freqs[mask], idf),
    )


def _select_within_one_std_error(errors: Sequence[np.ndarray]) -> int:
    """Return the index of the first candidate within one standard error of the lowest total error.

    The tolerance is at least 1, the maximum error of a single example.
    """
    error_diffs = np.array(errors) - min(errors, key=np.sum)
    return int(
        np.argmax(
            error_diffs.sum(axis=1) <= np.linalg.norm(error_diffs, axis=1).clip(min=1)
        )
    )
