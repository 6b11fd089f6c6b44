"""Extract the main text of web pages as the contiguous token span with the highest score.

Words have positive scores and tags negative ones, with weights learnt from labelled pages
(Pasternack and Roth, 2009).
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.llm.html_tokens import Token, find_main_content_span, tokenize
from comarca.llm.texts import map_texts, null_to_empty
from comarca.operators.columns import quote_identifier

# Prior probability that a token with each feature is part of the main text.
_CONTENT_PRIORS = {
    "word:plain": 0.9,
    "word:apart": 0.05,
    "word:link": 0.001,
    "word:outside": 0.001,
    "word:furniture": 0.001,
    "tag:inline": 0.7,
    "tag:text": 0.85,
    "tag:inset": 0.85,
    "tag:furniture": 0.05,
}
_DEFAULT_TAG_PRIOR = 0.1
_LEAST_SHARE = 1e-6
_LIGHTEST_TAG = 0.02
_HEAVIEST_TAG = 4.0
_MAX_FEATURES = 1000


@dataclass(frozen=True)
class Extractor:
    """Main text extractor that scores each token by its feature.

    `inside` maps each feature to the probability that its tokens are part of the main text. A word
    scores that probability and a tag its logarithm, so a paragraph break costs almost nothing while
    a menu boundary costs as much as several words.
    """

    inside: Mapping[str, float] = field(default_factory=_CONTENT_PRIORS.copy)

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        html_column: str = "html",
        region: Column | None = None,
        sample_pages: int = 20_000,
        prior_tokens: float = 50,
    ) -> "Extractor":
        """Estimate feature probabilities from token counts in about `sample_pages` pages.

        `region` labels a page with an array of the start and exclusive end of its main text, in
        code points of the HTML. If omitted, labels are derived from `article` or `main` elements.
        Unlabelled and null pages are ignored, and the sample is deduplicated. The priors are
        weighted as `prior_tokens` tokens, so they dominate when labels are scarce or the table is
        empty.
        """
        label = F.lit(None) if region is None else region
        labelled = pages.select(
            null_to_empty(quote_identifier(html_column)).alias("html"),
            label.cast("array<long>").alias("region"),
        )
        if region is not None:
            labelled = labelled.filter("region IS NOT NULL")
        is_sampled = (
            F.pmod(F.xxhash64("html"), F.lit(labelled.count() + 1)) <= sample_pages
        )
        sample = labelled.filter(is_sampled).distinct()
        counts = sample.mapInArrow(
            _count_features, "trait string, inside long, tokens long"
        )
        totals = counts.groupBy("trait").agg(
            F.sum("inside"), F.sum("tokens").alias("tokens")
        )

        probabilities = dict(_CONTENT_PRIORS)
        for feature, content_count, total_count in totals.orderBy(
            F.desc("tokens"), "trait"
        ).take(_MAX_FEATURES):
            prior = probabilities.get(feature, _DEFAULT_TAG_PRIOR)
            probabilities[feature] = (content_count + prior_tokens * prior) / (
                total_count + prior_tokens
            )
        return cls(probabilities)

    def main_text(self, html: Column | str) -> Column:
        """Return the main text of each full page, with any embedded boilerplate removed.

        Character references are decoded, and whitespace and block boundaries collapse to a single
        space. Ties go to the first span. Null, empty and boilerplate-only pages yield an empty
        string. The expression is evaluated per row without a shuffle, so duplicate rows, extra
        columns and empty tables need no special handling.
        """

        def extract_batch(pages: pa.Array) -> pa.Array:
            return pa.array(map(self.extract, pages.to_pylist()), pa.string())

        return map_texts(extract_batch, pa.string(), html)

    def extract(self, page: str) -> str:
        """Extract the main text of a single page, as described in `main_text`."""
        tokens = tokenize(page)
        weights = {
            feature: self.weight(feature)
            for feature in {token.trait for token in tokens}
        }
        best_span = find_max_subarray(
            weights[token.trait] * token.units for token in tokens
        )
        return " ".join(
            "".join(
                token.text for token in _expand_to_block_boundaries(tokens, best_span)
            ).split()
        )

    def weight(self, feature: str) -> float:
        """Return the score of one token with this feature: positive for words, negative for tags."""
        probability = max(self.inside.get(feature, _DEFAULT_TAG_PRIOR), _LEAST_SHARE)
        if feature.startswith("word:"):
            return probability
        return max(min(math.log(probability), -_LIGHTEST_TAG), -_HEAVIEST_TAG)


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm); empty if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, index + 1)
            best_sum = running_sum
    return best_span


def _expand_to_block_boundaries(tokens: list[Token], span: slice) -> list[Token]:
    """Extend the span to cover its first and last blocks fully, e.g. to include a leading link."""
    start, end = span.start, span.stop
    while 0 < start < end and tokens[start - 1].is_inline:
        start -= 1
    while start < end < len(tokens) and tokens[end].is_inline:
        end += 1
    return tokens[start:end]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    content_counts = Counter()
    total_counts = Counter()
    for batch in batches:
        for page, label in zip(batch["html"], batch["region"]):
            tokens = tokenize(page.as_py())
            region = label.as_py() or find_main_content_span(tokens)
            for token in tokens if region else ():
                is_content = (
                    token.trait != "word:furniture"
                    and region[0] <= token.offset < region[1]
                )
                total_counts[token.trait] += token.units
                content_counts[token.trait] += token.units * is_content
    rows = [
        {
            "trait": feature,
            "inside": content_counts[feature],
            "tokens": total_counts[feature],
        }
        for feature in total_counts
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
