"""A block-max inverted index for exact nearest-neighbour search.

Examples are stored in blocks of consecutive slots, and each posting list records its maximum
weight per block (Ding and Suel, 2011). These maxima give an upper bound on a query's similarity to
any example in a block, so blocks that cannot contain a nearest neighbour are skipped.
"""

import numpy as np

from comarca.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, concat_ranges

# Round similarities to this many decimals so that floating-point error does not break ties.
_DECIMALS = 12


def compute_normalized_tfidf(
    lengths: np.ndarray, terms: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return L2-normalized TF-IDF weights for concatenated vectors, with TF = 1 + ln(count)."""
    weights = (1 + np.log(counts)) * idf[terms]
    vector_ids = lengths_to_segment_ids(lengths)
    return weights / np.sqrt(np.bincount(vector_ids, weights**2))[vector_ids]


class BlockMaxIndex:
    """An index of sparse vectors with positive weights, given as flat arrays split by `lengths`."""

    def __init__(
        self,
        lengths: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_size: int = 64,
    ) -> None:
        vector_ids = lengths_to_segment_ids(lengths)
        non_empty = np.flatnonzero(lengths)
        # Give adjacent slots to examples with the same top-weighted term to tighten the bounds.
        top_entries = np.lexsort([-weights, vector_ids])[
            lengths_to_offsets(lengths)[non_empty]
        ]
        self._examples = non_empty[
            np.lexsort([-weights[top_entries], terms[top_entries]])
        ]
        slot_by_example = np.zeros(len(lengths), np.int64)
        slot_by_example[self._examples] = np.arange(len(non_empty))

        order = np.lexsort([slot_by_example[vector_ids], terms])
        self._slots = slot_by_example[vector_ids][order]
        self._weights = weights[order]
        self.blocks = len(non_empty) // block_size + 1
        # A run is the part of a posting list that falls within a single block.
        run_keys = (
            terms[order].astype(np.int64) * self.blocks + self._slots // block_size
        )
        run_keys, self._starts, self._lengths = np.unique(
            run_keys, return_index=True, return_counts=True
        )
        self._terms, self._blocks = np.divmod(run_keys, self.blocks)
        self._maxima = np.maximum.reduceat(self._weights, self._starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top `k` examples by inner product, their scores and the count of blocks read.

        Only examples with a positive score are returned. Ties go to the lowest example index.
        """
        starts, ends = np.searchsorted(self._terms, [terms, terms + 1])
        runs = concat_ranges(starts, ends - starts)
        query_weights = np.repeat(weights, ends - starts)
        upper_bounds = np.bincount(
            self._blocks[runs], query_weights * self._maxima[runs]
        ).round(_DECIMALS)
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        blocks_read = 0
        while len(pending_blocks):
            batch, pending_blocks = np.split(pending_blocks, [2 + 3 * blocks_read])
            in_batch = np.isin(self._blocks[runs], batch, kind="table")
            example_ids, scores = self._score(runs[in_batch], query_weights[in_batch])
            top_ids = np.append(top_ids, example_ids)
            top_scores = np.append(top_scores, scores)
            top_k = np.lexsort([top_ids, -top_scores])[:k]
            top_ids = top_ids[top_k]
            top_scores = top_scores[top_k]
            blocks_read = blocks_read + len(batch)
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= top_scores[-1]
                ]
        return top_ids, top_scores, blocks_read

    def _score(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings = concat_ranges(self._starts[runs], self._lengths[runs])
        slots, inverse = np.unique(self._slots[postings], return_inverse=True)
        term_scores = (
            np.repeat(query_weights, self._lengths[runs]) * self._weights[postings]
        )
        return self._examples[slots], np.bincount(inverse, term_scores).round(_DECIMALS)
