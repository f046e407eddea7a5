"""Exact top-k dot products of sparse vectors with a block-max index (Ding and Suel, 2011).

The indexed rows are partitioned into blocks. Each term's posting list is partitioned the same way,
and its maximum weight per block is stored. These maxima give an upper bound on the score of any
row in a block, so a query skips blocks that cannot beat its current k-th best result.
"""

from dataclasses import dataclass

import numpy as np

from tillbook.llm.batches import offsets

BLOCK_ROWS = 128

# Score and row index are packed into one integer that ranks by score, then by lower row index.
_SCORE_STEPS = 1 << 32
_ROW_BITS = 24
_LAST_ROW = (1 << _ROW_BITS) - 1


@dataclass(frozen=True)
class BlockMaxIndex:
    """Postings sorted by block and term, block offsets (``bounds``) and term-by-block ``maxima``."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    maxima: np.ndarray

    @classmethod
    def build(
        cls, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ) -> "BlockMaxIndex":
        """Index unit vectors given as positive COO entries. Similar rows should be adjacent."""
        blocks = rows // BLOCK_ROWS
        block_sizes = np.bincount(blocks)
        maxima = np.zeros((n_terms, len(block_sizes)))
        np.maximum.at(maxima, (terms, blocks), weights)
        order = np.lexsort((terms, blocks))
        return cls(
            rows[order], terms[order], weights[order], offsets(block_sizes), maxima
        )

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and cosine similarities for each dense unit vector, best first.

        Ties are broken by lower row index. If fewer than ``k`` rows share a term with the query,
        the results are padded with row -1 and similarity 0.
        """
        top_k = np.full((len(queries), k), _LAST_ROW, np.int64)
        n_blocks = self.maxima.shape[1]
        if n_blocks:
            upper_bounds = _pack_scores_and_rows(
                queries @ self.maxima * (1 + 1e-12), np.arange(n_blocks) * BLOCK_ROWS
            )
            best_blocks = upper_bounds.argmax(axis=1)
            # Score each query's most promising block first to raise the pruning threshold early.
            for is_first_pass in (True, False):
                for block in range(n_blocks):
                    in_current_pass = (best_blocks == block) == is_first_pass
                    query_indices = np.flatnonzero(
                        in_current_pass & (upper_bounds[:, block] > top_k[:, 0])
                    )
                    if len(query_indices):
                        candidates = np.hstack(
                            [
                                top_k[query_indices],
                                self._score(queries, query_indices, block),
                            ]
                        )
                        top_k[query_indices] = np.partition(candidates, -k, axis=1)[
                            :, -k:
                        ]
        top_k = -np.sort(-top_k, axis=1)
        cosines = (top_k >> _ROW_BITS) / _SCORE_STEPS
        return np.where(cosines > 0, _LAST_ROW - (top_k & _LAST_ROW), -1), cosines

    def _score(
        self, queries: np.ndarray, query_indices: np.ndarray, block: int
    ) -> np.ndarray:
        postings = slice(self.bounds[block], self.bounds[block + 1])
        terms, term_indices = np.unique(self.terms[postings], return_inverse=True)
        weights = np.zeros((len(terms), BLOCK_ROWS))
        weights[term_indices, self.rows[postings] % BLOCK_ROWS] = self.weights[postings]
        cosines = queries[np.ix_(query_indices, terms)] @ weights
        return _pack_scores_and_rows(
            cosines, block * BLOCK_ROWS + np.arange(BLOCK_ROWS)
        )


def _pack_scores_and_rows(scores: np.ndarray, rows: np.ndarray) -> np.ndarray:
    quantized_scores = np.rint(np.minimum(scores, 1) * _SCORE_STEPS).astype(np.int64)
    return quantized_scores << _ROW_BITS | _LAST_ROW - rows
