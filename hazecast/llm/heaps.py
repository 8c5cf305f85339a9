"""Fixed-capacity heaps of scored ids for vectorized top-k selection."""

import numpy as np

# Sentinel score for empty slots and masked candidates.
NO_SCORE = np.iinfo(np.int64).min


def _ranks_higher(
    score: np.ndarray, key: np.ndarray, other_score: np.ndarray, other_key: np.ndarray
) -> np.ndarray:
    return (score > other_score) | ((score == other_score) & (key < other_key))


class TopKHeaps:
    """A batch of `count` binary heaps, each keeping its top `capacity` entries by descending score, then ascending id.

    The root is the lowest-ranked entry, so rejecting a candidate takes one comparison. The global top-k is a subset of
    the union of the partial top-k results, so independently filled heaps can be merged exactly, in any order.
    """

    def __init__(self, count: int, capacity: int):
        self._scores = np.full((count, capacity), NO_SCORE)
        self._ids = np.zeros((count, capacity), np.int64)

    def offer(self, heap_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Push a row of `scores` to each heap, mutating `scores`. `heap_idx` must be unique and `ids` ascending."""
        while scores.size:
            rows = np.arange(len(heap_idx))
            best_cols = scores.argmax(axis=1)
            score = scores[rows, best_cols]
            key = ids[best_cols]
            accepted = (score != NO_SCORE) & _ranks_higher(
                score, key, self._scores[heap_idx, 0], self._ids[heap_idx, 0]
            )
            scores[rows, best_cols] = NO_SCORE
            heap_idx = heap_idx[accepted]
            scores = scores[accepted]
            self._replace_roots(heap_idx, score[accepted], key[accepted])

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the heap index, id and score of every entry."""
        heap_idx, slots = np.nonzero(self._scores != NO_SCORE)
        return heap_idx, self._ids[heap_idx, slots], self._scores[heap_idx, slots]

    def _at(
        self, heap_idx: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._scores[heap_idx, slots], self._ids[heap_idx, slots]

    def _replace_roots(
        self, heap_idx: np.ndarray, score: np.ndarray, key: np.ndarray
    ) -> None:
        last_slot, slots = self._scores.shape[1] - 1, np.zeros(len(heap_idx), np.int64)
        while len(heap_idx):
            left, right = (
                np.minimum(2 * slots + offset, last_slot) for offset in (1, 2)
            )
            min_child = np.where(
                _ranks_higher(*self._at(heap_idx, left), *self._at(heap_idx, right)),
                right,
                left,
            )
            child_score, child_key = self._at(heap_idx, min_child)
            sift_down = (2 * slots < last_slot) & _ranks_higher(
                score, key, child_score, child_key
            )
            self._scores[heap_idx, slots] = np.where(sift_down, child_score, score)
            self._ids[heap_idx, slots] = np.where(sift_down, child_key, key)
            heap_idx, slots, score, key = (
                heap_idx[sift_down],
                min_child[sift_down],
                score[sift_down],
                key[sift_down],
            )
