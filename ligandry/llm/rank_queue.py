"""Byte-pair encoding (BPE) merges using a bucket queue keyed by merge rank.

Tokens are stored in a doubly linked list. Each mergeable adjacent pair is queued in the bucket for
its rank, and a hierarchical bitmap locates the lowest non-empty bucket. Deletion is lazy: entries
whose pair has changed are discarded as stale when popped. This makes the cost near linear in the
length of a pre-token, whereas rescanning for the best pair is quadratic.

All pre-tokens in a batch share one list and one queue, so each bucket is merged in a single
vectorised NumPy step.
"""

from itertools import pairwise

import numpy as np
import pandas as pd

_WORD_BITS = 6


class RankBucketQueue:
    """Priority queue of list positions, bucketed by rank.

    Each bitmap level has one bit per word of the level below.
    """

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._bitmaps: list[list[int]] = []
        while not self._bitmaps or n_ranks > 1:
            n_ranks = ((n_ranks - 1) >> _WORD_BITS) + 1
            self._bitmaps.append([0] * n_ranks)

    def __bool__(self) -> bool:
        return self._bitmaps[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        if not len(ranks):
            return
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:end])

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        for bitmap in self._bitmaps:
            rank, bit = divmod(rank, 1 << _WORD_BITS)
            bitmap[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-rank bucket and return its rank and positions.

        The bucket is located by find-first-set, from the top bitmap level down.
        """
        rank = 0
        for bitmap in reversed(self._bitmaps):
            word = bitmap[rank]
            rank = (rank << _WORD_BITS) + (word & -word).bit_length() - 1
        word_idx = rank
        for bitmap in self._bitmaps:
            word_idx >>= _WORD_BITS
            bitmap[word_idx] &= bitmap[word_idx] - 1
            if bitmap[word_idx]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class PairRanks:
    """Maps a token pair to the rank of its merged token, or to ``none`` if it cannot be merged."""

    def __init__(self, ranks: dict[bytes, int]):
        self.none = max(ranks.values()) + 1
        rank_by_pair = {
            self._key(ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(rank_by_pair, np.int64))
        self._ranks = np.array([*rank_by_pair.values(), self.none], np.int32)

    def _key(self, left, right):
        return left * np.int64(self.none + 1) + right

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(self._key(left, right))]


def merge_pairs(tokens: np.ndarray, pair_ranks: PairRanks) -> np.ndarray:
    """Apply BPE merges until none remain, lowest rank first and leftmost first on ties.

    ``tokens`` must have the sentinel ``pair_ranks.none`` before, between and after the pre-tokens.
    Sentinels are preserved in the output.
    """
    tokens, is_active = tokens.copy(), np.ones(len(tokens), bool)
    prev_pos, next_pos = (
        np.arange(len(tokens), dtype=np.int32) + step for step in (-1, 1)
    )
    rank_by_pos = np.full(len(tokens), pair_ranks.none, np.int32)
    queue = RankBucketQueue(pair_ranks.none)

    def enqueue(positions: np.ndarray) -> None:
        positions = positions[rank_by_pos[positions] != pair_ranks.none]
        queue.push(rank_by_pos[positions], positions)

    rank_by_pos[:-1] = pair_ranks.of(tokens[:-1], tokens[1:])
    enqueue(next_pos - 1)
    while queue:
        rank, pending = queue.pop()
        pending = np.sort(pending[rank_by_pos[pending] == rank])
        if not len(pending):
            continue
        pos = _drop_overlapping_pairs(pending, next_pos)
        before, after = prev_pos[pos], next_pos[next_pos[pos]]
        left = tokens[before]
        # For adjacent merges, the second one's left neighbour is the result of the first.
        adjacent = (after[:-1] == pos[1:]).nonzero()[0]
        before[adjacent + 1], left[adjacent + 1] = pos[adjacent], rank
        merged = np.full(len(pos), rank, np.int32)
        right = tokens[after]
        new_ranks = pair_ranks.of(
            np.concatenate([left, merged]), np.concatenate([merged, right])
        )
        new_ranks = new_ranks.reshape(2, -1)

        # A new pair with a lower rank takes priority, so defer the merges to its right.
        if new_ranks.min() < rank:
            limit = (new_ranks.min(axis=0) < rank).argmax() + 1
            pos, before, after, new_ranks = (
                a[..., :limit] for a in (pos, before, after, new_ranks)
            )
            enqueue(pending[pending > pos[-1]])

        removed = next_pos[pos]
        is_active[removed], rank_by_pos[removed] = False, pair_ranks.none
        tokens[pos], next_pos[pos], prev_pos[after] = rank, after, pos
        rank_by_pos[pos] = new_ranks[1]
        rank_by_pos[before] = new_ranks[0]
        enqueue(np.concatenate([pos, before[:1], before[1:][before[1:] != pos[:-1]]]))
    return tokens[is_active]


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (e.g. 'aaaa'), leftmost first."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return positions[(indices - run_starts) % 2 == 0]
