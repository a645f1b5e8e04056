"""Apply BPE merges using a segment tree over the ranks of adjacent token pairs.

Leaf i packs the rank of the pair starting at byte i into its high bits and i into its low bits.
Each internal node stores the minimum of its children, so the root identifies the leftmost pair
with the lowest rank. A merge updates three leaves: those of the pair's two tokens and that of the
preceding token. A piece of n bytes therefore takes O(n log n), even if it is a whole document.

Nearly all pieces are short. These are merged in vectorized batches, with one tree per piece stored
in shared arrays.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_NO_MERGE = 2**62
# Sentinel for a token merged into its left neighbour, and for padding after the end of a piece.
_GAP_TOKEN_ID = -1
_NARROWEST, _WIDEST = 8, 64


class PairMerger:
    """Encodes pieces as token IDs, given the ID of each byte and the merges in rank order."""

    def __init__(self, byte_ids: Sequence[int], merges: Sequence[tuple[int, int, int]]):
        self._byte_ids = np.array(byte_ids)
        self._merged_ids = np.array([merged for _, _, merged in merges], np.int64)
        self._ranks = {
            _pair_key(left, right): rank << _POSITION_BITS
            for rank, (left, right, _) in enumerate(merges)
        }
        self._pair_index = pd.Index(list(self._ranks), dtype=np.int64)
        self._rank_at = np.array([*self._ranks.values(), _NO_MERGE])

    def merge(self, pieces: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each piece with its token IDs, packed as 32-bit integers."""
        by_width = defaultdict(dict)
        for piece in pieces:
            content = piece.encode()
            by_width[max(_NARROWEST, 1 << len(content).bit_length())][piece] = content
        for width, group in by_width.items():
            if width <= _WIDEST:
                yield from zip(group, self._side_by_side(list(group.values()), width))
            else:
                yield from zip(group, map(self._alone, group.values()))

    def _side_by_side(self, pieces: list[bytes], width: int) -> list[bytes]:
        lengths = np.fromiter(map(len, pieces), np.int64)
        is_filled = (np.arange(width) < lengths[:, None]).ravel()
        ids = np.where(
            is_filled,
            self._byte_ids[np.array(pieces, f"S{width}").view("u1")],
            _GAP_TOKEN_ID,
        )
        next_pos, prev_pos = (np.roll(np.arange(len(ids)), shift) for shift in (-1, 1))

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            pair_indices = self._pair_index.get_indexer(
                _pair_key(ids[pos], ids[next_pos[pos]])
            )
            return self._rank_at[pair_indices] + pos

        levels = [compute_leaves(np.arange(len(ids)))]
        while len(levels[-1]) > len(pieces):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))

        while len(roots := levels[-1][levels[-1] < _NO_MERGE]):
            left = roots & _POSITION_MASK
            right = next_pos[left]
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            ids[left], ids[right] = (
                self._merged_ids[roots >> _POSITION_BITS],
                _GAP_TOKEN_ID,
            )
            nodes = np.concatenate([prev_pos[left], left, right])
            values = levels[0][nodes] = compute_leaves(nodes)
            for child_level, parent_level in pairwise(levels):
                values = np.minimum(values, child_level[nodes ^ 1])
                nodes = nodes >> 1
                parent_level[nodes] = values

        packed = ids[ids != _GAP_TOKEN_ID].astype(np.int32).tobytes()
        ends = 4 * (ids != _GAP_TOKEN_ID).reshape(-1, width).sum(axis=1).cumsum()
        return [packed[start:end] for start, end in pairwise([0, *ends.tolist()])]

    def _alone(self, piece: bytes) -> bytes:
        size = len(piece)
        ids = [*self._byte_ids[np.frombuffer(piece, "u1")].tolist(), _GAP_TOKEN_ID]
        next_pos = array("q", range(1, size + 1))
        prev_pos = array("q", range(-1, size))

        def compute_leaf(pos: int) -> int:
            return (
                self._ranks.get(_pair_key(ids[pos], ids[next_pos[pos]]), _NO_MERGE)
                + pos
            )

        tree = array("q", map(compute_leaf, range(size))) * 2
        for node in reversed(range(1, size)):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while (root := tree[1]) < _NO_MERGE:
            left = root & _POSITION_MASK
            right = next_pos[left]
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            ids[left], ids[right] = (
                self._merged_ids.item(root >> _POSITION_BITS),
                _GAP_TOKEN_ID,
            )
            for changed_pos in (right, max(prev_pos[left], 0), left):
                node = size + changed_pos
                value = compute_leaf(changed_pos)
                while node and tree[node] != value:
                    tree[node] = value
                    node, value = node >> 1, min(value, tree[node ^ 1])
        return array("i", [token for token in ids if token != _GAP_TOKEN_ID]).tobytes()


def _pair_key(left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
    """Pack two token IDs into one key. If either is a gap, the key is negative and matches no merge."""
    return left << 32 | right
