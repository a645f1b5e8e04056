"""Bit-sliced arithmetic on a block of integer vectors (Rinfret, O'Neil and O'Neil, 2001).

A slice is a bitmap holding one bit of one attribute for all rows, packed 64 rows per word. Weighted
sums of attributes are also bit-sliced, and are computed by applying full-adder logic to bitmaps.
"""

import numpy as np

_ONE = np.uint64(1)


def to_bit_slices(values: np.ndarray) -> np.ndarray:
    """Convert non-negative `values` (row, attribute) to bit slices (attribute, bit, word)."""
    by_attribute = values.T.astype(np.uint64)
    width = max(int(by_attribute.max(initial=0)).bit_length(), 1)
    return np.stack(
        [pack_bitmaps(by_attribute >> np.uint64(bit) & _ONE) for bit in range(width)], 1
    )


def pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    packed = np.packbits(flags.astype(bool), axis=-1, bitorder="little")
    padded = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8) * 8), np.uint8)
    padded[..., : packed.shape[-1]] = packed
    return padded.view("<u8")


def unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    """Unpack the 64-bit words on the last axis into booleans."""
    as_bytes = np.ascontiguousarray(bitmaps).view(np.uint8)
    return np.unpackbits(as_bytes, axis=-1, bitorder="little").astype(bool)


def decode_rows(slices: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Reconstruct the values (row, attribute) of the given rows."""
    bits = (
        slices[:, :, row_indices // 64] >> (row_indices % 64).astype(np.uint64) & _ONE
    )
    return (bits << np.arange(slices.shape[1], dtype=np.uint64)[:, None]).sum(axis=1).T


def weighted_sums(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Compute each query's inner product with every row, up to a per-query additive constant.

    Returns one slice (query, word) per bit, least significant first. Each set bit of a weight adds
    the attribute's slices, shifted by that bit position; a negative weight adds their complement.
    """
    n_attributes, width, n_words = slices.shape
    addends = np.concatenate(
        [slices, ~slices, np.zeros((1, width, n_words), np.uint64)]
    )
    addends = np.ascontiguousarray(addends.transpose(1, 0, 2))
    addend_indices = np.arange(n_attributes) + n_attributes * (weights < 0)
    indices_by_shift = []
    for shift in range(int(np.abs(weights).max(initial=0)).bit_length()):
        is_set = (np.abs(weights) >> shift & 1).astype(bool)
        sorted_indices = np.sort(
            np.where(is_set, addend_indices, 2 * n_attributes), axis=1
        )
        indices_by_shift.append(sorted_indices[:, : is_set.sum(axis=1).max()].T)

    sums = []
    carries = np.zeros((0, len(weights), n_words), np.uint64)
    while len(carries) or len(sums) < width + len(indices_by_shift) - 1:
        bits = (
            (len(sums) - shift, indices)
            for shift, indices in enumerate(indices_by_shift)
        )
        column = [addends[bit][indices] for bit, indices in bits if 0 <= bit < width]
        total, carries = _carry_save_add(np.concatenate([carries, *column]))
        sums.append(total)
    return sums


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add bitmaps of equal significance with 3:2 compressors and return the sum and carries."""
    carries = [bitmaps[:0]]
    while third := len(bitmaps) // 3:
        a = bitmaps[:third]
        b = bitmaps[third : 2 * third]
        c = bitmaps[2 * third : 3 * third]
        a_xor_b = a ^ b
        carries.append(a & b | a_xor_b & c)
        c ^= a_xor_b
        bitmaps = bitmaps[2 * third :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps, axis=0), np.concatenate(carries)


def select_top_k_rows(
    sums: list[np.ndarray], eligible: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask (query, row) of the k highest sums among `eligible` rows; earlier rows win ties.

    Slices are scanned from the most significant bit down. `selected` accumulates the rows known to
    be in the top k, and `tied` narrows to the rows that equal the k-th sum on the bits seen so far.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for bitmap in reversed(sums):
        candidates = selected | tied & bitmap
        has_enough = _popcount(candidates) >= k
        selected = np.where(has_enough, selected, candidates)
        tied = tied & np.where(has_enough, bitmap, ~bitmap)
    is_tied = unpack_bitmaps(tied)
    return unpack_bitmaps(selected) | is_tied & (
        is_tied.cumsum(axis=1) <= k - _popcount(selected)
    )


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, keepdims=True, dtype=np.int64)
