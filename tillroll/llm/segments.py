"""Partition a text's shingle set into segments of the shingle universe for the Jaccard join.

Similar sets differ in a bounded number of shingles. If two sets differ in a segment, that proves
one difference. If deleting a single shingle does not make them equal in that segment, that proves
a second. By the pigeonhole principle, a set whose proven differences from every other set exceed
the bound has no match.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash

from tillroll.llm.texts import GOLDEN_RATIO, mix64

# The low bits of a signature encode its size band, and the next bit is always 0.
BAND_MASK = 31

# Extra segments beyond what the bound requires, so that empty and frequent ones can be skipped.
_SPARE_SHARE, _SPARE_SEGMENTS = 0.4, 6
_PARITY_BITS_PER_SHINGLE = 4


def _rehash(values: np.ndarray) -> np.ndarray:
    """Rehash 64-bit values and clear the reserved low bits."""
    return mix64(values) & ~np.uint64(2 * BAND_MASK + 1)


@dataclass(frozen=True)
class Segmentation:
    """Segmentation scheme for a given similarity threshold and shingle length.

    Band b covers pairs whose larger set has more than 2^(b-1) and at most 2^b shingles. Hash
    collisions can only make sets look more similar, and `are_similar` compares the actual words.
    """

    threshold: Fraction
    shingle_words: int

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the shingle set. On bytes, `lower` and `split` only handle ASCII case and whitespace."""
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def are_similar(self, left_text: bytes, right_text: bytes) -> bool:
        """Return whether the Jaccard similarity of two texts meets the threshold."""
        left = self.shingles(left_text)
        right = self.shingles(right_text)
        overlap = len(left & right)
        return overlap > 0 and overlap >= self.threshold * (
            len(left) + len(right) - overlap
        )

    def differences_needed(self, size: int) -> dict[int, int]:
        """Map each band where a set could have a match to the differences required to rule one out."""
        if not size:
            return {}
        max_size = size * self.threshold.denominator // self.threshold.numerator
        bands = range((size - 1).bit_length(), (max_size - 1).bit_length() + 1)
        return {
            band: self.most_differences(size + min(max_size, 2**band)) + 1
            for band in bands
        }

    def outline(self, text: bytes) -> dict:
        """Return the size of the text's shingle set and its `differences_needed`."""
        size = len(self._hashes(text))
        return {"size": size, "needed": list(self.differences_needed(size).items())}

    def filled_subsets(self, text: bytes, segments: int | None = None) -> np.ndarray:
        """Return signatures of the non-empty subsets, optionally only in each band's first `segments`."""
        hashes = self._hashes(text)
        signatures = [hashes[:0]]
        for band in self.differences_needed(len(hashes)):
            subsets, segment_ids = self._subsets(hashes, band)
            signatures.append(
                subsets[np.flatnonzero(np.bincount(segment_ids)[:segments])]
            )
        return np.concatenate(signatures).view(np.int64)

    def index_entries(self, text: bytes) -> list[dict]:
        """Build one index entry per band: subset signatures followed by single-deletion signatures.

        Each segment can prove two differences; `spare` is the surplus over what the set requires.
        Each shingle flips one bit of `parity`, so the Hamming distance between two parities is a
        lower bound on the number of shingles in which the sets differ.
        """
        hashes = self._hashes(text)
        entries = []
        for band, required in self.differences_needed(len(hashes)).items():
            subsets, segment_ids = self._subsets(hashes, band)
            num_bits = max(64, _PARITY_BITS_PER_SHINGLE * 2**band)
            flip_counts = np.bincount(
                (hashes.view(np.int64) >> 8) % num_bits, minlength=num_bits
            )
            entries.append(
                {
                    "band": band,
                    "subsets": len(subsets),
                    "spare": 2 * len(subsets) - required,
                    "segments": np.append(np.arange(len(subsets)), segment_ids).astype(
                        np.int32
                    ),
                    "signatures": np.append(
                        subsets, subsets[segment_ids] - hashes
                    ).view(np.int64),
                    "parity": np.packbits(flip_counts % 2).view(np.int64),
                }
            )
        return entries

    def most_differences(self, size_sum: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum symmetric difference of two similar sets, given the sum of their sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size_sum * (denominator - numerator) // (denominator + numerator)

    def _hashes(self, text: bytes) -> np.ndarray:
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        hashes = word_hashes
        for start in range(1, min(self.shingle_words, len(words))):
            hashes = hashes[:-1] * GOLDEN_RATIO + word_hashes[start:]
        hashes = np.sort(hashes)
        return _rehash(np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))

    def _subsets(self, hashes: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's signature and each hash's segment ID.

        A signature is a sum of hashes, so a shingle can be deleted by subtracting its hash.
        """
        required = self.most_differences(2 * 2**band) + 1
        num_segments = int(required * (1 + _SPARE_SHARE)) + _SPARE_SEGMENTS
        segment_ids = (hashes >> np.uint64(32)).astype(np.int64) * num_segments >> 32
        signatures = _rehash(
            np.arange(1, num_segments + 1, dtype=np.uint64)
        ) + np.uint64(band)
        np.add.at(signatures, segment_ids, hashes)
        return signatures, segment_ids
