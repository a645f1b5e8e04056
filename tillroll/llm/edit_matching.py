"""Approximate multi-pattern substring matching with a bounded edit distance.

A pattern that allows k edits is split into k + 1 pieces, so every occurrence contains one piece
exactly. Piece hits are verified in two stages (Navarro and Baeza-Yates, 1999), both using Myers'
bit-parallel algorithm. Consecutive pieces form sections that fit in a machine word, and by the same
pigeonhole argument some section of n pieces has fewer than n edits. This test is vectorised across
hits, and the full pattern is matched only around the few hits that pass.

A prefilter rejects most hits first. Such a section has a group of two or three pieces with fewer
edits than pieces, so besides the exact piece, half of another matches exactly near its own offset.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, islice, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np

_WORD_BITS = 64
_HIT_BATCH_SIZE = 8192
_EDITS_PER_GROUP = 2


class Match(NamedTuple):
    """A pattern's lowest-distance occurrence in a text; ties go to the first and shortest."""

    pattern: int
    distance: int
    start: int
    end: int


def myers_distances(masks: Iterable, pattern_length: int | np.ndarray) -> Iterator:
    """Yield, for each text position, the minimum edit distance of a match ending there.

    `masks` has one bitmask per text character, marking the pattern positions that equal it. Accepts
    Python integers for one pattern of any length, or uint64 arrays for a batch of short patterns.
    """
    high_bit = pattern_length - 1
    ones = ((1 << high_bit) - 1 << 1) + 1
    v_pos = ones
    v_neg = ones & 0
    distance = pattern_length
    for eq_mask in masks:
        diag_zero = ((eq_mask & v_pos) + v_pos ^ v_pos | eq_mask | v_neg) & ones
        h_pos = v_neg | ones ^ (diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance = distance + (h_pos >> high_bit) - (h_neg >> high_bit)
        h_pos = h_pos << 1 & ones
        v_pos = h_neg << 1 & ones | ones ^ (diag_zero | h_pos)
        v_neg = h_pos & diag_zero
        yield distance


def _position_masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = defaultdict(int)
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    return masks


def _find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance to any substring and the first end offset that attains it."""
    masks = map(_position_masks(pattern).__getitem__, text)
    distances = [len(pattern), *myers_distances(masks, len(pattern))]
    min_distance = min(distances)
    return min_distance, distances.index(min_distance)


def _encode_symbols(text: str) -> np.ndarray:
    """Encode each character as one byte. Collisions can only lower an edit distance."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint8)


def _pack_four_grams(symbols: np.ndarray) -> np.ndarray:
    """Pack the 4-gram starting at each position into a uint32."""
    padded = np.append(symbols, np.zeros(4, np.uint8))
    return np.ndarray(len(symbols), "<u4", padded, strides=1).copy()


def _neighbor_pieces(piece_ids: range) -> Iterator[tuple[int, int]]:
    """Yield the next and previous piece for each piece of a section, wrapping within its group."""
    n_groups = max(1, len(piece_ids) // 2)
    for start, stop in pairwise([*piece_ids[: 2 * n_groups : 2], piece_ids.stop]):
        size = stop - start
        yield from (
            (start + (i + 1) % size, start + (i - 1) % size) for i in range(size)
        )


def _halves(
    patterns: Sequence[str], pieces: np.ndarray, neighbors: list
) -> Iterator[tuple]:
    """Yield (offset from piece end, mask, leading 4-gram) for three halves of a piece's neighbors."""
    four_grams = _pack_four_grams(_encode_symbols("".join(patterns)))
    pattern_offsets = np.cumsum([0, *map(len, patterns)])[pieces["pattern"]]
    next_ids, prev_ids = np.array(neighbors, np.int64).reshape(-1, 2).T
    bounds = pieces["start"], (pieces["start"] + pieces["end"]) // 2, pieces["end"]
    for neighbor_ids, half in ((next_ids, 0), (next_ids, 1), (prev_ids, 0)):
        start = bounds[half][neighbor_ids]
        end = bounds[half + 1][neighbor_ids]
        masks = ((1 << 8 * np.minimum(end - start, 4)) - 1).astype(np.uint32)
        yield start - pieces["end"], masks, four_grams[pattern_offsets + start] & masks


class PatternSet:
    """An index of non-empty patterns, each with a maximum edit distance less than its length.

    `parent_ids` maps a pattern's index to an earlier one; it is skipped if that parent matches.
    """

    def __init__(
        self,
        patterns: Sequence[str],
        edit_limits: Sequence[int],
        parent_ids: Mapping[int, int] | None = None,
    ):
        self._patterns = patterns
        self._budgets = edit_limits
        self._part_of = parent_ids or {}
        piece_ids_by_text = defaultdict(list)
        pieces = []
        sections = []
        neighbors = []
        for pattern_id, (pattern, max_edits) in enumerate(zip(patterns, edit_limits)):
            bounds = [len(pattern) * i // (max_edits + 1) for i in range(max_edits + 2)]
            pieces_per_section = max(
                1, _WORD_BITS // -(-len(pattern) // (max_edits + 1))
            )
            n_sections = -(-(max_edits + 1) // pieces_per_section)
            for first, stop in pairwise(
                (max_edits + 1) * i // n_sections for i in range(n_sections + 1)
            ):
                section = pattern[bounds[first] : bounds[stop]][:_WORD_BITS]
                for start, end in pairwise(bounds[first : stop + 1]):
                    piece_ids_by_text[pattern[start:end]].append(len(pieces))
                    section_fields = (
                        end - bounds[first],
                        len(section),
                        stop - first - 1,
                    )
                    pieces.append(
                        (pattern_id, start, end, len(sections), *section_fields)
                    )
                neighbors += _neighbor_pieces(
                    range(len(pieces) - (stop - first), len(pieces))
                )
                sections.append(section)
        fields = "pattern start end section end_in_section section_length section_budget".split()
        self._pieces = np.array(pieces, [(name, np.int64) for name in fields])
        self._halves = list(_halves(patterns, self._pieces, neighbors))
        self._masks = np.zeros((len(sections), 256), np.uint64)
        rows, positions = np.nonzero(
            np.arange(_WORD_BITS) < np.c_[list(map(len, sections))]
        )
        bits = np.uint64(1) << positions.astype(np.uint64)
        np.bitwise_or.at(self._masks, (rows, _encode_symbols("".join(sections))), bits)
        self._automaton = ahocorasick.Automaton()
        for piece_text, piece_ids in piece_ids_by_text.items():
            self._automaton.add_word(piece_text, piece_ids)
        self._automaton.make_automaton()

    def find(self, texts: Sequence[str]) -> list[list[Match]]:
        """Return each text's best match per pattern, skipping patterns whose parent matched."""
        joined = "\n".join(texts)
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        candidates = defaultdict(set)
        for ends, pieces in self._plausible_hits(joined):
            text_ids = np.searchsorted(text_offsets, ends - 1, side="right") - 1
            pattern_starts = ends - text_offsets[text_ids] - pieces["end"]
            for text_id, pattern_id, start in np.c_[
                text_ids, pieces["pattern"], pattern_starts
            ].tolist():
                candidates[text_id, pattern_id].add(start)
        matches: list[dict[int, Match]] = [{} for _ in texts]
        for (text_id, pattern_id), candidate_starts in sorted(candidates.items()):
            if self._part_of.get(pattern_id) in matches[text_id]:
                continue
            if match := self._closest(
                pattern_id, texts[text_id], sorted(candidate_starts)
            ):
                matches[text_id][pattern_id] = match
        return [list(text_matches.values()) for text_matches in matches]

    def _plausible_hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (end offsets, pieces) for hits whose section is within its edit limit."""
        symbols = _encode_symbols(text)
        four_grams = _pack_four_grams(symbols)
        raw_hits = self._automaton.iter(text) if self._patterns else ()
        hits = (
            (last_index + 1, piece_id)
            for last_index, piece_ids in raw_hits
            for piece_id in piece_ids
        )
        while len(
            batch := np.fromiter(
                chain.from_iterable(islice(hits, _HIT_BATCH_SIZE)), np.int64
            )
        ):
            ends, piece_ids = batch[::2], batch[1::2]
            if not (
                passes_prefilter := self._has_half_nearby(four_grams, ends, piece_ids)
            ).any():
                continue
            ends = ends[passes_prefilter]
            pieces = self._pieces[piece_ids[passes_prefilter]]
            lengths = pieces["section_length"]
            edit_limits = pieces["section_budget"]
            starts, row_offsets = (
                ends - pieces["end_in_section"] - edit_limits,
                pieces["section"] * 256,
            )
            steps = range((lengths + 2 * edit_limits).max())
            masks = (
                self._masks.take(row_offsets + symbols.take(starts + n, mode="clip"))
                for n in steps
            )
            min_distances = np.min(
                list(myers_distances(masks, lengths.astype(np.uint64))), axis=0
            )
            within_limit = min_distances.astype(np.int64) <= edit_limits
            yield ends[within_limit], pieces[within_limit]

    def _has_half_nearby(
        self, four_grams: np.ndarray, ends: np.ndarray, piece_ids: np.ndarray
    ) -> np.ndarray:
        found = np.zeros(len(ends), bool)
        for offsets, masks, values in self._halves:
            starts = ends + offsets[piece_ids]
            mask = masks[piece_ids]
            value = values[piece_ids]
            for shift in range(-_EDITS_PER_GROUP, _EDITS_PER_GROUP + 1):
                found |= four_grams.take(starts + shift, mode="clip") & mask == value
        return found

    def _closest(
        self, pattern_id: int, text: str, candidate_starts: Sequence[int]
    ) -> Match | None:
        pattern = self._patterns[pattern_id]
        max_edits = self._budgets[pattern_id]
        windows: list[list[int]] = []
        for candidate_start in candidate_starts:
            start, end = (
                max(0, candidate_start - max_edits),
                candidate_start + len(pattern) + max_edits,
            )
            if windows and start <= windows[-1][1]:
                windows[-1][1] = end
            else:
                windows.append([start, end])
        window_matches = (
            (start, *_find_best_match_end(pattern, text[start:end]))
            for start, end in windows
        )
        distance, end = min(
            (distance, start + length) for start, distance, length in window_matches
        )
        if distance > max_edits:
            return None
        match_region = text[max(0, end - len(pattern) - distance) : end]
        return Match(
            pattern_id,
            distance,
            end - _find_best_match_end(pattern[::-1], match_region[::-1])[1],
            end,
        )
