"""Detect license text in documents using conditional compression.

A block of text that matches a template compresses to fewer bytes when zstandard uses that template
as a raw dictionary. Templates are ranked by bytes saved but never filtered on it, because the
savings from a short notice are lost in the noise of a long block. Every template whose keywords
all appear in the block is verified by word-level alignment, which also produces the wording diff.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from tillroll.llm.license_templates import LICENSE_CUES, TEMPLATES, LicenseTemplate
from tillroll.llm.texts import ChunkFunction, decoded, map_texts

_FINDINGS_TYPE = """array<struct<
    start: int, end: int, license: string, saved_bytes: int, similarity: double,
    differences: array<struct<expected: string, found: string>>
>>"""

# A version number is one token. Hyphenated names are split, since lines may wrap at a hyphen.
_WORD_PATTERN = re.compile(r"[^\W_]+(?:(?<=\d)\.\d+)*")
_COMPRESSION_LEVEL = 6


class LicenseFinding(NamedTuple):
    """A span of text that matches a license template."""

    start: int
    end: int
    license: str
    saved_bytes: int
    similarity: float
    differences: list[tuple[str, str]]


class _Alignment(NamedTuple):
    """A word-level alignment of a template with `block[first:after]`."""

    agreeing: int
    differing: int
    first: int
    after: int
    differences: list[tuple[str, str]]

    @property
    def similarity(self) -> float:
        """The fraction of words that match."""
        return self.agreeing / (self.agreeing + self.differing)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: Sequence[str] = LICENSE_CUES,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Scan `text` and add `licenses` (sorted distinct names) and `findings` (ordered by offset).

    Each finding has `start` and `end` offsets in code points (zero-based, end-exclusive), the
    `license`, `saved_bytes`, `similarity` (the fraction of matching words, at least
    `min_similarity`) and `differences` (pairs of `expected` and `found` wording). Case,
    punctuation, line breaks and comment markers are ignored. When several templates match a span,
    the highest score (matching minus differing words) wins, with ties broken by bytes saved.

    Null and empty texts have no findings. Texts are never truncated: the context around every
    occurrence of the `cues`, which must be lowercase, is scanned. Duplicate rows each get a result,
    and empty input returns an empty DataFrame. Existing `licenses` and `findings` columns are
    overwritten; all other columns are preserved.
    """
    for template in templates:
        if not _find_cue_positions(template.text, cues):
            raise ValueError(
                f"a template of {template.license} has no cue, so it cannot be found"
            )

    def make_scan_fn() -> ChunkFunction:
        scanner = _LicenseScanner(templates, cues, min_similarity)
        return lambda texts: [scanner.scan(decoded(text)) for text in texts]

    scanned = docs.withColumn(
        "findings", map_texts("text", make_scan_fn, _FINDINGS_TYPE)
    )
    return scanned.withColumn(
        "licenses", sort_array(array_distinct("findings.license"))
    )


def _tokenize(text: str) -> list[str]:
    return [
        word.lower().replace("licence", "license")
        for word in _WORD_PATTERN.findall(text)
    ]


def _find_cue_positions(text: str, cues: Sequence[str]) -> list[int]:
    # U+0130 is the only character that gets longer when lowercased, which would shift offsets.
    lowered = text.replace("İ", "i").lower()
    positions = []
    for cue in cues:
        position = -1
        while (position := lowered.find(cue, position + 1)) >= 0:
            positions.append(position)
    return sorted(positions)


class _CompiledTemplate:
    """A template preprocessed for dictionary compression and word-level alignment."""

    def __init__(self, template: LicenseTemplate):
        self.license = template.license
        self.words = _tokenize(template.text)
        self._key_words = set(_tokenize(template.key_words))
        self.content = _encode_words(self.words)
        zdict = zstandard.ZstdCompressionDict(
            self.content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compressor = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dict_data=zdict)

    def may_be_among(self, words: set[str]) -> bool:
        """Return whether `words` contains all the keywords, a precondition for any match."""
        return self._key_words <= words

    def align(self, block: list[str], min_similarity: float) -> _Alignment | None:
        """Return the best alignment that meets `min_similarity` and matches all keywords."""
        # A match contains every keyword, so only search around occurrences of the first one.
        anchor = next(
            (i for i, word in enumerate(self.words) if word in self._key_words), 0
        )
        slack = int(len(self.words) * (1 / min_similarity - 1))
        alignments = []
        for position in (
            i for i, word in enumerate(block) if word == self.words[anchor]
        ):
            start = max(0, position - anchor - slack)
            end = position - anchor + len(self.words) + slack
            alignment = self._align_within(block, start, end)
            if alignment and alignment.similarity >= min_similarity:
                alignments.append(alignment)
        return max(alignments, key=lambda a: a.agreeing - a.differing, default=None)

    def _align_within(
        self, block: list[str], start: int, end: int
    ) -> _Alignment | None:
        matcher = SequenceMatcher(None, self.words, block[start:end], autojunk=False)
        *matching_blocks, _ = matcher.get_matching_blocks()
        runs = [(i, start + j, size) for i, j, size in matching_blocks]
        matched_words = {
            word for i, _, size in runs for word in self.words[i : i + size]
        }
        if not self._key_words <= matched_words:
            return None
        match_start = runs[0][1]
        match_end = runs[-1][1] + runs[-1][2]
        gaps = [
            (self.words[i + size : next_i], block[j + size : next_j])
            for (i, j, size), (next_i, next_j, _) in pairwise(
                [(0, match_start, 0), *runs, (len(self.words), match_end, 0)]
            )
        ]
        return _Alignment(
            sum(size for _, _, size in runs),
            sum(max(len(expected), len(found)) for expected, found in gaps),
            match_start,
            match_end,
            [(" ".join(gap[0]), " ".join(gap[1])) for gap in gaps if any(gap)],
        )


def _encode_words(words: Sequence[str]) -> bytes:
    # Pad the end, because zstandard does not search for matches in the last bytes of its input.
    return f" {' '.join(words)} ".encode() + bytes(8)


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        cues: Sequence[str],
        min_similarity: float,
    ):
        self._cues = cues
        self._min_similarity = min_similarity
        self._plain = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        self._dictionaries = list(map(_CompiledTemplate, templates))
        cue_gaps = (
            pairwise([0, *_find_cue_positions(t.text, cues), len(t.text)])
            for t in templates
        )
        # Double what the templates need, to allow for indentation, comment markers and extra words.
        self._reach = 2 * max(
            (end - start for gaps in cue_gaps for start, end in gaps), default=0
        )
        self._overlap = 2 * max(
            (len(template.words) for template in self._dictionaries), default=1
        )

    def scan(self, text: str) -> list[LicenseFinding]:
        """Return all findings ordered by offset, keeping the higher-ranked one where two overlap."""
        findings = []
        for start, end in self._around_cues(text):
            word_spans = [
                word.span() for word in _WORD_PATTERN.finditer(text, start, end)
            ]
            words = _tokenize(text[start:end])
            # Split long spans into blocks whose overlap is longer than any template.
            starts = range(0, max(1, len(words) - self._overlap), self._overlap)
            matches = [
                m
                for i in starts
                for m in self._confirmed(words, i, i + 2 * self._overlap)
            ]
            covered: set[int] = set()
            for license, saved_bytes, match in sorted(
                matches, key=_match_rank_key, reverse=True
            ):
                if covered.isdisjoint(word_range := range(match.first, match.after)):
                    covered.update(word_range)
                    span = word_spans[match.first][0], word_spans[match.after - 1][1]
                    findings.append(
                        LicenseFinding(
                            *span,
                            license,
                            saved_bytes,
                            match.similarity,
                            match.differences,
                        )
                    )
        return sorted(findings)

    def _around_cues(self, text: str) -> list[list[int]]:
        spans: list[list[int]] = []
        for position in _find_cue_positions(text, self._cues):
            if spans and position - self._reach <= spans[-1][1]:
                spans[-1][1] = position + self._reach
            else:
                spans.append([max(0, position - self._reach), position + self._reach])
        return spans

    def _confirmed(self, words: list[str], start: int, end: int) -> Iterator[tuple]:
        """Yield the block's best verified match, then recurse on the words before and after it."""
        block = words[start:end]
        if not any(cue in word for word in block for cue in self._cues):
            return
        candidates = (
            (template.license, saved_bytes, template.align(block, self._min_similarity))
            for saved_bytes, template in self._ranked(block)
        )
        if best := max(
            (c for c in candidates if c[2]), key=_match_rank_key, default=None
        ):
            license, saved_bytes, alignment = best
            match_start = start + alignment.first
            match_end = start + alignment.after
            yield license, saved_bytes, alignment._replace(
                first=match_start, after=match_end
            )
            yield from self._confirmed(words, start, match_start)
            yield from self._confirmed(words, match_end, end)

    def _ranked(self, block: list[str]) -> list[tuple[int, _CompiledTemplate]]:
        """Rank the templates whose keywords all appear in the block by bytes saved, descending."""
        content = _encode_words(block)
        block_words = set(block)
        baseline_size = len(self._plain.compress(content))
        savings = [
            (baseline_size - len(template.compressor.compress(content)), template)
            for template in self._dictionaries
            if template.may_be_among(block_words)
        ]
        return sorted(savings, key=lambda saving: saving[0], reverse=True)


def _match_rank_key(found: tuple[str, int, _Alignment]) -> tuple[int, int]:
    _, saved_bytes, alignment = found
    return alignment.agreeing - alignment.differing, saved_bytes
