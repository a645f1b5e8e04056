"""Byte-level BPE encoding and decoding with the vocabulary file of a `tokenizers` model.

Each text is split into pre-tokens. Those missing from the task's cache are merged using a segment
tree; see `pair_trees`. No shuffle is required.
"""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, filterfalse, islice
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, size

from tillroll.llm.pair_trees import PairMerger
from tillroll.llm.texts import (
    CHUNK_BYTES,
    ChunkFunction,
    decoded,
    map_texts,
    slice_by_size,
)

# Byte-level BPE pre-tokenizer regex, with placeholders for the letter and number classes.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
)
# Letters and numbers added after Unicode 16, which `tokenizers` still treats as symbols.
_POST_UNICODE_16_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

# Limits for the per-task pre-token cache, which takes about 50 MB. Longer pre-tokens rarely repeat.
_KNOWN_PIECES, _KNOWN_LENGTH = 2**18, 64


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: the bytes for each token id, the id for each byte, and merges by rank."""

    token_bytes: list[bytes]
    byte_ids: list[int]
    merges: list[tuple[int, int, int]]
    added_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a local `tokenizer.json`, ignoring its truncation and padding settings."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(spec, path)
        token_to_id = spec["model"]["vocab"]
        char_to_byte = _unicode_to_byte_map()
        added_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_bytes = {token_id: text.encode() for text, token_id in added_ids.items()}
        for token, token_id in token_to_id.items():
            if token not in added_ids:
                id_to_bytes[token_id] = bytes(map(char_to_byte.__getitem__, token))
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        return cls(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            [token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ],
            added_ids,
        )


def _validate_byte_level_bpe(spec: dict, path: str) -> None:
    model = spec["model"]
    pretokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pretokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pretokenizer["add_prefix_space"]
        or not pretokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE model")


def _unicode_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes: visible Latin-1 as is, the rest from U+0100 upwards."""
    remapped = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    visible = {chr(byte): byte for byte in range(256) if byte not in remapped}
    return visible | {chr(256 + offset): byte for offset, byte in enumerate(remapped)}


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids. An added token's string in the text is encoded as that token."""
    return map_texts(text, lambda: _make_encoder(vocabulary), "array<int>")


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including added tokens.

    Null input returns null. Null or unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    @arrow_udf("string")
    def by_chunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_chunk = make_decoder(vocabulary)
        for id_lists in batches:
            for chunk_slice in slice_by_size(
                4 * np.diff(id_lists.offsets), CHUNK_BYTES
            ):
                yield decode_chunk(id_lists[chunk_slice])

    return by_chunk(ids)


def make_decoder(vocabulary: Vocabulary) -> Callable[[pa.ListArray], pa.Array]:
    """Build the per-chunk function used by `decode`, for callers already in a Python task."""
    token_bytes = pa.array([*vocabulary.token_bytes, b""])
    unknown_id = len(vocabulary.token_bytes)

    def decode_chunk(id_lists: pa.ListArray) -> pa.Array:
        offsets = id_lists.offsets.to_numpy()
        ids = id_lists.values[offsets[0] : offsets[-1]].fill_null(unknown_id).to_numpy()
        tokens = token_bytes.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets - offsets[0], tokens), b""
        )
        texts = pa.array(map(decoded, joined.to_pylist()), pa.string())
        return pc.if_else(id_lists.is_valid(), texts, None)

    return decode_chunk


def tokenize_documents(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text`, adding the columns `token_ids` and `n_tokens`.

    Null or empty text yields no tokens, and text is never truncated. Among pairs of equal rank, the
    leftmost is merged first. Duplicate rows are each tokenized, and empty input returns an empty
    DataFrame. Existing columns are preserved unless they share a name with an output column.
    """
    encoded_df = docs_df.withColumn("token_ids", encode("text", vocabulary))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


def _make_encoder(vocabulary: Vocabulary) -> ChunkFunction:
    merger = PairMerger(vocabulary.byte_ids, vocabulary.merges)
    added_tokens = {
        text: np.int32(token_id).tobytes()
        for text, token_id in vocabulary.added_ids.items()
    }
    longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
    added_token_regex = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
    pretokenize = _make_pretokenizer()
    cache = dict(added_tokens)

    def split_text(text: bytes) -> list[str]:
        pretokens = []
        for segment in added_token_regex.split(decoded(text)):
            pretokens += [segment] if segment in added_tokens else pretokenize(segment)
        return pretokens

    def encode_chunk(texts: list[bytes]) -> list[np.ndarray]:
        nonlocal cache
        if len(cache) > _KNOWN_PIECES:
            # Frequent pre-tokens tend to be cached early, so evict the newer half.
            cache = dict(islice(cache.items(), _KNOWN_PIECES // 2)) | added_tokens
        pretokenized = list(map(split_text, texts))
        cache_misses = set(
            filterfalse(cache.__contains__, chain.from_iterable(pretokenized))
        )
        cache.update(merger.merge(cache_misses))
        packed_ids = [
            b"".join(map(cache.__getitem__, pretokens)) for pretokens in pretokenized
        ]
        for pretoken in cache_misses:
            if len(pretoken) > _KNOWN_LENGTH:
                del cache[pretoken]
        return [np.frombuffer(ids, np.int32) for ids in packed_ids]

    return encode_chunk


def _make_pretokenizer() -> Callable[[str], list[str]]:
    hex_ranges = "".join(_POST_UNICODE_16_RANGES.split("\n"))
    excluded_chars = re.sub(
        r" *(\w+) *", lambda match: chr(int(match[1], 16)), hex_ranges
    )
    fast_regex = regex.compile(_PRETOKENIZER_PATTERN.format(L=r"\p{L}", N=r"\p{N}"))
    char_classes = {name: rf"[\p{{{name}}}--[{excluded_chars}]]" for name in "LN"}
    # Several times slower, so only used for texts that may contain post-Unicode 16 characters.
    exact_regex = regex.compile(_PRETOKENIZER_PATTERN.format(**char_classes), regex.V1)
    excluded_bmp_chars = excluded_chars[: excluded_chars.index("\U000107bb")]
    needs_exact = re.compile(f"[{excluded_bmp_chars}\U00010000-\U0010ffff]").search
    return lambda text: (exact_regex if needs_exact(text) else fast_regex).findall(text)
