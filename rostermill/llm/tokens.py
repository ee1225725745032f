"""Token counts and ids from a byte-level BPE tokenizer, with a fast path for whole tokens.

Before any text is read, the BPE merges are applied to each vocabulary string. Strings that encode
to a single token are *whole tokens*. On the executors, a pre-token that matches a whole token is
resolved by lookup, and only the remaining pre-tokens are merged. Results match those of the
``tokenizers`` library with ``add_special_tokens=False`` and no truncation or padding.
"""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import batched, chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rostermill.llm.tasks import map_texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Token ids are serialized as binary values of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_CHARACTERS_AT_ONCE = 1_000_000
_MERGE_CACHE_SIZE = 500_000
_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)

# Contraction suffixes that the byte-level pre-tokenizer splits off.
_CONTRACTIONS = re.compile("'(?:s|t|re|ve|m|ll|d)")
# A safe split point: no pre-token spans this boundary or depends on the text beyond it.
_WORD_END = re.compile(r"(?<=\S)[ \n]")


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each text, without a shuffle.

    Null and empty texts count as 0, and long texts are never truncated. A special token's string
    inside a text counts as one token. All rows are preserved, including duplicates. Existing
    columns with these two names are overwritten; all others are preserved.

    Args:
        tokenizer_path: a ``tokenizers`` byte-level BPE file, needed only on the driver.
            Defaults to ``DEFAULT_TOKENIZER`` in the ``$TOKENIZER_DIR`` directory.
    """
    encoder = _create_encoder(docs.sparkSession, tokenizer_path)
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": map_texts(text, encoder.counts, "long")}
    )


def token_ids(
    spark: SparkSession, text: Column | str, tokenizer_path: str | None = None
) -> Column:
    """Encode each text as one binary value of packed ``ID_TYPE`` ids; empty for a null text."""
    return map_texts(text, _create_encoder(spark, tokenizer_path).ids, "binary")


def find_single_token_strings(tokenizer: Tokenizer) -> dict[bytes, int]:
    """Map each vocabulary string that encodes to exactly its own token to that token's id.

    Being in the vocabulary is not enough: higher-priority merges may consume a token's parts.
    """
    symbol_to_byte = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
    return {
        bytes(symbol_to_byte[symbol] for symbol in string): token_id
        for string, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
        if [token.id for token in tokenizer.model.tokenize(string)] == [token_id]
    }


def _byte_symbols() -> str:
    """Return the byte-to-Unicode table: visible bytes map to themselves, others to U+0100 up."""
    fallbacks = map(chr, range(256, 512))
    return "".join(
        c if c.isprintable() and c != " " else next(fallbacks)
        for c in map(chr, range(256))
    )


def _create_encoder(spark: SparkSession, path: str | None) -> "_Encoder":
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return _Encoder(spark, *_load_tokenizer(str(path)))


@cache
def _load_tokenizer(path: str) -> tuple[Tokenizer, dict[bytes, bytes]]:
    tokenizer = Tokenizer.from_file(path)
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or (pre_tokenizer["use_regex"], pre_tokenizer["add_prefix_space"])
        != (True, False)
        or config["normalizer"]
        or model["dropout"]
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    whole_tokens = find_single_token_strings(tokenizer)
    return tokenizer, {
        string: _pack_ids([token_id]) for string, token_id in whole_tokens.items()
    }


def _pack_ids(ids: Iterable[int]) -> bytes:
    return b"".join([token_id.to_bytes(ID_TYPE.itemsize, "little") for token_id in ids])


class _Segment(NamedTuple):
    """An independently encodable text span and the packed id of any special token after it."""

    text_number: int
    text: str
    special: bytes


class _Encoder:
    """Encodes texts in batches, looking up each distinct pre-token only once per batch."""

    def __init__(
        self,
        spark: SparkSession,
        tokenizer: Tokenizer,
        whole_tokens: dict[bytes, bytes],
    ):
        # Both broadcasts scale with the vocabulary size, not the corpus size.
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._whole_tokens = spark.sparkContext.broadcast(whole_tokens)
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._specials = {
            token.content: _pack_ids([i]) for i, token in added_tokens.items()
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._specials, key=len, reverse=True))
        )
        self._special = re.compile(f"({special_pattern or '(?!)'})")
        self._symbols = _byte_symbols()
        self._classes = np.zeros(0, np.uint8)
        self._merged: dict[bytes, bytes] = {}

    def counts(self, texts: Iterable[str]) -> Iterator[int]:
        """Yield the token count of each text."""

        def count(
            encodings: list[bytes], indices: np.ndarray, bounds: np.ndarray
        ) -> list[int]:
            token_counts = (
                np.fromiter(map(len, encodings), np.int64) // ID_TYPE.itemsize
            )
            return np.diff(
                np.append(0, token_counts[indices].cumsum())[bounds]
            ).tolist()

        for segments in self._by_segment(texts, count):
            yield sum(
                n_tokens + bool(segment.special) for segment, n_tokens in segments
            )

    def ids(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Yield the packed token ids of each text."""

        def gather(
            encodings: list[bytes], indices: np.ndarray, bounds: np.ndarray
        ) -> list[bytes]:
            _, offsets, data = (
                pa.array(encodings, pa.large_binary()).take(indices).buffers()
            )
            segment_offsets = np.frombuffer(offsets, np.int64)[bounds].tolist()
            return [
                data[start:end].to_pybytes() for start, end in pairwise(segment_offsets)
            ]

        for segments in self._by_segment(texts, gather):
            yield b"".join(ids + segment.special for segment, ids in segments)

    def _by_segment(
        self, texts: Iterable[str], summarize: Callable
    ) -> Iterator[Iterator[tuple]]:
        """Yield each text's segments, paired with their ``summarize`` results.

        ``summarize`` is called once per bounded chunk of segments with the packed ids of each
        distinct pre-token, each pre-token's dictionary index, and the segments' pre-token offsets.
        """
        whole_tokens = self._whole_tokens.value
        merge_cache = self._merged

        def summarize_chunk(segments: list[_Segment]) -> Iterator[tuple]:
            pre_tokens, bounds = self._pre_tokenize(
                [segment.text for segment in segments]
            )
            dict_array = pre_tokens.dictionary_encode()
            encodings = [
                whole_tokens.get(pre_token)
                or merge_cache.get(pre_token)
                or self._merge(pre_token)
                for pre_token in dict_array.dictionary.to_numpy(zero_copy_only=False)
            ]
            return zip(
                segments, summarize(encodings, dict_array.indices.to_numpy(), bounds)
            )

        results = chain.from_iterable(
            map(summarize_chunk, _chunk_segments(self._segments(texts)))
        )
        return (
            group for _, group in groupby(results, lambda result: result[0].text_number)
        )

    def _segments(self, texts: Iterable[str]) -> Iterator[_Segment]:
        """Split texts at special tokens, and split long spans further at word boundaries."""
        for text_index, text in enumerate(texts):
            for span, special in batched([*self._special.split(text), ""], 2):
                start = 0
                while boundary := _WORD_END.search(span, start + _CHARACTERS_AT_ONCE):
                    yield _Segment(text_index, span[start : boundary.start()], b"")
                    start = boundary.start()
                yield _Segment(
                    text_index, span[start:], self._specials.get(special, b"")
                )

    def _merge(self, pre_token: bytes) -> bytes:
        if len(self._merged) >= _MERGE_CACHE_SIZE:
            self._merged.clear()
        symbols = pre_token.decode("latin-1").translate(self._symbols)
        tokens = self._tokenizer.value.model.tokenize(symbols)
        self._merged[pre_token] = ids = _pack_ids([token.id for token in tokens])
        return ids

    def _pre_tokenize(self, segments: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split into letter, number, symbol or whitespace runs; a space joins the next run."""
        text = "".join(segments)
        segment_offsets = np.cumsum([0, *map(len, segments)])
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        classes = self._classify(code_points)
        is_space = classes == _SPACE
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[segment_offsets] = True

        is_start = is_boundary.copy()
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        is_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
        for start, end in map(re.Match.span, _CONTRACTIONS.finditer(text)):
            if is_start[start] and not (is_boundary[start + 1] or is_boundary[end - 1]):
                is_start[start + 1], is_start[end] = False, True

        data = text.encode()
        char_offsets = np.flatnonzero(is_start)
        byte_offsets = np.flatnonzero(
            np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80
        )
        buffers = [None, pa.py_buffer(byte_offsets[char_offsets]), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(char_offsets) - 1, buffers
        )
        return pre_tokens, np.searchsorted(char_offsets, segment_offsets)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify each code point by probing the tokenizer, to match its Unicode version."""
        if pad_width := max(
            0, int(code_points.max(initial=0)) + 1 - len(self._classes)
        ):
            self._classes = np.pad(self._classes, (0, pad_width))
        split = self._tokenizer.value.pre_tokenizer.pre_tokenize_str
        for code in np.unique(
            code_points[self._classes.take(code_points) == _UNKNOWN]
        ).tolist():
            samples = ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!"))
            matches = (
                kind for kind, sample in samples if len(split(sample + chr(code))) == 1
            )
            self._classes[code] = next(matches, _SPACE)
        return self._classes.take(code_points)


def _chunk_segments(segments: Iterable[_Segment]) -> Iterator[list[_Segment]]:
    chunk, size = [], 0
    for segment in segments:
        chunk.append(segment)
        size += len(segment.text) + 1
        if size >= _CHARACTERS_AT_ONCE:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
