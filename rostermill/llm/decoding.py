"""Decode nested URL, Unicode, base64 and compression layers in text.

Binary layers are stored as Latin-1 text, so every decoder and pattern applies to every layer.
"""

import binascii
import bz2
import html
import io
import lzma
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass, replace
from heapq import merge
from itertools import islice

import xxhash
import zstandard

# The allowance for a text is DECODING_ALLOWANCE + DECODING_RATIO * len(text) characters. It sets
# both the window size for reading compressed data and the initial size of each decode budget.
DECODING_ALLOWANCE = 32 * 2**20
DECODING_RATIO = 16
# A blob is a decompression bomb if it expands beyond the allowance plus this multiple of its size.
MAX_EXPANSION_RATIO = 512
# Other decoding steps never expand the text, so each is charged at most _STEP_COST. Only the step
# count and the pending text can grow unbounded; the latter is limited to _MAX_PENDING allowances.
_STEP_COST = 256
_MAX_PENDING = 4

# Minimum context decoded on each side of an escape sequence, extended to the next word boundary.
_CONTEXT_MARGIN = 4096
_WORD_GAP = re.compile(r"""[^\s:="'] [^\s:="']""")

_URL_ESCAPE = re.compile("%[0-9A-Fa-f]{2}")
_UNICODE_ESCAPE = re.compile(
    r"\\x([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\u\{([0-9A-Fa-f]{1,6})\}"
    r"""|%u([0-9A-Fa-f]{4})|\\["'/\\]|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[a-z]{2,8});"""
)
# Characters that obfuscate a word: UTF-16 null bytes, invisible characters and full-width ASCII.
_INVISIBLE_CHARS = "\0\xad\u200b\u200c\u200d\u2060\ufeff"
_OBFUSCATED_CHARS = re.compile(
    f"[{_INVISIBLE_CHARS}\uff01-\uff5e](?:(?<=[{_INVISIBLE_CHARS}])[{_INVISIBLE_CHARS}]*)?"
)

_BASE64_LINE = re.compile("[A-Za-z0-9+/_-]{16,}={0,2}")
_BASE64_WRAPPED = re.compile(r"(?:[A-Za-z0-9+/_-]{60,}+\r?\n)+[A-Za-z0-9+/_-]+={0,2}")
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "=\r\n")
# Magic bytes for gzip, zlib, bzip2, xz and Zstandard.
_COMPRESSION_HEADER = re.compile(
    "(?P<gzip>\x1f\x8b\x08)|(?P<zlib>x[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])"
    "|(?P<xz>\xfd7zXZ\0)|(?P<zstd>\\(\xb5/\xfd)"
)
_COMPRESSION_HEADER_PREFIX = re.compile(
    "\x1f\x8b|x[\x01\x5e\x9c\xda]|BZh|\xfd7z|\\(\xb5"
)
_READABLE = re.compile("[\0\t-\r -~]{12}|\xef[\xbc\xbd].\xef|\xe2\x80[\x8b-\x8d]")
_READ_CHUNK_SIZE = 4096


@dataclass
class _DecodeBudget:
    """The remaining decode budget for one compressed blob, or for all text outside such blobs."""

    left: int


@dataclass
class Layer:
    """The original text, or the result of one decoding step applied to part of its ``parent``."""

    text: str
    parent: "Layer | None" = None
    encoding: str = ""
    in_parent: Callable[[int, int], tuple[int, int]] | None = None
    is_cut_short: bool = False
    guard: _DecodeBudget | None = None

    def locate(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of this layer back to its span in the original text."""
        for layer in self._decoded_layers():
            start, end = layer.in_parent(start, end)
        return start, end

    def encodings(self) -> tuple[str, ...]:
        """Return the encodings decoded to reach this layer, outermost first."""
        return tuple(layer.encoding for layer in self._decoded_layers())[::-1]

    def _decoded_layers(self) -> Iterator["Layer"]:
        layer = self
        while layer.parent:
            yield layer
            layer = layer.parent


def decode_layers(text: str) -> Iterator[Layer]:
    """Yield the original text and every nested layer that can be decoded from it.

    Layers are deduplicated by content and source span, which breaks cycles. There is no depth
    limit. Compressed data is read in overlapping windows, each fully decoded before the next is
    read. A layer that exceeds its budget is marked ``is_cut_short`` and not decoded further.
    """
    allowance = DECODING_ALLOWANCE + DECODING_RATIO * len(text)
    seen = set()
    stack = [iter([Layer(text)])]
    while stack:
        if (layer := next(stack[-1], None)) is None:
            stack.pop()
            continue
        yield layer
        if not layer.parent or _is_window(layer) and not layer.is_cut_short:
            stack.append(_decode_nested_layers(layer, allowance, seen))


def _is_window(layer: Layer) -> bool:
    return layer.encoding in _COMPRESSION_HEADER.groupindex


def _decode_nested_layers(root: Layer, allowance: int, seen: set) -> Iterator[Layer]:
    """Yield unseen layers under ``root`` without descending into decompressed windows.

    Traversal is breadth-first, switching to depth-first while pending text exceeds the allowance.
    """
    worklist = deque([root])
    pending_chars = len(root.text)
    budget = root.guard or _DecodeBudget(allowance)
    while worklist:
        layer = worklist.popleft() if pending_chars <= allowance else worklist.pop()
        pending_chars -= len(layer.text)
        for child in _decodings(layer, allowance):
            digest = xxhash.xxh3_128_digest(child.text.encode(errors="surrogatepass"))
            dedup_key = digest, child.locate(0, len(child.text)), child.is_cut_short
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            # Span mapping does not need the parent's text, so drop it to free memory.
            child.parent = replace(layer, text="")
            if not _is_window(child):
                budget.left -= min(len(child.text), _STEP_COST)
                child.guard = root.guard
                child.is_cut_short = (
                    budget.left < 0 or pending_chars > _MAX_PENDING * allowance
                )
                if not child.is_cut_short:
                    pending_chars += len(child.text)
                    worklist.append(child)
            yield child


def _decodings(layer: Layer, allowance: int) -> Iterator[Layer]:
    for span in _find_escaped_spans(layer.text):
        yield from _decode_matches(
            layer, span, "url", _URL_ESCAPE, lambda m: chr(int(m[0][1:], 16))
        )
        yield from _decode_matches(layer, span, "unicode", _UNICODE_ESCAPE, _unescape)
        yield from _decode_matches(
            layer, span, "unicode", _OBFUSCATED_CHARS, _deobfuscate
        )
    yield from _decode_base64_blobs(layer)
    yield from _decode_compressed_blobs(layer, allowance)


def _find_escaped_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans around all escapes, on word boundaries so no blob or assignment is split."""
    start = end = 0
    match_iters = (
        pattern.finditer(text)
        for pattern in (_URL_ESCAPE, _UNICODE_ESCAPE, _OBFUSCATED_CHARS)
    )
    for match_start, match_end in merge(
        *(map(re.Match.span, matches) for matches in match_iters)
    ):
        if match_end + _CONTEXT_MARGIN <= end:
            continue
        if gap_before := _WORD_GAP.search(
            text[end : max(match_start - _CONTEXT_MARGIN, 0)][::-1]
        ):
            if end:
                yield start, end
            start = match_start - _CONTEXT_MARGIN - gap_before.start() - 1
        if not (gap_after := _WORD_GAP.search(text, match_end + 2 * _CONTEXT_MARGIN)):
            end = len(text)
            break
        end = gap_after.start() + 1
    if end:
        yield start, end


def _unescape(match: re.Match) -> str:
    if match.lastindex:
        return chr(min(int(match[match.lastindex], 16), 0x10FFFF))
    return html.unescape(match[0]) if match[0][0] == "&" else match[0][1]


def _deobfuscate(match: re.Match) -> str:
    return (
        ""
        if match[0][0] in _INVISIBLE_CHARS
        else unicodedata.normalize("NFKC", match[0])
    )


def _decode_matches(
    layer: Layer,
    source_span: tuple[int, int],
    encoding: str,
    pattern: re.Pattern,
    decode: Callable[[re.Match], str],
) -> Iterator[Layer]:
    """Decode every match in ``source_span`` and yield the result as a layer if the text changed."""
    escaped = layer.text[slice(*source_span)]
    # From decoded position ``offsets[i]`` onward, add ``shifts[i]`` to get the escaped position.
    offsets, shifts = array("q", [0]), array("q", [0])

    def decode_and_track(match: re.Match) -> str:
        decoded = decode(match)
        shifts.append(shifts[-1] + len(match[0]) - len(decoded))
        offsets.append(match.end() - shifts[-1])
        return decoded

    def to_parent_span(*span: int) -> tuple[int, ...]:
        return tuple(
            source_span[0] + pos + shifts[bisect_right(offsets, pos) - 1]
            for pos in span
        )

    if (text := pattern.sub(decode_and_track, escaped)) != escaped:
        yield Layer(text, layer, encoding, to_parent_span)


def _build_blob_layer(
    parent: Layer, encoding: str, data: bytes, span: tuple[int, int]
) -> Layer:
    try:
        text = data.decode()
    except UnicodeDecodeError:
        text = data.decode("latin-1")
    return Layer(text, parent, encoding, lambda start, end: span)


def _decode_base64_blobs(layer: Layer) -> Iterator[Layer]:
    """Yield layers for base64 runs that decode to text or compressed data.

    All four alignments are tried, since a run may be prefixed by a path.
    """
    end = 0
    while match := _BASE64_LINE.search(layer.text, end):
        match = _BASE64_WRAPPED.match(layer.text, match.start()) or match
        encoded, end = match[0].translate(_TO_STANDARD_BASE64), match.end()
        for aligned in (encoded[offset:] for offset in range(4)):
            data = binascii.a2b_base64(
                (aligned[:-1] if len(aligned) % 4 == 1 else aligned) + "=="
            )
            as_text = data.decode("latin-1")
            if _READABLE.search(as_text) or _COMPRESSION_HEADER_PREFIX.search(as_text):
                yield _build_blob_layer(layer, "base64", data, match.span())


def _decode_compressed_blobs(layer: Layer, allowance: int) -> Iterator[Layer]:
    """Yield each compressed stream's windows. Only nested streams share their parent's budget."""
    data = None
    for start in map(re.Match.start, _COMPRESSION_HEADER_PREFIX.finditer(layer.text)):
        if match := _COMPRESSION_HEADER.match(layer.text, start):
            data = data or io.BytesIO(layer.text.encode("latin-1", "replace"))
            budget = layer.guard or _DecodeBudget(
                allowance + MAX_EXPANSION_RATIO * (len(layer.text) - start)
            )
            yield from _iter_stream_windows(layer, match, data, budget, allowance)


def _iter_stream_windows(
    parent: Layer, header: re.Match, data: io.BytesIO, guard: _DecodeBudget, size: int
) -> Iterator[Layer]:
    """Yield a decompressed stream in sliding windows of about ``size`` bytes with 50% overlap."""
    # Every window maps back to the whole stream's span, so a first pass finds where it ends.
    data.seek(header.start())
    num_chunks = 0
    for chunk in _decompress(header.lastgroup, data):
        num_chunks, guard.left = num_chunks + 1, guard.left - len(chunk)
        if guard.left < 0:
            break
    span = (header.start(), data.tell())
    is_bomb = guard.left < 0
    window = bytearray()

    def build_window_layer(content: bytearray, is_truncated: bool) -> Layer:
        blob = _build_blob_layer(parent, header.lastgroup, content, span)
        return replace(blob, is_cut_short=is_truncated, guard=guard)

    data.seek(header.start())
    for chunk in islice(_decompress(header.lastgroup, data), num_chunks):
        if len(window) > size:
            yield build_window_layer(window[: _find_char_boundary(window, size)], False)
            del window[: _find_char_boundary(window, size // 2)]
        window += chunk
    if window:
        yield build_window_layer(window, is_bomb)


def _find_char_boundary(data: bytearray, place: int) -> int:
    """Return the start of the UTF-8 character at ``place``, so both sides of a split stay valid."""
    return next(
        (pos for pos in range(place, place - 4, -1) if data[pos] & 0xC0 != 0x80), place
    )


def _decompress(encoding: str, source: io.BytesIO) -> Iterator[bytes]:
    """Decompress a stream in small chunks, stopping silently at corrupt or truncated data."""
    with suppress(OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
        if encoding == "zstd":
            reader = zstandard.ZstdDecompressor().stream_reader(source, closefd=False)
            while content := reader.read(_READ_CHUNK_SIZE):
                yield content
            return
        factories = {"bzip2": bz2.BZ2Decompressor, "xz": lzma.LZMADecompressor}
        # Adding 32 to wbits makes zlib accept both zlib and gzip headers.
        stream = (
            factories[encoding]()
            if encoding in factories
            else zlib.decompressobj(32 + 15)
        )
        while not stream.eof and (chunk := source.read(_READ_CHUNK_SIZE)):
            while not stream.eof and (
                content := stream.decompress(chunk, _READ_CHUNK_SIZE)
            ):
                yield content
                chunk = getattr(stream, "unconsumed_tail", b"")
        source.seek(-len(stream.unused_data), io.SEEK_CUR)
