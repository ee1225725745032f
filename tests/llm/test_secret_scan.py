"""Tests for secret scanning in plaintext and nested encodings. All credentials here are fake."""

import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import zlib
from itertools import product
from urllib.parse import quote

import pytest
import zstandard

from rostermill.llm import decoding, jobs
from rostermill.llm.decoding import Layer, decode_layers
from rostermill.llm.secret_scan import UNDECODED, find_secrets, scan_secrets
from tests.llm.corpus import make_df, make_documents_df, generate_text, read_table_rows
from tests.support import assert_same_rows

SECRET = 'password = "not-a-real-one"'
BASE_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        "([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def make_base64_encoder(compress=bytes, encoding="utf-8"):
    return lambda text: base64.b64encode(compress(text.encode(encoding))).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escapes": lambda text: "".join(f"\\u{ord(c):04x}" for c in text),
    "references": lambda text: "".join(f"&#{ord(c)};" for c in text),
    "base64": make_base64_encoder(),
    "utf-16": make_base64_encoder(encoding="utf-16-le"),
    "mime": lambda text: base64.encodebytes(b"." * 50 + text.encode()).decode().strip(),
    "url-safe": lambda text: base64.urlsafe_b64encode(f"???>>>{text}".encode())
    .decode()
    .strip("="),
    "gzip": make_base64_encoder(gzip.compress),
    "zlib": make_base64_encoder(zlib.compress),
    "bzip2": make_base64_encoder(bz2.compress),
    "xz": make_base64_encoder(lzma.compress),
    "zstd": make_base64_encoder(zstandard.compress),
    "quoted gzip": lambda text: quote(gzip.compress(text.encode(), mtime=0)),
}


def find_base_spans(text, whole_match=False):
    spans = [
        (
            match.start(0 if whole_match else group),
            pattern_index,
            kind,
            match.end(group),
        )
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            BASE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_plaintext_spans_match_reference_patterns_on_random_input():
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "AB12CD",
        "😀",
        "\n",
    ]
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(
            rng.choices([*fragments, "0123456789abcdef"], k=rng.randint(0, 14))
        )
        assert [
            span[:3] for span in find_secrets(text) if not span[3]
        ] == find_base_spans(text)


def test_secrets_job_matches_reference_patterns_on_sample_data(spark, sample_data):
    expected = []
    for doc in read_table_rows(sample_data, "documents"):
        spans = find_base_spans(doc["text"], whole_match=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((doc["doc_id"], *counts, digest, serialized_spans))
    assert_same_rows(jobs.document_secrets(spark, sample_data), expected)


def test_secrets_job_starts_assignment_spans_at_keyword(spark, tmp_path):
    texts = [
        f"😀 Token = '{'a' * 32}' %20",
        "password=1234567",
        f"{SECRET} token%3Dabcdefgh",
        None,
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    def digest(serialized_spans):
        return hashlib.sha256(serialized_spans.encode()).hexdigest()

    expected = [
        (0, 1, 0, 1, digest("assign:2:43,hex:11:43"), "assign:2:43,hex:11:43"),
        (1, 0, 0, 0, digest(""), ""),
        (2, 1, 0, 0, digest("assign:0:26"), "assign:0:26,assign:28:44"),
        (3, 0, 0, 0, digest(""), ""),
    ]
    assert_same_rows(jobs.document_secrets(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("outer", ENCODERS)
def test_locates_secret_in_any_three_nested_encodings(outer):
    for middle, inner in product(ENCODERS.values(), repeat=2):
        blob = ENCODERS[outer](middle(inner(SECRET)))
        spans = [
            span for span in find_secrets(f"😀 see {blob} end") if span[0] == "assign"
        ]
        assert spans and all(
            6 <= start < end <= 6 + len(blob) for _, start, end, _ in spans
        ), blob


@pytest.mark.parametrize(
    "before, value, encodings",
    [
        ("a%20b token%3D", "ab%2Bcd%2Fef%3D", ("url",)),
        ("token%25253D", "abcdefgh", ("url",) * 3),
        ('{\\"secret\\": \\"', "\\x61bcdefgh", ("unicode",)),
        ("to\u200bken&#x3D;", "abcdefgh", ("unicode",) * 2),
        ("ｔｏｋｅｎ＝", "ａｂｃｄｅｆｇｈ", ("unicode",)),
        (
            "https://example.",
            f"org/path/{make_base64_encoder(gzip.compress)(SECRET)}",
            ("base64", "gzip"),
        ),
    ],
)
def test_span_covers_only_the_encoded_value(before, value, encodings):
    span = ("assign", len(before), len(before) + len(value), encodings)
    assert find_secrets(f"{before}{value} %20 end") == [span]


def test_reports_each_occurrence_of_duplicate_blob():
    blob = make_base64_encoder()(SECRET)
    assert [span[1] for span in find_secrets(f"{blob} {blob}")] == [0, len(blob) + 1]


def test_decoding_depth_is_unlimited():
    spans = find_secrets("token%" + "25" * 1200 + "3Dabcdefgh")
    assert [len(encodings) for kind, _, _, encodings in spans if kind == "assign"] == [
        1201
    ]


def test_truncated_stream_is_partially_decompressed():
    data = gzip.compress(f"{SECRET} {generate_text(random.Random(2), 500)}".encode())
    assert find_secrets(base64.b64encode(data[:-200]).decode())[0][3] == (
        "base64",
        "gzip",
    )


def test_decoding_cycle_terminates(monkeypatch):
    def reverse(layer, allowance):
        yield Layer(
            layer.text[::-1], layer, "reversed", lambda *_: (0, len(layer.text))
        )

    monkeypatch.setattr(decoding, "_decodings", reverse)
    assert [layer.text for layer in decode_layers("ab")] == ["ab", "ba", "ab"]


@pytest.mark.parametrize("compress", [gzip.compress, bz2.compress, zstandard.compress])
def test_decompression_bomb_is_reported_without_full_expansion(monkeypatch, compress):
    monkeypatch.setattr(decoding, "DECODING_ALLOWANCE", 10_000)
    bomb = make_base64_encoder(compress)("!" * 5_000_000)
    assert [span[:3] for span in find_secrets(f"{bomb} {SECRET}")][0] == (
        UNDECODED,
        0,
        len(bomb),
    )
    assert max(len(layer.text) for layer in decode_layers(bomb)) < 200_000


@pytest.mark.parametrize("name", ["gzip", "zlib", "bzip2", "xz", "zstd"])
def test_blob_after_decompression_bomb_is_scanned(monkeypatch, name):
    monkeypatch.setattr(decoding, "DECODING_ALLOWANCE", 10_000)
    bomb = ENCODERS["bzip2"]("!" * 5_000_000)
    blob = ENCODERS[name](quote(f"{generate_text(random.Random(4), 100)} {SECRET}"))
    span = ("assign", len(bomb) + 1, len(bomb) + 1 + len(blob), ("base64", name, "url"))
    assert span in find_secrets(f"{bomb} {blob}")


@pytest.mark.parametrize("name", ["gzip", "zlib", "bzip2", "xz", "zstd"])
def test_payload_spanning_multiple_windows_is_fully_scanned(monkeypatch, name):
    monkeypatch.setattr(decoding, "DECODING_ALLOWANCE", 10_000)
    monkeypatch.setattr(decoding, "DECODING_RATIO", 0)
    filler = f"{generate_text(random.Random(3), 30, 'east')} ".encode() * 100
    for offset in (0, *range(9_965, 10_005, 4), len(filler)):
        before, after = (
            part.decode(errors="ignore") for part in (filler[:offset], filler[offset:])
        )
        blob = ENCODERS[name](f"{before} pass\u200b{SECRET[4:]} {after}")
        assert [span[:3] for span in find_secrets(blob)] == [("assign", 0, len(blob))]


@pytest.mark.parametrize("filler", ["word ", "word,"])
def test_decodes_all_nested_escapes_in_long_text(monkeypatch, filler):
    monkeypatch.setattr(decoding, "DECODING_ALLOWANCE", 10_000)
    equals_signs = ["%" + "25" * 5 + "3D", "&" + "amp;" * 5 + "#61;", "\u200b="]
    text = "".join(f"{filler * 5000}token{sign}abcdefgh " for sign in equals_signs)
    expected = [("assign", *match.span()) for match in re.finditer("abcdefgh", text)]
    assert [span[:3] for span in find_secrets(text)] == expected


def test_preserves_rows_and_other_columns(spark):
    long_text = "word " * 400_000 + SECRET
    rows = [(None, None, 0), (1, "", 0), (2, long_text, 0), (2, long_text, 0)]
    scanned_df = scan_secrets(
        make_df(spark, rows, "doc_id long, text string, secrets int")
    )
    expected = [(None, []), (1, []), *[(2, [len(long_text) - 1])] * 2]
    assert_same_rows(scanned_df.select("doc_id", "secrets.end"), expected)
    assert scan_secrets(make_documents_df(spark, [])).collect() == []
