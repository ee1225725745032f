"""Detect credentials in text, including inside arbitrarily nested encodings."""

import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from rostermill.llm.decoding import decode_layers
from rostermill.llm.tasks import map_texts


class SecretRule(NamedTuple):
    """A detection rule that reports matches whose ``group`` has at least ``least_length`` characters.

    Matches are leftmost and do not overlap within a kind. Case folding is ASCII only. A span covers
    the group, or the entire match if ``whole_match`` is set, e.g. a password and its field name.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1
    whole_match: bool = False


DEFAULT_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# The kind reported for a span left undecoded because it looks like a decompression bomb.
UNDECODED = "undecoded"

_FINDINGS_SCHEMA = (
    "array<struct<kind string, start long, end long, encodings array<string>>>"
)


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, text: str = "text"
) -> DataFrame:
    """Scan each full text and add a ``secrets`` column of matching spans, without a shuffle.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points of the text, and the
    ``encodings`` decoded to find it, outermost first (empty for a plaintext secret). A secret in
    base64 or compressed data spans the entire blob. Spans are distinct and ordered by start, then
    rule, then end. They never include the secret value.

    Null and empty texts have no spans. All rows, including duplicates, and all columns are
    preserved, except that an existing ``secrets`` column is replaced.
    """
    scan_batch = partial(map, partial(find_secrets, rules=rules))
    return docs.withColumn("secrets", map_texts(text, scan_batch, _FINDINGS_SCHEMA))


def find_secrets(
    text: str, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> list[tuple[str, int, int, tuple[str, ...]]]:
    """Return a text's secret spans, deduplicated by keeping the one with the fewest encodings."""
    kinds = [*(rule.kind for rule in rules), UNDECODED]
    findings = {}
    for layer in decode_layers(text):
        spans = [
            (rule_idx, *match.span(0 if rule.whole_match else rule.group))
            for rule_idx, rule in enumerate(rules)
            for match in re.finditer(rule.pattern, layer.text, re.ASCII)
            if len(match[rule.group]) >= rule.least_length
        ]
        if layer.is_cut_short:
            spans.append((len(rules), 0, len(layer.text)))
        for rule_idx, *span in spans:
            start, end = layer.locate(*span)
            key = (start, rule_idx, end)
            encodings = layer.encodings()
            findings[key] = min(findings.get(key, encodings), encodings, key=len)
    return [
        (kinds[rule_idx], start, end, findings[start, rule_idx, end])
        for start, rule_idx, end in sorted(findings)
    ]
