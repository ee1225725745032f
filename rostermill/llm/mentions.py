"""Finding personal data in texts, in built-in expressions only.

A *mention* is the stretch of a text that gets replaced. What only announces it, such as a form of
address, a country code or the word "Street", is no part of it and stays.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rostermill.llm.names import (
    BIRTH_CUES,
    GIVEN_NAMES,
    HONORIFICS,
    IBAN_COUNTRIES,
    NAME_CUES,
    PHONE_CUES,
    STREET_TYPES,
)

# The 0 before a phone number that is dialled within its country.
TRUNK_PREFIX = r"^\(?(0)"

_DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy")


def _any_of(choices: list[str]) -> str:
    return f"(?:{'|'.join(choices)})"


def _preceded_by(cues: list[str]) -> str:
    return rf"(?<=(?<!\p{{L}})(?iu:{_any_of(cues)})[.:]{{0,2}} )"


_KNOWN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_NAME_PART = r"(?:O['’]|Ma?c)?\p{Lu}\p{Ll}++"
_NAME_START = (
    rf"(?:(?:{_any_of(HONORIFICS)}\.?|{_any_of(_KNOWN_NAMES)}) ){{1,4}}"
    rf"|{_preceded_by(NAME_CUES)}{_NAME_PART} "
)
_FULL_NAME = (
    r"(?=\p{Lu}\p{Ll}++\.? \p{Lu})(?<!\p{L})"
    rf"(?:{_NAME_START})(?:\p{{Lu}}\. )?{_NAME_PART}(?:[ -]{_NAME_PART})?(?!\p{{L}})"
)

_EMAIL = (
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.){1,16}\p{L}{2,}"
)

_HEXTET = r"\p{XDigit}{1,4}"
# Public and local unicast addresses only, so that names in source code such as face::add stay.
_IPV6 = (
    r"(?i:[23]\p{XDigit}{3}|f[cd]\p{XDigit}{2}|fe80)"
    rf"(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})"
)
_MAC = r"(?<!\b\p{XDigit}{2}:)\p{XDigit}{2}(?::\p{XDigit}{2}){5}(?!:\p{XDigit})"
_CODES = {
    "iban": "|".join(
        rf"{_any_of(countries)}\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ),
    "hex_address": f"{_IPV6}|{_MAC}",
}
_CODE = rf"(?=[A-Z]{{2}}\d|\p{{XDigit}}{{2,4}}:)(?<![A-Za-z\d]){_any_of([*_CODES.values()])}"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NUMBERS = {
    "ip_address": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "card": r"(?<!\d\.)(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
}
_DATE = r"(?:(?:19|20)\d\d-\d\d-\d\d|\d\d[./]\d\d[./](?:19|20)\d\d)"
_STREET = rf"\d{{1,5}}(?: {_NAME_PART}){{1,3}}"
_LOCAL_PHONE_NUMBER = r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}"
# These are personal only in their context. A phone number is one entity with or without its code.
_NUMBERS_IN_CONTEXT = [
    rf"{_preceded_by(BIRTH_CUES)}{_DATE}",
    rf"{_STREET}(?= {_any_of(STREET_TYPES)}\b)",
    rf"(?<=\+\d{{1,3}}[ .-]){_LOCAL_PHONE_NUMBER}",
    rf"{_preceded_by(PHONE_CUES)}(?!1[ .-]\d{{3}}[ .-]){_LOCAL_PHONE_NUMBER}",
]
_NUMBER = (
    rf"(?=[\d(])(?:(?<![A-Za-z\d]){_any_of([*_NUMBERS.values(), *_NUMBERS_IN_CONTEXT])}"
    r"|(?<=\+[17]|\+[2-689]\d)\d{8,12})"
)
_STRUCTURED_PII = rf"{_EMAIL}|(?:{_CODE}|{_NUMBER})(?![A-Za-z\d])"


def has_mentions(text: Column) -> Column:
    """Whether a text may hold personal data; false for a null text."""
    has_formatted = text.rlike("[0-9@:]") & text.rlike(_STRUCTURED_PII)
    return F.coalesce(has_formatted | text.rlike(_FULL_NAME), F.lit(False))


def build_name_alternation(text: Column) -> Column:
    """The parts of the text's full names, also in capitals, as regex alternatives; or null."""
    full_names = F.array_join(F.regexp_extract_all(text, F.lit(_FULL_NAME), 0), " ")
    words = F.regexp_extract_all(full_names, F.lit(_NAME_PART), 0)
    parts = F.array_except(words, F.lit(HONORIFICS))
    spellings = F.transform(parts, lambda part: F.concat_ws("|", part, F.upper(part)))
    return F.nullif(F.array_join(spellings, "|"), F.lit(""))


def build_mention_pattern(names: Column) -> Column:
    """The regex for all mentions in a text, given its ``name_choices``."""
    alone = F.concat(F.lit(r"(?<!\p{L})(?:"), names, F.lit(r")(?!\p{L})"))
    return F.concat_ws("|", F.lit(_STRUCTURED_PII), alone)


def classify_mention(mention: Column) -> Column:
    """The kind of entity that a mention names, going by its shape."""
    is_given = F.lower(mention).rlike(f"^{_any_of(_KNOWN_NAMES).lower()}$")
    kind = F.when(mention.contains("@"), "email").when(is_given, "given_name")
    for name, pattern in {**_CODES, **_NUMBERS, "street": _STREET}.items():
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), name)
    kind = kind.when(detect_date_format(mention).isNotNull(), "birth_date")
    return kind.when(mention.rlike(r"\d"), "phone").otherwise("surname")


def canonicalize_mention(mention: Column, kind: Column) -> Column:
    """What all spellings of an entity have in common."""
    return (
        F.when(kind.isin("card", "ssn"), F.regexp_replace(mention, r"\D", ""))
        .when(kind == "phone", F.regexp_replace(mention, rf"{TRUNK_PREFIX}|\D", ""))
        .when(kind == "iban", F.lower(F.replace(mention, F.lit(" "))))
        .when(
            kind == "birth_date",
            F.coalesce(*_parse_date_candidates(mention)).cast("string"),
        )
        .otherwise(F.lower(mention))
    )


def detect_date_format(mention: Column) -> Column:
    """The first layout in which a mention is a real date, or null."""
    fitting = map(
        F.when, map(F.isnotnull, _parse_date_candidates(mention)), _DATE_FORMATS
    )
    return F.when(mention.rlike(f"^{_DATE}$"), F.coalesce(*fitting))


def _parse_date_candidates(mention: Column) -> list[Column]:
    return [F.try_to_date(mention, layout) for layout in _DATE_FORMATS]
