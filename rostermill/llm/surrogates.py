"""Keyed, collision-free surrogate values for PII, generated with built-in expressions only.

An *entity* is a ``kind`` and a canonical ``value``, normalized to remove the case and punctuation
used in the source text.
"""

import hashlib
import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.core.scratch import materialize
from rostermill.llm.names import ALPHABETS, GENDERED_ENDINGS, GIVEN_NAMES

ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"

# After this many collisions, assume the format's value space is nearly exhausted and widen it.
ATTEMPTS_PER_WIDTH = 8
MAX_ATTEMPTS = 64

# Low-cardinality kinds, for which a corpus may contain every possible value.
_SWAPPED_KINDS = ("given_name", "birth_date")


def build_surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and ``value``.

    Surrogates are unique within a kind and never equal a real value. Colliding candidates are
    regenerated; if two entities get the same candidate, the lower value keeps it. Given names and
    dates of birth are the exceptions. Each maps one-to-one to another name of the same script and
    gender or another day of the same year, even if that value also occurs in the data.
    """
    pending = originals = materialize(entities.select("kind", "value").distinct())
    reserved = originals.filter(~F.col("kind").isin(*_SWAPPED_KINDS)).toDF(
        "kind", "surrogate"
    )
    candidate = _candidate_surrogate(key)
    assigned_dfs = []
    for attempt in range(MAX_ATTEMPTS):
        candidates = _add_seed_columns(pending, key, attempt).select(
            "kind", "value", candidate.alias("surrogate")
        )
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        assigned = materialize(
            available.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        assigned_dfs.append(assigned)
        if assigned.count() == pending.count():
            return reduce(DataFrame.union, assigned_dfs)
        reserved = reserved.union(assigned.select("kind", "surrogate"))
        pending = materialize(pending.join(assigned, ["kind", "value"], "left_anti"))
    raise ValueError(
        f"Too few unused values are left for the kind {pending.first().kind}"
    )


def build_given_name_mapping(key: str) -> dict[str, str]:
    """Map each lower-case given name to the next in a keyed ordering of its script and gender."""
    successors = {}
    for names in GIVEN_NAMES.values():
        ordered_names = sorted(
            map(str.lower, names), key=lambda name: _derive_key(key, name)
        )
        successors |= zip(ordered_names, ordered_names[1:] + ordered_names[:1])
    return successors


def _derive_key(key: str, context: str) -> str:
    return hmac.new(key.encode(), context.encode(), hashlib.sha256).hexdigest()


def _add_seed_columns(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Add the ``ending`` to preserve, the ``stem`` to randomize, and the random ``seed``.

    The seed excludes a surname's ending, so feminine and masculine forms share a surrogate stem.
    """
    gendered_pattern = f"(?<=..)(?:{'|'.join(GENDERED_ENDINGS)})$"
    ending = (
        F.when(
            F.col("kind") == "surname", F.regexp_extract("value", gendered_pattern, 0)
        )
        .when(F.col("kind") == "email", F.regexp_extract("value", r"\.\p{L}+$", 0))
        .otherwise("")
    )
    stem = F.left("value", F.length("value") - F.length("ending"))
    extra_width = attempt // ATTEMPTS_PER_WIDTH
    attempt_key = F.lit(_derive_key(key, f"attempt {attempt}"))
    return entities.withColumn("ending", ending).withColumns(
        {
            "stem": F.concat(stem, F.repeat(F.right(stem, F.lit(1)), extra_width)),
            "is_widened": F.lit(extra_width > 0),
            "seed": F.sha2(F.concat_ws(":", attempt_key, "kind", stem), 256),
        }
    )


def _candidate_surrogate(key: str) -> Column:
    kind = F.col("kind")
    random_stem = F.array_join(F.transform(F.split("stem", ""), _randomize_char), "")
    name_mapping = ",".join(
        f"{name}:{surrogate}"
        for name, surrogate in build_given_name_mapping(key).items()
    )
    # The first digit of a card identifies its network, and the last is the Luhn check digit.
    card = F.concat(
        F.left("stem", F.lit(1)), F.substring(random_stem, 2, F.length("stem") - 2)
    )
    octets = F.transform(F.split("value", r"\."), _randomize_octet)
    hex_digits = F.transform(F.split("stem", ""), _randomize_hex_char)
    country = F.left("stem", F.lit(2))
    account = F.substr(random_stem, F.lit(5))
    return (
        F.when(kind == "given_name", F.str_to_map(F.lit(name_mapping))[F.col("value")])
        .when(
            kind == "birth_date",
            _shift_date_within_year(F.to_date("value"), key).cast("string"),
        )
        .when(kind == "hex_address", F.array_join(hex_digits, ""))
        .when(
            kind == "iban",
            F.concat(country, _iban_check_digits(country, account), account),
        )
        .when(kind == "ip_address", F.array_join(octets, "."))
        .when(kind == "card", F.concat(card, _luhn_check_digit(card)))
        .otherwise(F.concat(random_stem, "ending"))
    )


def _random_index(place: Column, choices: Column) -> Column:
    return F.pmod(F.xxhash64("seed", place), choices)


def _randomize_char(character: Column, place: Column) -> Column:
    """Return a random digit, vowel or consonant of the same script, preserving punctuation.

    A number has a leading zero only if the original did.
    """
    alphabet = F.when(
        ~character.rlike(ALPHANUMERIC_PATTERN) | (place == 0) & (character == "0"),
        character,
    )
    alphabet = alphabet.when((place == 0) & character.rlike("[1-9]"), "123456789")
    for pattern, letters in ALPHABETS.items():
        alphabet = alphabet.when(character.rlike(pattern), letters)
    return _random_char(alphabet, place)


def _randomize_hex_char(character: Column, place: Column) -> Column:
    """Randomize a hex digit or letter, except the first two, which identify the address type."""
    alphabet = F.when((place < 2) | (character == ":"), character)
    return _random_char(
        alphabet.when(character <= "9", "0123456789").otherwise("abcdef"), place
    )


def _random_char(alphabet: Column, place: Column) -> Column:
    return F.substring(alphabet, _random_index(place, F.length(alphabet)) + 1, 1)


def _randomize_octet(octet: Column, place: Column) -> Column:
    """Return a random octet (0-255) with the same digit count, or any digit count once widened."""
    n_digits = F.when(F.col("is_widened"), 0).otherwise(F.length(octet))
    low = F.lit([0, 0, 10, 100])[n_digits]
    choices = F.lit([256, 10, 90, 156])[n_digits]
    return (low + _random_index(place, choices)).cast("string")


def _shift_date_within_year(day: Column, key: str) -> Column:
    """Shift a date by a keyed offset, wrapping within its year to roughly preserve ages."""
    year_start = F.trunc(day, "year")
    days_in_year = F.date_diff(F.add_months(year_start, 12), year_start)
    seed = F.sha2(
        F.concat_ws(":", F.lit(_derive_key(key, "birth date")), F.year(day)), 256
    )
    shift = F.pmod(F.xxhash64(seed), days_in_year - 1) + 1
    return F.date_add(
        year_start, ((F.date_diff(day, year_start) + shift) % days_in_year).cast("int")
    )


def _iban_check_digits(country: Column, account: Column) -> Column:
    """Compute the two check digits that make the IBAN 1 modulo 97, with letters as 10 to 35."""

    def mod97_step(acc: Column, char: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    remainder = F.reduce(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), mod97_step
    )
    return F.lpad((98 - remainder).cast("string"), 2, "0")


def _luhn_check_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (2 - place % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.pmod(F.reduce(weighted_digits, F.lit(0), lambda acc, x: acc - x), 10).cast(
        "string"
    )
