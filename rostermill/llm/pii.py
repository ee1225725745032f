"""Replace personal data (PII) in text with consistent surrogates, using only built-in expressions.

Detects email, IP, MAC and street addresses; card, bank account, US social security and phone
numbers; dates identified as birth dates; and names that start with a known given name or follow a
form of address or an introduction. If a document contains a person's full name, standalone parts
of that name are also detected in that document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.core.scratch import materialize
from rostermill.llm.mentions import (
    TRUNK_PREFIX,
    canonicalize_mention,
    detect_date_format,
    has_mentions,
    classify_mention,
    build_mention_pattern,
    build_name_alternation,
)
from rostermill.llm.shuffles import frees_shuffles
from rostermill.llm.surrogates import ALPHANUMERIC_PATTERN, build_surrogate_table


@frees_shuffles
def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Pseudonymize the full ``text`` and add ``entity_kinds``, the kind of each replaced mention.

    An entity maps to the same surrogate in every document, formatted to match each mention's case
    and punctuation, and distinct entities map to distinct surrogates; see ``build_surrogate_table``.
    Texts without PII, including null and empty ones, pass through unchanged and unshuffled, with
    empty ``entity_kinds``. All rows, including duplicates, and all columns are preserved, except
    that an existing ``entity_kinds`` column is replaced.

    Args:
        key: the secret used to derive surrogates. Values derived from it appear in query plans, and
            detected entities are written to scratch space, so treat both as being as sensitive as
            the input.
    """
    has_pii = has_mentions(F.col(text))
    docs = docs.drop("entity_kinds")
    empty_kinds = F.array().cast("array<string>")
    clean_docs = docs.filter(~has_pii).withColumn("entity_kinds", empty_kinds)

    pii_docs = docs.filter(has_pii).select(
        F.monotonically_increasing_id().alias("row_id"),
        F.struct("*").alias("row"),
        build_name_alternation(F.col(text)).alias("names"),
    )
    original = F.col("row")[text]
    pattern = build_mention_pattern(F.col("names"))
    matches = F.regexp_extract_all(original, pattern, 0)
    pii_docs = materialize(pii_docs.withColumn("mentions", matches))

    mentions = pii_docs.select(
        "row_id", F.posexplode("mentions").alias("place", "mention")
    )
    mentions = mentions.withColumn("kind", classify_mention(F.col("mention")))
    canonical_value = canonicalize_mention(F.col("mention"), F.col("kind"))
    mentions = materialize(mentions.withColumn("value", canonical_value))
    resolved = mentions.join(build_surrogate_table(mentions, key), ["kind", "value"])
    change = F.struct("place", "kind", _apply_mention_format().alias("replacement"))
    changes = resolved.groupBy("row_id").agg(
        F.sort_array(F.collect_list(change)).alias("changes")
    )

    rewritten = _interleave(F.split(original, pattern), F.col("changes.replacement"))
    # Use a left join: a row has no changes if it only contains a form of address without a name.
    rows = pii_docs.join(changes, "row_id", "left")
    rows = rows.withColumn(
        "row", F.col("row").withField(text, F.coalesce(rewritten, original))
    )
    return clean_docs.union(
        rows.select("row.*", F.coalesce("changes.kind", empty_kinds))
    )


def _apply_mention_format() -> Column:
    """Format the surrogate's letters and digits with the mention's case and punctuation."""

    def match_case(original: Column, replacement: Column) -> Column:
        return F.when(original.rlike(r"\p{Lu}"), F.upper(replacement)).otherwise(
            replacement
        )

    trunk_prefix = F.when(
        F.col("kind") == "phone", F.regexp_extract("mention", TRUNK_PREFIX, 1)
    )
    values = ("mention", F.concat_ws("", trunk_prefix, "surrogate"))
    char_arrays = (
        F.regexp_extract_all(value, F.lit(ALPHANUMERIC_PATTERN), 0) for value in values
    )
    formatted = _interleave(
        F.split("mention", ALPHANUMERIC_PATTERN), F.zip_with(*char_arrays, match_case)
    )
    given_name = F.when(F.col("mention").rlike(r"\p{Ll}"), F.initcap("surrogate"))
    is_preformatted = (
        "kind = 'ip_address' OR kind = 'email' AND length(surrogate) > length(value)"
    )
    formatted_date = F.call_function(
        "date_format", F.to_date("surrogate"), detect_date_format(F.col("mention"))
    )
    return (
        F.when(F.expr(is_preformatted), F.col("surrogate"))
        .when(F.col("kind") == "birth_date", formatted_date)
        .when(F.col("kind") == "given_name", given_name.otherwise(F.upper("surrogate")))
        .otherwise(formatted)
    )


def _interleave(segments: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(segments, replacements, lambda a, b: F.concat_ws("", a, b)), ""
    )
