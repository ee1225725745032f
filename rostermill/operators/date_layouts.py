"""Parsing of mixed-format date columns, using explicit or inferred formats.

To infer formats, each string is split into three fields and parsed in every common field order.
Most strings are a valid date in only one order, and each of those counts as a vote for its format.
An ambiguous string such as ``04/03/2021`` then uses the format with the most votes in its source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.core.scratch import materialize
from rostermill.functions.dates import TRAILING_TIME, parse_date_with_format
from rostermill.functions.text import strip
from rostermill.operators.columns import make_struct
from rostermill.operators.joins import join_group_summary

# Field orders, listed by priority for breaking tied votes.
FIELD_ORDERS = ("yMd", "Mdy", "dMy")

# Below this vote share, the source is assumed to mix formats and the result is marked as guessed.
MIN_VOTE_SHARE = 0.75

MONTHS = (
    "january february march april may june july august september october november december"
).split()

_FIELD = r"(\d{1,4}|[A-Za-z]{3,9})"
_SEPARATOR = r"([-/., ]{1,2})"
_SEPARATED = rf"^{_FIELD}{_SEPARATOR}{_FIELD}{_SEPARATOR}{_FIELD}\z"
_WIDTHS = {"y": 4, "M": 2, "d": 2}


def parse_dates(df: DataFrame, column: str, formats: Sequence[str]) -> DataFrame:
    """Parse a string column with the first matching format, adding ``parsed_date`` and ``layout``.

    Each format is tried only on rows that are still unparsed, so list the most common one first.
    """
    parsed_df = df.withColumns({"parsed_date": F.lit(None), "layout": F.lit(None)})
    for date_format in formats:
        parsed_date = F.coalesce(
            "parsed_date", parse_date_with_format(F.col(column), date_format)
        )
        matched_format = F.coalesce(
            "layout", F.when(F.isnotnull("parsed_date"), date_format)
        )
        parsed_df = parsed_df.withColumn("parsed_date", parsed_date).withColumn(
            "layout", matched_format
        )
    return parsed_df


def _tokenize(text: Column, field_order: str) -> Column:
    """Split into alternating fields and separators. Eight-digit dates split by ``field_order``."""
    compact_pattern = (
        "^" + "()".join(rf"(\d{{{_WIDTHS[field]}}})" for field in field_order) + r"\z"
    )
    token_arrays = (
        F.when(
            text.rlike(pattern),
            F.split(F.regexp_replace(text, pattern, "$1;$2;$3;$4;$5"), ";"),
        )
        for pattern in (_SEPARATED, compact_pattern)
    )
    return F.coalesce(*token_arrays)


def _parse_candidate(tokens: Column, field_order: str) -> Column:
    """Parse tokens in one field order into a date and its format. The date is null if invalid."""
    year, month, day = (tokens[2 * field_order.index(field)] for field in "yMd")
    month_names = F.lit([name[:3] for name in MONTHS] + MONTHS)
    name_pos = F.array_position(month_names, F.lower(month))
    month_number = F.when(
        name_pos > 0, ((name_pos - 1) % 12 + 1).cast("string")
    ).otherwise(month)
    iso_date = F.concat_ws("-", year, month_number, day)
    field_patterns = {
        "y": F.lit("yyyy"),
        "M": F.when(name_pos > 12, "MMMM").when(name_pos > 0, "MMM").otherwise("MM"),
        "d": F.lit("dd"),
    }
    first, second, third = (field_patterns[field] for field in field_order)
    return make_struct(
        preference=FIELD_ORDERS.index(field_order),
        layout=F.concat(first, tokens[1], second, tokens[3], third),
        parsed_date=F.when(
            iso_date.rlike(r"^(?!0000)\d{4}-\d\d?-\d\d?\z"), iso_date.try_cast("date")
        ),
    )


def _add_candidates(df: DataFrame) -> DataFrame:
    """Add ``readings``, an array of all valid candidate parses of ``_day_text``."""
    tokenized_df = df.withColumns(
        {o: _tokenize(F.col("_day_text"), o) for o in FIELD_ORDERS}
    )
    candidates = F.array(
        *(_parse_candidate(F.col(order), order) for order in FIELD_ORDERS)
    )
    valid_candidates = F.filter(
        candidates, lambda candidate: candidate["parsed_date"].isNotNull()
    )
    return tokenized_df.select(*df.columns, valid_candidates.alias("readings"))


def _select_best_candidates(df: DataFrame, source_cols: Sequence[str]) -> DataFrame:
    """Select each string's best candidate using votes from unambiguous strings in its source."""
    votes = (
        df.filter(F.size("readings") == 1)
        .groupBy(*source_cols, F.get("readings", 0)["layout"].alias("layout"))
        .agg(F.sum("_rows").alias("votes"))
    )
    candidates = df.select(*source_cols, "_day_text", F.inline("readings"))
    scored_df = join_group_summary(candidates, votes, [*source_cols, "layout"]).fillna(
        {"votes": 0}
    )

    candidate = F.struct("parsed_date", "layout", "votes")
    is_certain = F.min("parsed_date") == F.max("parsed_date")
    meets_threshold = F.try_divide(F.max("votes"), F.sum("votes")) >= MIN_VOTE_SHARE
    best = F.max_by(candidate, F.struct("votes", -F.col("preference")))
    vote_share = F.coalesce(
        F.try_divide(best["votes"], F.sum("votes")), 1 / F.count("*")
    )
    return scored_df.groupBy(*source_cols, "_day_text").agg(
        best["parsed_date"].alias("parsed_date"),
        best["layout"].alias("layout"),
        F.when(is_certain, "certain")
        .when(meets_threshold, "inferred")
        .otherwise("guessed")
        .alias("status"),
        F.when(is_certain, 1.0).otherwise(vote_share).alias("confidence"),
    )


def infer_dates(df: DataFrame, column: str, source_cols: Sequence[str]) -> DataFrame:
    """Add ``parsed_date``, ``layout``, ``status`` and ``confidence`` for a string column.

    Formats are inferred by vote within each ``source_cols`` group. The status is ``certain`` if
    the string has only one possible date, ``inferred`` if one candidate reaches ``MIN_VOTE_SHARE``,
    ``guessed`` if none does, ``missing`` for null input and ``unreadable`` if parsing fails.
    Confidence is 1 for a certain date and otherwise the selected candidate's vote share. Each
    distinct string is parsed only once per source.
    """
    date_text = F.regexp_replace(strip(F.col(column)), rf"{TRAILING_TIME}\z", "")
    cleaned_df = df.withColumn("_day_text", date_text)
    text_counts = cleaned_df.groupBy(*source_cols, "_day_text").agg(
        F.count("*").alias("_rows")
    )
    best_candidates = _select_best_candidates(
        materialize(_add_candidates(text_counts)), source_cols
    )
    parsed_df = join_group_summary(
        cleaned_df, best_candidates, [*source_cols, "_day_text"]
    )
    unparsed_status = F.when(F.col(column).isNull(), "missing").otherwise("unreadable")
    return parsed_df.withColumn("status", F.coalesce("status", unparsed_status)).drop(
        "_day_text"
    )
