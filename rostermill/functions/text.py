"""Text normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that Python's str.strip removes: Unicode whitespace and four ASCII separators.
_WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
# Match trailing whitespace only from the start of a run to avoid quadratic time on long inner runs.
_SURROUNDING_WHITESPACE = (
    rf"^{_WHITESPACE}++|{_WHITESPACE}(?<!{_WHITESPACE}{{2}}){_WHITESPACE}*+\z"
)

# ASCII letters are listed first because the Unicode properties are slower to test.
_UNCASED = r"[^a-zA-Z \p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_WORD_BREAK = "| "
_NORMALIZED_TITLE_PATTERN = r"^[A-Z][a-z]*+(?:[ -@]++[A-Z][a-z]*+)*+\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` only removes spaces."""
    return F.regexp_replace(text, _SURROUNDING_WHITESPACE, "")


def title_case(text: Column) -> Column:
    """Lowercase each letter that follows a cased letter and capitalize all others.

    ``initcap`` only starts a word after a space, so a temporary delimiter is inserted after each
    non-space uncased character. A literal ``|`` gets its own delimiter and is therefore preserved.
    """
    delimited = F.regexp_replace(text, _UNCASED, f"$0{_WORD_BREAK}")
    return F.replace(F.initcap(delimited), F.lit(_WORD_BREAK))


def normalize_title(text: Column) -> Column:
    """Strip and title-case: ``' QA 2nd-line'`` becomes ``'Qa 2Nd-Line'``.

    Most titles are ASCII and already normalized, so a cheap regex check provides a fast path.
    """
    return F.when(text.rlike(_NORMALIZED_TITLE_PATTERN), text).otherwise(
        title_case(strip(text))
    )


def normalize_for_comparison(text: Column) -> Column:
    """Strip and lowercase text so that comparisons ignore case and surrounding whitespace."""
    return F.lower(strip(text))
