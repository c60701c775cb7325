"""String helpers for delimited identifiers and free text."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.values import ColumnOrName, as_column, null_if


def tokens(text: ColumnOrName, separator: str, limit: int = -1) -> Column:
    """Split a string on a literal separator, keeping empty tokens."""
    return F.split(text, re.escape(separator), limit)


def token_at(text: ColumnOrName, separator: str, position: int) -> Column:
    """Return the token at a 1-based `position` (negative counts from the end), or null if out of bounds."""
    return F.try_element_at(tokens(text, separator), F.lit(position))


def suffix_after(text: ColumnOrName, separator: str) -> Column:
    """Return the substring after the first separator, or null if the separator is not found."""
    return F.get(tokens(text, separator, limit=2), 1)


def regexp_first_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the first regex match, or null if there is none."""
    return F.regexp_substr(text, F.lit(pattern))


def contains_any(
    text: ColumnOrName, *substrings: str, at_start: Iterable[str] = ()
) -> Column:
    """Check whether a string contains any of `substrings` or starts with a prefix in `at_start`, ignoring case."""
    patterns = [re.escape(substring) for substring in substrings] + [
        "^" + re.escape(prefix) for prefix in at_start
    ]
    return as_column(text).rlike("(?i)" + "|".join(patterns))


def replace_literal(text: ColumnOrName, old: str, new: str) -> Column:
    """Replace every occurrence of the literal `old` with `new`."""
    return F.replace(text, F.lit(old), F.lit(new))


def scrub_text(text: ColumnOrName) -> Column:
    """Clean free text by replacing tabs with spaces and literal backslash-n sequences with newlines."""
    return replace_literal(replace_literal(text, "\t", " "), "\\n", "\n")


def format_record_no(record_no: ColumnOrName) -> Column:
    """Format a seven-character record number in the hospital's 3-2-2 layout; null becomes an empty string."""
    return F.concat_ws(
        "-",
        F.substring(record_no, 1, 3),
        F.substring(record_no, 4, 2),
        F.substring(record_no, 6, 2),
    )


def extract_phone(telecom: ColumnOrName) -> Column:
    """Extract the phone number from a pipe-delimited list: the second-to-last token, falling back to the first."""
    return F.coalesce(
        null_if(token_at(telecom, "|", -2), ""), token_at(telecom, "|", 1)
    )
