"""Cleansing rules for manually entered fields."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.text import contains_any
from wardhouse.functions.values import DASH, ColumnOrName, as_column, case_when

# Regex patterns for invalid values. "Letter" and "digit" mean ASCII characters only.
EMPTY = r"\A\z"
HAS_DIGIT = "[0-9]"
HAS_LETTER = "[A-Z]"
NO_LETTER = r"\A[^A-Z]*\z"
NO_AT_SIGN = r"\A[^@]*\z"


@dataclass(frozen=True)
class FieldRule:
    """Cleansing rule for a single field.

    A value that matches a `junk` pattern is replaced with a dash. One that contains a variant listed in
    `synonyms` is normalized to that entry's key. Both checks are case-insensitive, and nulls are preserved.
    """

    junk: tuple[str, ...]
    synonyms: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    trim: bool = False
    upper: bool = False

    def cleanse(self, col: ColumnOrName) -> Column:
        """Apply this rule to a column."""
        col = F.trim(col) if self.trim else as_column(col)
        branches = [(col.rlike("(?i)" + "|".join(self.junk)), DASH)]
        branches += [
            (contains_any(col, *variants), canonical)
            for canonical, variants in self.synonyms.items()
        ]
        return case_when(branches, default=F.upper(col) if self.upper else col)
