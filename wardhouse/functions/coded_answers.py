"""Decode form answers using the options defined for each question.

Options are stored as script text. `parse_options` parses it into an array once per question,
so the decoders need only an array or map lookup per answer.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.numbers import whole_number
from wardhouse.functions.text import regexp_first_match, suffix_after, tokens
from wardhouse.functions.values import ColumnOrName, as_column, null_if, fill_null

# One entry of an option script: $VAL_OPTION["code"] = "label";
_OPTION_ENTRY = r'\$VAL_OPTION\["([0-9]+)"\] = "([^\n]*?)";'
# One choice and its count in an answer: code^count
_COUNTED_CHOICE = r"([0-9]+)\^([0-9]+)"

LABEL_SEPARATOR = ", "


def _extract_groups(text: ColumnOrName, pattern: str) -> tuple[Column, Column]:
    """Extract capture groups 1 and 2 from every match as two arrays."""
    return F.regexp_extract_all(text, F.lit(pattern), 1), F.regexp_extract_all(
        text, F.lit(pattern), 2
    )


def parse_options(script: ColumnOrName) -> Column:
    """Parse an option script into (code, label) structs in script order, skipping malformed entries."""
    codes, labels = _extract_groups(script, _OPTION_ENTRY)
    return F.arrays_zip(codes.alias("code"), labels.alias("label"))


def labels_by_code(options: ColumnOrName) -> Column:
    """Build a code-to-label map from parsed options, keeping the last entry for duplicate codes."""
    reversed_options = F.reverse(options)
    deduped = F.filter(
        reversed_options,
        lambda x, i: F.array_position(reversed_options["code"], x["code"]) == i + 1,
    )
    return F.map_from_entries(deduped)


def parse_choice_index(answer: ColumnOrName) -> Column:
    """Extract the 0-based option index from a single-choice answer's leading digits, or '0' if there are none."""
    answer = as_column(answer)
    return F.when(
        answer.isNotNull(), fill_null(regexp_first_match(answer, r"\A[0-9]+"), "0")
    )


def label_at_position(answer: ColumnOrName, labels: ColumnOrName) -> Column:
    """Return the label selected by a single-choice answer, or null if the index is out of bounds."""
    return F.get(labels, parse_choice_index(answer).try_cast("int"))


def extract_counted_codes(answer: ColumnOrName) -> Column:
    """Extract the code from every `code^count` pair in an answer."""
    return _extract_groups(answer, _COUNTED_CHOICE)[0]


def decode_choices(
    answer: ColumnOrName,
    labels: ColumnOrName,
    fallback: Callable[[Column], Column] = lambda code: code,
) -> Column:
    """Decode pipe-delimited codes into comma-separated labels, preserving their order."""
    decoded = F.transform(
        tokens(answer, "|"),
        lambda code: F.coalesce(F.try_element_at(labels, code), fallback(code)),
    )
    return F.array_join(decoded, LABEL_SEPARATOR)


def decode_choices_with_note(answer: ColumnOrName, labels: ColumnOrName) -> Column:
    """Decode `codes^note` as 'labels : note', rendering unknown codes as 'Unknown(code)'."""
    choices = decode_choices(
        F.substring_index(answer, "^", 1),
        labels,
        lambda code: F.concat(F.lit("Unknown("), code, F.lit(")")),
    )
    note = F.concat(F.lit(" : "), null_if(suffix_after(answer, "^"), ""))
    return F.concat(choices, fill_null(note, ""))


def decode_counted_choices(answer: ColumnOrName, labels: ColumnOrName) -> Column:
    """Decode every `code^count` pair as 'label = count', falling back to the raw code if it is unknown."""

    def format_choice(code: Column, count: Column) -> Column:
        return F.concat_ws(
            " = ", F.coalesce(F.try_element_at(labels, code), code), count
        )

    return F.array_join(
        F.zip_with(*_extract_groups(answer, _COUNTED_CHOICE), format_choice),
        LABEL_SEPARATOR,
    )


def max_choice_code(answer: ColumnOrName, ignoring: int | None = None) -> Column:
    """Return the largest numeric code in a pipe-delimited list, or null if there is none."""
    codes = F.transform(tokens(answer, "|"), whole_number)
    return F.array_max(codes if ignoring is None else F.array_remove(codes, ignoring))
