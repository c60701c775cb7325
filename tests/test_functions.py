"""Edge case tests for column expressions."""

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.made_up import at, day, evaluate
from wardhouse.functions import coded_answers, numbers, text, times, values
from wardhouse.functions.documents import get_json_field, parse_json_document
from wardhouse.functions.times import DayRange
from wardhouse.marts.patients.demographics import CLEANSING_RULES

COLOURS = '$VAL_OPTION["0"] = "Red"; $VAL_OPTION["1"] = "Green";\r\n$VAL_OPTION["5"] = "Blue";'


@pytest.fixture
def check(spark):
    def check_cases(expression, cases, schema_ddl="x string"):
        assert (
            dict(zip(cases, evaluate(spark, expression, schema_ddl, list(cases))))
            == cases
        )

    return check_cases


def test_missing_values(check):
    check(values.blank_to_null("x"), {" a ": "a", "  ": None, "\t": "\t", None: None})
    check(values.null_to_dash("x"), {"": "", None: "-"})
    check(values.code_label("x", {"1": "one"}), {"1": "one", "01": None, None: None})


def test_case_when_skips_null_conditions(check):
    rules = [(F.col("x") > 5, "large"), (F.col("x") > 0, "small")]
    check(
        values.case_when(rules, "other"),
        {9: "large", 1: "small", 0: "other", None: "other"},
        "x int",
    )


def test_extracts_tokens_from_delimited_strings(check):
    check(
        text.token_at("x", ".", 2),
        {"PEG.7": "7", "PEG.": "", "a.b.c": "b", "PEG": None, None: None},
    )
    check(
        text.suffix_after("x", "/"),
        {"M8500/3": "3", "a/b/c": "b/c", "a/": "", "a": None},
    )
    check(text.regexp_first_match("x", "[0-9]+"), {"CT007x9": "007", "CT": None})
    check(
        text.extract_phone("x"),
        {"1|2|3": "2", "1||3": "1", "1": "1", "|2": "", "": "", None: None},
    )
    check(
        text.format_record_no("x"),
        {"1234567": "123-45-67", "12345678": "123-45-67", "1234": "123-4-", None: ""},
    )


def test_contains_any_matches_keywords_literally(check):
    cases = {
        "Tes HB": True,
        "CT kepala": True,
        "Duct x": False,
        "x\nct y": False,
        "a.b": True,
        "axb": False,
        None: None,
    }
    check(text.contains_any("x", "hb", "a.b", at_start=["ct "]), cases)


def test_scrub_text(check):
    check(text.scrub_text("x"), {"a\tb\\nc": "a b\nc", "a\r\nb": "a\r\nb", None: None})


def test_parse_decimal_accepts_only_plain_decimals(check):
    invalid = dict.fromkeys(
        [
            "",
            "1,5",
            "1/2",
            "1e2",
            "+1",
            ".5",
            "1.",
            " 1",
            "1\n",
            "١",
            "1000",
            "999.995",
            None,
        ]
    )
    check(
        numbers.parse_decimal("x", 5, 2),
        {"-1.005": Decimal("-1.01"), "007": Decimal(7), **invalid},
    )


@pytest.mark.parametrize("scale", [0, 2])
@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(r"-?[0-9]{1,4}(\.[0-9]{0,2}50{0,45}1?)?", fullmatch=True),
        min_size=40,
        max_size=40,
    )
)
def test_parse_decimal_rounds_ties_exactly_for_any_fraction_length(
    spark, scale, inputs
):
    for half_even, rounding_mode in ((True, ROUND_HALF_EVEN), (False, ROUND_HALF_UP)):
        expected = [
            Decimal(number).quantize(Decimal(1).scaleb(-scale), rounding_mode)
            for number in inputs
        ]
        assert (
            evaluate(
                spark,
                numbers.parse_decimal("x", 15, scale, half_even=half_even),
                "x string",
                inputs,
            )
            == expected
        )


def test_parses_ids_from_strings(check):
    check(
        numbers.parse_canonical_id("x"),
        {"7": 7, "-7": -7, "07": None, " 7": None, "7.0": None, "9" * 20: None},
    )
    check(numbers.whole_number("x"), {"07": 7, "-7": None, "": None, "9" * 20: None})


def test_strict_date_and_timestamp_parsing(check):
    invalid_dates = dict.fromkeys(
        ["2023-02-29", "2024-2-9", "29/02/2024", "2024-02-29 ", "0000-01-01", ""]
    )
    check(
        times.parse_date_strict("x"),
        {"2024-02-29": day("02-29"), "1000-01-01": date(1000, 1, 1), **invalid_dates},
    )
    dst_gap_time = at("03-10 02:30:00")
    invalid_times = dict.fromkeys(
        [
            "2024-03-10 24:00:00",
            "20240310023060",
            "2024-03-10T02:30:00",
            "202403100230",
            None,
        ]
    )
    check(
        times.parse_timestamp_strict("x"),
        {
            "20240310023000": dst_gap_time,
            "2024-03-10 02:30:00": dst_gap_time,
            **invalid_times,
        },
    )


def test_durations_ignore_daylight_saving(check):
    cases = {
        (at("03-10 01:00"), at("03-10 04:00")): 10_800,
        (at("03-10 01:00"), at("03-10 01:00:01.900")): 1,
        (at("03-11"), at("03-10")): 0,
        (at("03-10"), None): None,
    }
    check(times.elapsed_seconds("a", "b"), cases, "a timestamp_ntz, b timestamp_ntz")
    check(
        times.format_duration("x"),
        {0: "00:00:00", 32_100: "08:55:00", 360_061: "100:01:01", None: None},
        "x bigint",
    )


def test_hour_slot_and_time_of_day(check):
    slots = {
        at("03-10 09:29"): "09:00:00",
        at("03-10 01:30"): "02:00:00",
        at("03-10 23:45"): "00:00:00",
        None: None,
    }
    check(times.hour_slot("x", 30), slots, "x timestamp_ntz")
    check(
        times.time_of_day("x"),
        {at("03-10 02:30:05.250"): "02:30:05", None: None},
        "x timestamp_ntz",
    )


def test_day_range_covers_full_days(check):
    two_days = DayRange.looking_back(day("04-01"), 2, 1)
    cases = {
        at("03-29 23:59:59"): False,
        at("03-30"): True,
        at("03-31 23:59:59.999"): True,
        at("04-01"): False,
    }
    check(two_days.covers("x"), cases, "x timestamp_ntz")
    check(two_days.covers("x"), {day("03-30"): True, day("04-01"): False}, "x date")
    assert DayRange.month_before(day("03-31")) == DayRange(day("02-01"), day("02-29"))
    assert DayRange.month_before(day("01-01")) == DayRange(
        date(2023, 12, 1), date(2023, 12, 31)
    )
    assert times.start_of(day("03-01")) == datetime(2024, 3, 1)
    with pytest.raises(ValueError, match="before its start"):
        DayRange(day("03-02"), day("03-01"))


@settings(database=None)
@given(st.integers(1, 70), st.integers(1, 40))
def test_slices_cover_each_day_once(num_days, slice_days):
    def list_dates(day_range):
        return [
            day_range.first + timedelta(offset)
            for offset in range((day_range.last - day_range.first).days + 1)
        ]

    full_range = DayRange.looking_back(day("03-31"), num_days - 1)
    assert [
        d for subrange in full_range.slices(slice_days) for d in list_dates(subrange)
    ] == list_dates(full_range)


def test_cleansing_rules(check):
    # The names and numbers are synthetic.
    cases = {
        "nationality": {
            "wni": "INDONESIA",
            "Malaysia": "MALAYSIA",
            "tidak tahu": "-",
            "indo1": "-",
            "": "-",
            None: None,
        },
        "father_name": {"José": "JOSÉ", "tdk ada": "-", "B4mbang": "-", "雲": "-"},
        "birthplace": {"": "", "kota 2": "-"},
        "phone": {"+62 1": "+62 1", "08x": "-", "": "-"},
        "postcode": {" 123 ": "123", "  ": "-"},
        "email": {"a@b.example": "a@b.example", "Tdk@b.example": "-", "none": "-"},
    }
    for field, field_cases in cases.items():
        check(CLEANSING_RULES[field].cleanse("x"), field_cases)


def test_parse_json_document_accepts_only_well_formed_json(check):
    # The malformed documents are synthetic.
    malformed = dict.fromkeys(
        [
            '{"a": "x"',
            '{"a": "x"} y',
            '{"a": "x"}}',
            '{"a": "x"},1',
            '{"a": "x"}]',
            "{'a': 'x'}",
            "",
            None,
        ]
    )
    cases = {
        '{"a": "q\\"\\u00e9"}\n': 'q"é',
        '{"a": null}': None,
        '[{"a": "x"}]': None,
        **malformed,
    }
    cases |= {
        '{"a": "first", "a": "last"}': "last",
        '{"a": "x"},1]': None,
        '{"a": "x"},true]': None,
    }
    check(get_json_field(parse_json_document("x"), "$.a"), cases)


def test_parses_option_scripts(check):
    labels = coded_answers.labels_by_code(coded_answers.parse_options("x"))
    cases = {
        COLOURS: {"0": "Red", "1": "Green", "5": "Blue"},
        '$VAL_OPTION["1"] = "a"; $VAL_OPTION["01"] = ""; $VAL_OPTION["1"] = "say "b"";': {
            "1": 'say "b"',
            "01": "",
        },
        '$VAL_OPTION["1"]="a"; $val_option["2"] = "b"; $VAL_OPTION["x"] = "c"; $VAL_OPTION["3"] = "d\n";': {},
        None: None,
    }
    check(labels, cases)


def test_decodes_coded_answers(check):
    options = coded_answers.parse_options(F.lit(COLOURS))
    labels = coded_answers.labels_by_code(options)
    position_cases = {
        "2": "Blue",
        "1^note": "Green",
        "x": "Red",
        "": "Red",
        "3": None,
        "9" * 30: None,
        None: None,
    }
    check(coded_answers.label_at_position("x", options["label"]), position_cases)
    check(
        coded_answers.decode_choices("x", labels),
        {"5|0|7": "Blue, Red, 7", "1|": "Green, ", "": "", None: None},
    )
    note_cases = {
        "1|7^a^b": "Green, Unknown(7) : a^b",
        "1^": "Green",
        "": "Unknown()",
        None: None,
    }
    check(coded_answers.decode_choices_with_note("x", labels), note_cases)
    check(
        coded_answers.decode_counted_choices("x", labels),
        {"0^3|7^2": "Red = 3, 7 = 2", "0^x": "", None: None},
    )
    check(
        coded_answers.max_choice_code("x", ignoring=9),
        {"1|9|3": 3, "10|x|2": 10, "9": None, None: None},
    )
