import json as json_text
import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, expr

from shiptally.functions import json, keys, text, times
from tests.support import at, rows


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression for each input value of column `x`."""

    def run(expression, values, sql_type="string") -> list:
        json.allow_duplicate_json_keys(spark)
        df = spark.createDataFrame(list(enumerate(values)), f"n int, x {sql_type}")
        column = expr(expression) if isinstance(expression, str) else expression
        return [result for _, result in rows(df.select("n", column.alias("result")))]

    return run


@pytest.fixture
def check(evaluate):
    def run(expression, cases: dict, sql_type="string") -> None:
        assert dict(zip(cases, evaluate(expression, cases, sql_type))) == cases

    return run


def test_entity_key_treats_null_parts_as_empty_strings(spark, check):
    check(keys.entity_key("x", "'7'"), {"a": "a|7", None: "|7", "": "|7"})
    keys.register_key_function(spark)
    assert (
        spark.sql("SELECT entity_key(array('a', NULL, 'c', NULL))").first()[0]
        == "a||c|"
    )


def test_parse_accepts_only_a_single_complete_json_value(check):
    valid = {' {"a": 1} ': '{"a":1}', '{"a":1,"a":2}': '{"a":2}', "null": "null"}
    invalid = [
        '{"a":1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{'a':1}",
        '{"a":1,}',
        '{"a":NaN}',
        "",
        None,
    ]
    check(f"to_json({json.parse('x')})", valid | dict.fromkeys(invalid))


def test_json_accessors_do_not_coerce_types(check):
    value = json.parse("x")
    check(
        json.as_string(value),
        {'"7"': "7", '""': "", "7": None, "true": None, '["a"]': None},
    )
    check(
        json.as_int(value),
        {"7": 7, '"7"': None, "7.0": None, "2147483648": None, "true": None},
    )
    check(json.as_boolean(value), {"false": False, '"true"': None, "1": None})
    check(
        json.as_number(value),
        {"2": 2.0, "2.5": 2.5, "1e2": 100.0, '"2"': None, "true": None},
    )
    check(
        json.is_object(value), {"{}": True, "[]": False, '"{}"': False, "null": False}
    )


def test_as_rounded_int_rounds_half_away_from_zero_and_returns_null_on_overflow(check):
    cases = {
        "2.5": 3,
        "-2.5": -3,
        "0.49999999999999999": 0,
        "1e1": 10,
        "2147483647.4": 2**31 - 1,
    }
    check(
        json.as_rounded_int(json.parse("x")),
        cases | dict.fromkeys(["2147483647.5", "1e300", '"3"']),
    )


def test_parse_iso_timestamp_requires_seconds_time_zone_and_valid_date(check):
    valid = {
        "2025-07-01T12:00:00+02:00": at("2025-07-01T10:00"),
        "2024-02-29T00:00:00.000001Z": at("2024-02-29T00:00:00.000001"),
    }
    invalid = [
        "2025-02-29T00:00:00Z",
        "2025-07-01T24:00:00Z",
        "2025-07-01T12:00:00",
        "2025-07-01",
    ]
    invalid += [
        "2025-07-01 12:00:00Z",
        "2025-07-01T12:00:00.1234567Z",
        "2025-07-01T12:00:00Z\n",
    ]
    check(json.parse_iso_timestamp("x"), valid | dict.fromkeys(invalid))


def test_quote_numbers_preserves_number_formatting(check):
    cases = {
        '{"a": 1.50}': "1.50",
        '{"b":"\\" 1","a":-1E+3}': "-1E+3",
        '{"a":"v 2"}': "v 2",
    }
    check(json.get_field_text(json.parse(json.quote_numbers("x")), "a"), cases)


def test_canonical_json_matches_recursive_reference_implementation(evaluate):
    rng = random.Random(1)
    words = ["", "b", "aa", "é", "zz", 'q":', "a, b"]
    words += ["\\", "\\u001F", "\x1f\n", "😀", "\uffffa", "a b"]

    def make_document(depth: int):
        node_type = rng.choice(
            ["scalar", "list", "object", "object"] if depth else ["scalar"]
        )
        if node_type == "scalar":
            return rng.choice([*words, None, True, -3, 2.5])
        names = rng.sample(words, rng.randrange(5))
        fields = {name: make_document(depth - 1) for name in names}
        return fields if node_type == "object" else list(fields.values())

    def sort_keys(value):
        if isinstance(value, dict):
            names = sorted(value, key=lambda name: (len(name.encode()), name.encode()))
            return {name: sort_keys(value[name]) for name in names}
        return list(map(sort_keys, value)) if isinstance(value, list) else value

    documents = [make_document(4) for _ in range(200)]
    actual = evaluate(
        json.to_canonical_json(json.parse("x")),
        [json_text.dumps(d, indent=1) for d in documents],
    )
    assert actual == [
        json_text.dumps(sort_keys(d), ensure_ascii=False) for d in documents
    ]


def test_day_and_week_boundaries_use_utc(evaluate):
    starts = [at("2025-06-28T23:59:59.999999"), at("1969-12-27")]
    timestamps = [
        start + timedelta(hours=hours)
        for start in starts
        for hours in range(0, 200, 12)
    ]
    days = [timestamp.date() for timestamp in timestamps]
    assert evaluate(times.utc_date("x"), timestamps, "timestamp") == days
    assert evaluate(times.week_start_monday("x"), days, "date") == [
        d - timedelta(d.weekday()) for d in days
    ]
    sundays = [day - timedelta(day.isoweekday() % 7) for day in days]
    assert evaluate(times.week_of("x"), timestamps, "timestamp") == sundays


def test_past_days_excludes_today_by_default(check):
    date_range = times.Days.past(30, at("2025-06-30T12:00"))
    assert date_range == times.Days(date(2025, 5, 31), date(2025, 6, 30))
    assert times.Days.past(30, at("2025-06-30T12:00"), include_today=True).end == date(
        2025, 7, 1
    )
    cases = {
        at("2025-05-30T23:59"): False,
        at("2025-05-31"): True,
        at("2025-06-30"): False,
    }
    check(date_range.contain("x"), cases, "timestamp")


def test_format_duration(check):
    cases = {
        86_400 + 180.0: "1 days 3 minutes",
        59.5: "60 seconds",
        -3_601.0: "-1 hours -1 seconds",
        391 * 86_400.0: "1 years 1 months 1 days",
        0.4: "",
        None: "",
    }
    check(times.format_duration(col("x") * times.MICROS_PER_SECOND), cases, "double")


def test_adjust_to_calendar_years_counts_360_days_as_one_year(check):
    days = (
        times.adjust_to_calendar_years(col("x") * times.MICROS_PER_DAY)
        / times.MICROS_PER_DAY
    )
    check(days, {359.0: 359.0, 360.0: 365.25, -721.0: -731.5}, "double")


def test_tokenization_and_decimal_parsing(check):
    check(
        text.terms("x"),
        {"Don't re_TRY 2x GRÖßE": "don t re try 2x größe".split(), "--": []},
    )
    numbers = {" -2.50 ": -2.5, "007": 7.0}
    check(
        text.parse_decimal("x"),
        numbers | dict.fromkeys(["1e3", "+1", "1.", ".5", "٣", "1\n", ""]),
    )
