"""Tests for scalar functions and schema-driven normalization."""

import json
from datetime import date

import pytest

from tests.helpers import utc_datetime, exact_json, make_df, rows, values
from tests.hostile_tables import INVALID_TIMESTAMPS
from vitalspark.functions import json_text, numbers, times
from vitalspark.functions.sql import string_literal
from vitalspark.operators import normalize
from vitalspark.schemas import BIGINT, DATE, DOUBLE, STRING, struct


def assert_function_cases(spark, build_expr, cases, input_type=STRING):
    """Assert that the SQL expression from ``build_expr`` maps each key of ``cases`` to its value."""
    input_df = make_df(
        spark,
        struct(n=BIGINT, x=input_type),
        [{"n": n, "x": x} for n, x in enumerate(cases)],
    )
    actual = rows(input_df.selectExpr("n", f"{build_expr('x')} AS y"), "n")
    assert {x: row["y"] for x, row in zip(cases, actual, strict=True)} == cases


def test_parse_time_accepts_only_valid_timestamps(spark):
    valid_cases = {
        "2025-12-01": utc_datetime("2025-12-01"),
        " 2025-12-01 23:00:00.5 ": utc_datetime("2025-12-01T23:00:00.5"),
        "2025-12-01T23:00:00-06:00": utc_datetime("2025-12-02T05:00"),
    }
    assert_function_cases(
        spark, times.parse_time, {**valid_cases, **dict.fromkeys(INVALID_TIMESTAMPS)}
    )


def test_parse_time_rejects_utc_offsets_over_18_hours(spark):
    assert_function_cases(
        spark,
        times.parse_time,
        {
            "2025-12-01T18:00:00+18:00": utc_datetime("2025-12-01"),
            "2025-12-01T18:00:00+18:01": None,
        },
    )


def test_invalid_time_argument_raises():
    assert times.to_instant(date(2025, 12, 1)) == times.to_instant(
        "2025-12-01T01:00:00+01:00"
    )
    with pytest.raises(ValueError):
        times.timestamp_literal("last week")


def test_week_end_date_defaults_to_monday(spark):
    monday = date(2025, 12, 1)
    tuesday = date(2025, 12, 2)
    labels = {monday: "2025-11-25/2025-12-01", tuesday: "2025-12-02/2025-12-08"}
    assert_function_cases(
        spark, lambda day: times.week_label(times.week_end_date(day)), labels, DATE
    )
    assert_function_cases(
        spark,
        lambda day: times.week_end_date(day, "SUN"),
        {monday: date(2025, 12, 7)},
        DATE,
    )
    with pytest.raises(ValueError):
        times.week_end_date("date", "someday")


def test_fixed_point_has_no_exponent_and_no_negative_zero(spark):
    cases = {
        0.25: "0.3",
        -0.25: "-0.3",
        -0.01: "0.0",
        1234567.0: "1234567.0",
        1e40: "1" + "0" * 40 + ".0",
    }
    assert_function_cases(
        spark,
        lambda x: numbers.format_fixed_point(x, 1),
        {**cases, float("inf"): None, None: None},
        DOUBLE,
    )


def test_rejects_malformed_json_and_trailing_content(spark):
    # Deliberately malformed JSON, made up for this test.
    trailing_content = ["[{}] x", "[{}][{}]", "[{}],[]", "[{}]]", "{},{}", "{}}"]
    invalid_json = [*trailing_content, "", "null", "[{},]", "{'a': 1}", '{"a": [1,,2]}']
    array_cases = {
        " [ ] ": [],
        '[{"a": 1.0}, "{}", "\\u007b}", null, [{}], 7]': ['{"a":1.0}', *[None] * 5],
        "{}": None,
    }
    assert_function_cases(
        spark, json_text.array_objects, {**dict.fromkeys(invalid_json), **array_cases}
    )
    assert_function_cases(
        spark,
        json_text.is_object,
        {
            **dict.fromkeys([*invalid_json, None, "[{}]"], False),
            ' {"a": NaN, "a": 1} ': True,
        },
    )


def test_id_value_accepts_only_strings_and_integers(spark):
    cases = {
        "7": "7",
        '" 7"': " 7",
        "9" * 25: "9" * 25,
        "7.0": None,
        "true": None,
        "null": None,
        '{"id": 7}': None,
    }
    cases |= {"9" * 39: "9" * 39, "-" + "1" * 2_000: "-" + "1" * 2_000, "1e50": None}
    records = {f'{{"id": {value}}}': expected for value, expected in cases.items()}
    assert_function_cases(
        spark,
        lambda x: json_text.id_value(
            json_text.parse_json(x, "id VARIANT") + ".id", x, "id"
        ),
        records,
    )


def test_json_records_preserve_numeric_precision(spark):
    edge_case_numbers = [
        "12345678901234567.5",
        "-1e400",
        "1.5E-400",
        "0." + "3" * 60,
        "9" * 1_200,
        "-0",
        "2.50",
    ]
    number_like_fields = json.dumps({"a": 'x": 1e400, "', "b\\": "[1e400]"})[1:-1]
    records = [
        f'{{{number_like_fields}, "n": {number} , "in": [[{number}, true], {number}]}}'
        for number in edge_case_numbers
    ]
    array = f"[1e400, {', '.join(records)}]"
    json_df = make_df(
        spark,
        struct(x=STRING, page=STRING),
        [{"x": array, "page": f'{{"records": {array}}}'}],
    )
    for actual in json_df.selectExpr(
        json_text.array_objects("x"), json_text.field_objects("page", "records")
    ).first():
        assert (actual[0], list(map(exact_json, actual[1:]))) == (
            None,
            list(map(exact_json, records)),
        )
    # Deliberately malformed numbers, made up for this test.
    assert_function_cases(
        spark,
        json_text.array_objects,
        dict.fromkeys(["[01e400]", "[1.e400]", "[1-1e400]", "[{1e400: 1}]"]),
    )


def test_reports_which_parser_limit_was_exceeded(spark):
    deeply_nested = "[" * 1_100 + "]" * 1_100
    long_name = f'[{{"{"k" * 50_001}": 1}}]'
    reasons = {
        deeply_nested: "nested 1,000 levels deep or more",
        long_name: "a field name of over 50,000 characters",
    }
    assert_function_cases(
        spark,
        json_text.exceeded_limit,
        {**reasons, deeply_nested[:-1]: None, "[1]": None, "[1": None, None: None},
    )


def test_whole_number_accepts_integral_doubles(spark):
    cases = {
        28_800_000.0: 28_800_000,
        -0.0: 0,
        1.5: None,
        1e30: None,
        float("inf"): None,
        None: None,
    }
    assert_function_cases(spark, numbers.whole_number, cases, DOUBLE)


def test_string_literal_round_trips_through_sql_parser(spark):
    text = 'it\'s a \\ "test" of ${spark.app.name}\n%_'
    assert spark.range(1).selectExpr(string_literal(text)).first()[0] == text


def test_expand_nested_flattens_columns_with_prefix(spark):
    nested_df = spark.sql(
        "SELECT struct(1 AS a, 2 AS `b.c`) AS fixed, map('a', 3) AS open, 'n/a' AS text"
    )
    expanded_df = nested_df
    for column in ("fixed", "open", "text", "absent"):
        expanded_df = normalize.expand_nested(
            expanded_df, column, f"{column}_", keys=["a", "z"]
        )
    assert rows(expanded_df) == [
        {"fixed_a": 1, "fixed_b.c": 2, "open_a": 3, "open_z": None}
    ]


def test_batches_are_unioned_by_name_and_conformed_to_schema(spark):
    unioned_df = normalize.union_batches(
        [spark.sql("SELECT 1 AS a, 'x' AS extra"), spark.sql("SELECT 2 AS b, 3 AS a")]
    )
    conformed_df = normalize.conform_schema(
        unioned_df, struct(b=DOUBLE, a=BIGINT, day=DATE)
    )
    assert conformed_df.dtypes == [("b", "double"), ("a", "bigint"), ("day", "date")]
    assert values(conformed_df, "a", "b", "day") == [(1, None, None), (3, 2, None)]


def test_time_ranges_are_half_open_and_use_the_first_column_present(spark):
    timestamps = ["2025-12-01", "2025-12-02", "n/a"]
    df = make_df(spark, struct(end=STRING), [{"end": text} for text in timestamps])
    assert (
        values(
            normalize.filter_time_range(df, ["start", "end"], *timestamps[:2]), "end"
        )
        == timestamps[:1]
    )
    assert (
        values(normalize.filter_time_range(df, ["end"], start="2025-12-02"), "end")
        == timestamps[1:2]
    )
    assert values(normalize.filter_time_range(df, ["end"]), "end") == timestamps
    assert (
        values(normalize.filter_time_range(df, ["start"], *timestamps[:2]), "end")
        == timestamps
    )
