"""Tests for the column expressions. All input strings, well-formed or malformed, are synthetic."""

import math
import unicodedata

import pytest
from pyspark.sql.functions import degrees

from cartlake.functions import amounts, csv_text, geo, text, times
from tests.tables import ts, make_df


def evaluate(expression, data_type, values):
    df = make_df(f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression("value")).collect()]


def assert_evaluates_to(expression, data_type, cases):
    assert dict(zip(cases, evaluate(expression, data_type, cases))) == cases


def test_parses_timestamps_as_utc():
    cases = {
        "2023-10-02 10:56:33": "2023-10-02 10:56:33",
        " \t2023-10-02T10:56\r\n": "2023-10-02 10:56:00",
        "2023-10-02": "2023-10-02 00:00:00",
        "2023-10": "2023-10-01 00:00:00",
        "2023": "2023-01-01 00:00:00",
        "2023-10-02 10:56:33.1234569": "2023-10-02 10:56:33.123456",
        "2023-10-02T10:56:33Z": "2023-10-02 10:56:33",
        "2023-10-02 01:56:33.5+03:00 ": "2023-10-01 22:56:33.5",
        "2024-03-10 02:30:00": "2024-03-10 02:30:00",
    }
    assert_evaluates_to(
        lambda value: times.parse_time(value).cast("string"), "string", cases
    )


def test_invalid_timestamps_parse_to_null():
    invalid_values = [
        None,
        "",
        "NaN",
        "now",
        "2023-02-30",
        "02/10/2023 10:56",
        "10:56:33",
        "202310",
        "2023-10-02 24:00:00",
    ]
    assert_evaluates_to(times.parse_time, "string", dict.fromkeys(invalid_values))


def test_hours_and_durations_ignore_daylight_saving():
    dst_gap_time = ts("2024-03-10 02:30:00")
    assert_evaluates_to(
        lambda value: times.truncate_to_hour(value).cast("string"),
        "timestamp_ntz",
        {dst_gap_time: "2024-03-10 02:00:00"},
    )
    elapsed_days = {
        ts("2024-03-11 12:00:00"): 2.5,
        ts("2024-03-09 00:00:00.000864"): 1e-8,
    }
    assert_evaluates_to(
        lambda value: times.days_between(times.utc_literal("2024-03-09"), value),
        "timestamp_ntz",
        elapsed_days,
    )


def test_cents_rounds_half_away_from_zero():
    cases = {
        0.125: 13,
        -0.125: -13,
        1.005: 101,
        1.004: 100,
        19.99: 1999,
        -0.0: 0,
        None: 0,
        math.nan: 0,
        -math.inf: 0,
    }
    assert_evaluates_to(amounts.cents, "double", cases)


@pytest.mark.parametrize(
    ("values", "expected"),
    [([1.5, None, math.nan, math.inf, 2.0], 3.5), ([math.nan], 0), ([], 0)],
)
def test_total_ignores_non_finite_values(values, expected):
    assert evaluate(amounts.total, "double", values) == [expected]


def test_spelling_key_normalizes_case_accents_unicode_form_and_whitespace():
    spellings = ["São Luís", unicodedata.normalize("NFD", " SÃO \t LUÍS\n"), "sao luis"]
    edge_cases = {"Ølby²": "ølby²", "\u0301 ": "", None: None}
    assert_evaluates_to(
        text.spelling_key, "string", dict.fromkeys(spellings, "sao luis") | edge_cases
    )


def test_tokenization_preserves_accents_and_does_not_truncate():
    cases = {
        "O\u0301timo! não_2x": ["ótimo", "não", "x"],
        "42 \U0001f600": [],
        None: None,
    }
    assert_evaluates_to(
        text.words, "string", cases | {"a " * 30_000 + "fim": ["a"] * 30_000 + ["fim"]}
    )


def test_csv_records_split_on_unquoted_newlines():
    cases = {
        '\ufeff\r\na,b\r\n\r\n"x\n\ny",2\n \n3': ["a,b", '"x\n\ny",2', " ", "3"],
        '5" disk,1\n6" disk,2\n': ['5" disk,1', '6" disk,2'],
        '\ufeff"a\nb"\n,\n': ['"a\nb"', ","],
        "\ufeff": [],
    }
    assert_evaluates_to(csv_text.records, "string", cases)


def test_csv_cells_are_unquoted_and_otherwise_unchanged():
    cases = {
        ",a, b ,": ["", "a", " b ", ""],
        '"a,""b""","",c:\\,"""",': ['a,"b"', "", "c:\\", '"', ""],
        '"x\ny"': ["x\ny"],
    }
    assert_evaluates_to(csv_text.cells, "string", cases)


def test_distance_handles_antimeridian_and_antipodes():
    coordinates_df = make_df(
        "a double, b double, c double, d double",
        [(0, 179.5, 0, -179.5), (30, 10, -30, -170), (5, 5, 5, 5)],
    )
    cartesian_df = coordinates_df.select(
        geo.to_cartesian("a", "b").alias("here"),
        geo.to_cartesian("c", "d").alias("there"),
    )
    degrees_df = cartesian_df.select(
        degrees(geo.distance_km("here", "there") / geo.EARTH_RADIUS_KM)
    )
    assert [row[0] for row in degrees_df.collect()] == pytest.approx([1, 180, 0])
