"""Tests for column expressions. The malformed JSON is synthetic test data."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from snapmart.functions import clock, json_text, measures
from snapmart.functions.fingerprint import fingerprint
from tests.support.frames import rows


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(rows(df, "value", function(col("value")).alias("result")))


def test_integer_accepts_only_ascii_integers_in_bigint_range(spark):
    valid = {"7": 7, "007": 7, "-0": 0, "-12": -12, str(2**63 - 1): 2**63 - 1}
    invalid = dict.fromkeys(
        [None, "", "-", "+1", " 1", "1\n", "1.0", "1e3", "٣", str(2**63)]
    )
    assert evaluate(spark, json_text.integer, {**valid, **invalid}) == {
        **valid,
        **invalid,
    }


def test_kind_uses_strict_json_parsing(spark):
    expected = {
        None: None,
        **dict.fromkeys(["[]", " [ ]\n", "[1, null]"], "array"),
        **dict.fromkeys(["", " \t\r\n"], "blank"),
        **dict.fromkeys(["-1", "null", "true", '"[]"'], "scalar"),
        '{"id": 1}': "object",
        **dict.fromkeys(
            ['[{"id": 1', '{"id": 1', "[1,]", "['a']", "[1] junk", "NaN", '["a\nb"]'],
            "malformed",
        ),
    }
    assert evaluate(spark, json_text.kind, expected) == expected


def test_parse_array_accepts_only_arrays(spark):
    expected = {
        '[{"id": 1, "other": [2]}, null, {"ID": 3}, {"id": "4"}]': [
            "1",
            None,
            None,
            "4",
        ],
        '[5, {"id": 6}]': [None, "6"],
        "[]": [],
        **dict.fromkeys(
            [None, "", '{"id": 1}', '[{"id": 1}', '[{"id": 1}] junk', '"[]"']
        ),
    }
    assert (
        evaluate(
            spark, lambda column: json_text.parse_array(column, ["id"])["id"], expected
        )
        == expected
    )


def test_nested_type_mismatch_does_not_affect_other_fields(spark):
    text = '[{"editors": {"id": 1}, "id": 2}, {"editors": [{"id": 3}], "id": 4}]'
    parsed = evaluate(
        spark,
        lambda column: json_text.parse_array(column, ["id", "editors.id"]),
        [text],
    )
    assert parsed[text] == [
        {"id": "2", "editors": None},
        {"id": "4", "editors": [{"id": "3"}]},
    ]


def is_json(text):
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def test_parse_array_returns_null_for_corruption_at_any_position(spark):
    text = '[{"id": 1, "editors": [{"id": 3, "name": "\\u0416"}, {"id": "4"}]}, {"id": 2, "editors": []}]'
    mutations = (
        text[:i] + replacement + text[i + 1 :]
        for i in range(len(text))
        for replacement in ["", *',:"\\{}[]x\n']
    )
    malformed = {mutation for mutation in mutations if not is_json(mutation)} | {
        text[:i] for i in range(len(text))
    }
    parsed = evaluate(
        spark,
        lambda column: json_text.parse_array(column, ["id", "editors.id"]),
        malformed,
    )
    assert parsed == dict.fromkeys(malformed)


def test_canonical_normalises_formatting_but_preserves_order_and_types(spark):
    equivalent = [
        '[{"a": "\\u0416\\/\\ud83d\\ude00", "b": 1}]',
        ' [{"a":"Ж/😀","b":1}]\n',
    ]
    distinct = [
        '[{"b":1,"a":"Ж/😀"}]',
        '[{"a":"Ж/😀","b":"1"}]',
        "[]",
        '"[]"',
        "-1",
        '"-1"',
        "null",
        None,
        "[1",
        "[ 1",
    ]
    normalised = evaluate(spark, json_text.canonical, equivalent + distinct)
    assert normalised[equivalent[0]] == normalised[equivalent[1]]
    assert len(set(normalised.values())) == len(distinct) + 1


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("ab", ""),
        ("a", "b"),
        ("", "ab"),
        ("ab", None),
        (None, "ab"),
        (None, None),
        ("", ""),
        ("-", "-"),
    ]
    fingerprints = rows(
        spark.createDataFrame(pairs, "a string, b string"), fingerprint("a", "b")
    )
    assert len(set(fingerprints)) == len(pairs)


def test_week_labels_use_iso_year(spark):
    expected = {
        datetime(2021, 1, 1): "2020-53",
        datetime(2020, 12, 28): "2020-53",
        datetime(2018, 12, 31): "2019-01",
        None: None,
    }
    assert (
        evaluate(
            spark,
            lambda column: clock.time_label(column, "week"),
            expected,
            "timestamp_ntz",
        )
        == expected
    )


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(spark):
    dst_gap_ts = datetime(2023, 3, 12, 2, 30, 15, 250_000)
    timestamp_col = col("moment")
    result = rows(
        spark.createDataFrame([(dst_gap_ts,)], "moment timestamp_ntz"),
        *(
            clock.time_label(timestamp_col, grain)
            for grain in ("minute", "hour", "day")
        ),
        clock.start_of_hour(timestamp_col),
        clock.to_warehouse_time(timestamp_col),
        clock.seconds_between(clock.start_of_day(dst_gap_ts.date()), timestamp_col),
    )
    labels = ("2023-03-12 02:30", "2023-03-12 02", "2023-03-12")
    assert result == [
        (*labels, datetime(2023, 3, 12, 2), dst_gap_ts.replace(hour=7), 9015.25)
    ]


def test_unknown_grain_raises_value_error(spark):
    with pytest.raises(ValueError, match="fortnight"):
        clock.time_label(col("moment"), "fortnight")


def test_credit_load_must_match_qualification(spark):
    valid = [(240, "bachelor"), (120, "master")]
    invalid = [
        (120, "bachelor"),
        (240, "specialist"),
        (240, "Bachelor"),
        (None, "bachelor"),
        (240, None),
        (None, None),
    ]
    plans = spark.createDataFrame(
        valid + invalid, "laboriousness int, qualification string"
    )
    assert rows(plans.filter(measures.has_invalid_credit_load())) == invalid


def test_single_space_counts_as_annotation(spark):
    expected = {None: False, "": False, " ": True, "x": True}
    assert (
        evaluate(spark, lambda _: measures.is_annotated("value"), expected) == expected
    )


def test_unknown_states_default_to_in_progress(spark):
    expected = {
        "AC": "одобрено",
        "RE": "на доработке",
        **dict.fromkeys(["WK", "ac", "АС", None], "в работе"),
    }
    assert evaluate(spark, measures.state_name, expected) == expected
