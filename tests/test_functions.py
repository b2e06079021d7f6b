"""Tests for column expressions, using Python and NumPy results as the reference."""

import json
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from time import monotonic

import numpy as np
import pytest
from pyspark.sql import functions as F

from regionflow.functions import basics, clock, json_values, markup, measures
from tests.awkward import INVALID_JSON_OBJECTS

START = markup.DEFAULT_LAYOUT.start_marker
END = markup.DEFAULT_LAYOUT.end_marker
ANCHOR = markup.DEFAULT_LAYOUT.anchors[0]


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a single-column function on each input value."""

    def apply(column_fn, values):
        input_df = spark.range(1).select(F.explode(F.lit(list(values))).alias("value"))
        return [
            result for (result,) in input_df.select(column_fn(F.col("value"))).collect()
        ]

    return apply


@pytest.fixture
def check(evaluate):
    """Return a helper that checks a single-column function against ``{input: expected}`` cases."""

    def assert_cases(column_fn, cases):
        assert dict(zip(cases, evaluate(column_fn, cases), strict=True)) == cases

    return assert_cases


def test_pressure_rounding_matches_numpy(spark):
    pairs = spark.range(100_000).selectExpr(
        "id DIV 250 AS migrants", "id % 250 AS openings"
    )
    scored = pairs.withColumn(
        "pressure", measures.migration_pressure("migrants", "openings")
    )
    migrants, openings, pressure = (
        column.to_numpy() for column in scored.toArrow().columns
    )
    assert np.array_equal(pressure, np.around(migrants / (openings + 1), 2))


def test_volume_category_lower_bounds_are_inclusive(check):
    cases = {
        -1: "low",
        299_999: "low",
        300_000: "medium",
        999_999: "medium",
        1_000_000: "high",
    }
    check(measures.volume_category, cases)


def test_work_reasons_ignore_case_but_not_spaces(check):
    check(
        measures.is_work_reason,
        {"WORK": True, "Business": True, " work": False, None: None},
    )


def test_whole_number_parses_integers_and_returns_null_for_invalid_input(check):
    valid = {
        "12": 12,
        " -3 ": -3,
        "12.0": 12,
        "+4": 4,
        "9223372036854775807": 2**63 - 1,
    }
    invalid = ["1,200", "12.5", "", "\t5", "5\n", "9223372036854775808", "١٢", None]
    check(basics.whole_number, valid | dict.fromkeys(invalid))


@pytest.mark.parametrize(
    ("time", "iso", "stamp"),
    [
        (
            datetime(2026, 8, 22, 20, 46),
            "2026-08-22T20:46:00.000000",
            "23 Aug 2026, 02:16 IST",
        ),
        (
            datetime(2026, 3, 8, 2, 30, 9, 5),
            "2026-03-08T02:30:09.000005",
            "08 Mar 2026, 08:00 IST",
        ),
        (
            datetime(2026, 3, 7, 21, 0, 59),
            "2026-03-07T21:00:59.000000",
            "08 Mar 2026, 02:30 IST",
        ),
        (
            datetime(2026, 1, 1, 1, tzinfo=timezone(timedelta(hours=2))),
            "2025-12-31T23:00:00.000000",
            "01 Jan 2026, 04:30 IST",
        ),
    ],
)
def test_timestamp_formatting_ignores_session_time_zone(spark, time, iso, stamp):
    labels = (
        spark.range(1)
        .select(clock.iso_stamp(time))
        .withColumns(clock.refresh_labels(time))
    )
    assert tuple(labels.first()) == (iso, stamp, stamp.split(",")[0])


def test_is_json_object_accepts_only_one_complete_object(check):
    objects = ["{}", ' {"a": [1]}\n', '{"a": 1, "a": 2}']
    cases = dict.fromkeys(objects, True) | dict.fromkeys(
        [*INVALID_JSON_OBJECTS, "{},4", "{},5]"], False
    )
    check(json_values.is_json_object, cases)


def test_json_values_are_read_strictly_by_type(check):
    def extract_typed_values(text):
        value = F.parse_json(text)
        readers = (
            json_values.json_text,
            json_values.json_number,
            json_values.json_whole,
        )
        return F.struct(*[read(value) for read in readers])

    numbers = {
        "12": 12,
        "12.0": 12,
        "1.2e1": 12,
        "-0.0": 0,
        "12.5": None,
        "1e-30": None,
    }
    numbers |= {
        "9007199254740993": 2**53 + 1,
        "9223372036854775808": None,
        "1e300": None,
    }
    cases = {text: (None, float(text), integer) for text, integer in numbers.items()}
    cases |= dict.fromkeys(["null", "true", "[12]", "{}"], (None, None, None))
    check(
        extract_typed_values,
        cases | {'"12"': ("12", None, None), '""': ("", None, None)},
    )


def test_upsert_block_placement(check):
    block = f"{START}$1\\{END}"
    inserted = f"\n{block}\n\n"
    cases = {
        f"a{START}\nold\n{END}b{START}{END}c": ("replaced", f"a{block}b{block}c"),
        f"{END}{START}</script>": ("unclosed", f"{END}{START}</script>"),
        f"</script>{ANCHOR}{ANCHOR}": (
            "anchor",
            f"</script>{inserted}{ANCHOR}{ANCHOR}",
        ),
        "é</script></script>": ("script", f"é{inserted}</script></script>"),
        "</SCRIPT>": ("none", "</SCRIPT>"),
        None: ("skipped", None),
    }

    def apply_upsert(html):
        return F.struct(
            markup.upsert_action(html), markup.upsert_block(html, F.lit(block))
        )

    check(apply_upsert, cases)


def test_many_unclosed_markers_do_not_take_quadratic_time(spark):
    unclosed = F.repeat(F.lit(f"{START} "), 10_000)
    html = F.concat(F.lit(f"{START}{END}"), unclosed)
    start_time = monotonic()
    is_replaced = markup.upsert_block(html, F.lit("7 new")) == F.concat(
        F.lit("7 new"), unclosed
    )
    result = spark.range(1).select(is_replaced, markup.upsert_action(unclosed)).first()
    assert result == (True, "unclosed")
    assert monotonic() - start_time < 15


def test_regex_metacharacters_in_layout_are_escaped(check):
    layout = replace(
        markup.DEFAULT_LAYOUT, initial_badge=r"(a+\E", badge_prefix="$1 \\"
    )
    cases = {
        r"(a+\E, aa": "$1 \\02 May 2026, aa",
        "$1 \\31 Feb 1999": "$1 \\02 May 2026",
    }
    check(lambda html: markup.refresh_badge(html, F.lit("02 May 2026"), layout), cases)


def test_data_block_escapes_payloads_to_prevent_injection(evaluate):
    names = ["</script><!--", START, END, "Live · Updated 01 Jan 2020", "$5 \\"]
    payload = json.dumps(names, ensure_ascii=False)
    [block] = evaluate(
        lambda text: markup.render_data_block(*[text] * 3, F.lit("now")), [payload]
    )
    assert "<" not in block and "Live · Updated 01" not in block
    assert block.count(START) == block.count(END) == 1
    assert (
        json.loads(block.split("\n")[2].removeprefix("const LIVE_SUMMARY = ")[:-1])
        == names
    )
