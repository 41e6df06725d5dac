import csv
import io
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit, struct

from scorebook.functions import csv_cells, dates, numbers, scoring, text

INTS = st.integers(-(2**31), 2**31 - 1)
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def apply(spark, expression, **columns):
    """Evaluate the expression over the given columns and return the results in row order."""
    df = spark.createDataFrame(pa.table(columns))
    return [value for (value,) in df.select(expression).collect()]


def assert_maps(spark, expression, cases):
    assert (
        dict(zip(cases, apply(spark, expression, value=list(cases)), strict=True))
        == cases
    )


def test_parse_date_accepts_only_valid_dates_in_raw_format(spark):
    valid = {
        "4/5/2011": "05-04-2011",
        "04/05/2011": "05-04-2011",
        "2/29/2008": "29-02-2008",
    }
    invalid = [
        "2/30/2011",
        "13/1/2011",
        "4/5/11",
        " 4/5/2011",
        "4/5/2011\n",
        "4/5/2011 0:00",
    ]
    invalid += ["001/1/2011", "1/1/+20111", "1/1/0000", "2011-04-05", "NULL", "", None]
    formatted_date = dates.format_date(dates.parse_date("value"))
    assert_maps(spark, formatted_date, valid | dict.fromkeys(invalid))


def test_parse_date_is_independent_of_session_time_zone(spark, configure):
    # Samoa skipped 30 December 2011, so that date does not exist in this time zone.
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    assert_maps(spark, dates.parse_date("value"), {"12/30/2011": date(2011, 12, 30)})


def test_strips_replacement_characters_at_any_position(spark):
    # Synthetic examples of corrupted text.
    cases = {
        "\ufffdLeft": "Left",
        " Le\ufffdft\ufffd ": " Left ",
        "\ufffd": "",
        None: None,
    }
    assert_maps(spark, text.strip_replacement_characters("value"), cases)


def test_is_null_like_ignores_case_but_does_not_trim(spark):
    null_like = dict.fromkeys([None, "", "NULL", "null", "N/A", "n/A"], True)
    not_null_like = dict.fromkeys(["NA", "NO Result", " ", "N/A "], False)
    assert_maps(spark, text.is_null_like("value"), null_like | not_null_like)


def test_parse_double_accepts_only_decimal_numbers(spark):
    valid = {" +1.5e2 ": 150.0, "-.5": -0.5, "7.": 7.0, "007": 7.0}
    invalid = dict.fromkeys(
        ["1d", "1f", "NaN", "Infinity", "0x1p3", ".", "1e", "\t1", "", None]
    )
    assert_maps(spark, numbers.parse_double("value"), valid | invalid)


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(1, 10**6)), max_size=50
    )
)
def test_ratios_are_rounded_half_up_exactly(spark, pairs):
    pairs = [(201, 200), (-201, 200), (0, 3), *pairs]
    amounts, counts = zip(*pairs, strict=True)
    actual = apply(
        spark, numbers.rounded_ratio("amount", "n"), amount=amounts, n=counts
    )
    exact = (Decimal(amount) / count for amount, count in pairs)
    assert actual == [
        float(ratio.quantize(Decimal("0.01"), ROUND_HALF_UP)) for ratio in exact
    ]


def test_format_percent_uses_plain_decimal_notation(spark):
    label = numbers.format_percent(numbers.rounded_percent("part", lit(10000)))
    assert apply(spark, label, part=range(10001)) == [
        f"{part / 100}%" for part in range(10001)
    ]


@pytest.mark.parametrize(
    ("sql_type", "good", "bad"),
    [
        (
            "int",
            {"+4": 4, "-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", "4.0", " 4", "4\n"],
        ),
        ("bigint", {"2147483648": 2**31}, [str(2**63), "NULL", "four", "+", ""]),
        ("decimal(20,0)", {"9" * 20: Decimal("9" * 20)}, ["1" + "0" * 20, "1e3"]),
        (
            "boolean",
            {"1": True, "0": False, "TRUE": True, "fAlSe": False},
            ["yes", "t", " 1", "2"],
        ),
        ("string", {"NULL": "NULL", " ": " "}, [""]),
    ],
)
def test_csv_cells_are_cast_strictly(spark, sql_type, good, bad):
    cast_expr = expr(csv_cells.cast_cell_sql("value", sql_type))
    assert_maps(spark, cast_expr, good | dict.fromkeys(bad))


@few_examples
@given(
    st.lists(
        st.lists(st.text('ab ,"\\é'), min_size=1, max_size=6), min_size=1, max_size=60
    )
)
def test_split_cells_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    lines = buffer.getvalue().splitlines()
    assert apply(spark, csv_cells.split_cells("line"), line=lines) == rows
    assert all(apply(spark, csv_cells.is_well_quoted("line"), line=lines))


def test_detects_malformed_quoting_in_short_and_long_lines(spark):
    long_line = ",".join(['"' + 'a""' * 5000 + '"'] * 3 + ['"b"'] * 20000)
    lines = ['a,"b', 'a"b,c', '"a"b,c', 'a, "b"', long_line + '"', long_line]
    assert apply(spark, csv_cells.is_well_quoted("line"), line=lines) == [False] * 5 + [
        True
    ]


@few_examples
@given(st.lists(st.tuples(INTS, INTS), max_size=50))
def test_ball_sort_key_preserves_order_and_round_trips(spark, balls):
    balls = sorted([(-(2**31), -(2**31)), (2**31 - 1, 2**31 - 1), *balls])
    over_ids, ball_ids = zip(*balls, strict=True)
    sort_keys = apply(
        spark, scoring.ball_sort_key(), over_id=over_ids, ball_id=ball_ids
    )
    assert sort_keys == sorted(sort_keys)
    assert (
        apply(spark, struct(*scoring.decode_ball_sort_key("order")), order=sort_keys)
        == balls
    )
