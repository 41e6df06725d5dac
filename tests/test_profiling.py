import json
import math
from collections import Counter

import pytest

from scorebook.operators import cells, distributions, profiling, quality
from scorebook.operators.profile_report import profile_report
from scorebook.plans.inspection import store_profiles
from scorebook.queries import profiles
from scorebook.queries.profiles_sql import TABLE_OVERVIEW_SQL
from scorebook.runtime.session import BROADCAST_BYTES
from scorebook.sources.lake import QUALITY
from tests.builders import data_files
from tests.compare import assert_rows, fetch


@pytest.fixture(scope="module")
def texts(spark):
    rows = [("10", None, "y"), ("9", None, "x"), ("9", "N/A", "y"), (None, "spin", "x")]
    return {"t": spark.createDataFrame(rows, "a string, b string, c string")}


@pytest.fixture(scope="module")
def awkward(spark):
    """A table with edge-case column names and types not found in the league tables."""
    df = spark.sql(
        "VALUES (1.5D, DATE'2011-04-05', 'x', 1Y, true), (1.5D, NULL, '', 2Y, NULL)"
    )
    return {"it's": df.union(df).toDF("a.b", "`day`", "count", "slot", "it's")}


def profile_values(spark, *values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return profiling.column_profile(cells.cell_counts({"t": df})).first()


def test_column_profile_matches_expected_values(texts):
    assert_rows(
        profiling.column_profile(cells.cell_counts(texts)),
        [
            ("t", "a", 4, 2, 50.0, 1, 25.0, "10", "9", 9.33, 28.0, 1.0, "9", 2, 50.0),
            (
                "t",
                "b",
                4,
                2,
                50.0,
                2,
                50.0,
                "N/A",
                "spin",
                None,
                None,
                1.75,
                None,
                2,
                50.0,
            ),
            ("t", "c", 4, 2, 50.0, 0, 0.0, "x", "y", None, None, 1.0, "x", 2, 50.0),
        ],
    )


def test_null_audit_matches_expected_counts(texts):
    assert_rows(
        quality.null_audit(texts), [("t", "a", 1), ("t", "b", 3), ("t", "c", 0)]
    )
    assert_rows(
        quality.null_audit(texts, ["x"]), [("t", "a", 1), ("t", "b", 2), ("t", "c", 2)]
    )


@pytest.mark.parametrize(
    ("values", "total", "mean"),
    [
        (["1.005"], 1.005, 1.01),
        (["-1.005", "word"], -1.005, -1.01),
        (["9" * 20, "-" + "9" * 20, "1"], 1.0, 0.33),
        (["1e24", "3", "-1e24"], 3.0, 1.0),
        (["1e26", "3", "-1e26"], 3.0, 1.0),
        (["1e24", "3", "-1e24", "1e-9"], 3.000000001, 0.75),
        (["1e-9", "3e-9"], 4e-9, 0.0),
        (["1e-999999999", "0e-999999999"], 0.0, 0.0),
        (["1e300", "1e300"], 2e300, 1e300),
        (["1e999"], math.inf, math.inf),
    ],
)
def test_sum_and_mean_of_extreme_numeric_strings(spark, values, total, mean):
    profile = profile_values(spark, *values)
    assert (profile.sum_value, profile.avg_value) == (pytest.approx(total, abs=0), mean)


def test_duplicate_key_is_not_counted_as_duplicate_row(spark):
    tables = {"t": spark.sql("VALUES (1, 'a'), (1, 'b') AS t(id, name)")}
    assert_rows(quality.duplicate_check(tables), [("t", 2, 2, "No Duplicates Found")])
    key_check_df = quality.duplicate_key_check(tables, {"t": ["id"]})
    assert_rows(key_check_df, [("t", 2, 1, "Duplicates Found")])


@pytest.mark.parametrize("broadcast_bytes", ["-1", "4096"])
def test_summary_handles_null_keys_duplicates_and_empty_table(
    spark, configure, broadcast_bytes
):
    configure({BROADCAST_BYTES: broadcast_bytes})
    # The first two keys are distinct, but their hashes collide.
    clean_rows = [(1, None, "x"), (None, 1, "x"), (None, None, None), (2, 2, "N/A")]
    table_rows = {
        "empty": [],
        "clean": clean_rows,
        "keys": [*clean_rows, (None, None, "")],
        "rows": [*clean_rows, (None, None, ""), (None, None, None), (None, None, None)],
    }
    schema = "a int, b int, text string"
    tables = {
        name: spark.createDataFrame(rows, schema) for name, rows in table_rows.items()
    }
    keys = dict.fromkeys(tables, ["b", "a"])
    summary = quality.quality_summary(tables, keys, cells.cell_counts(tables))
    duplicates = quality.DUPLICATES_FOUND
    no_duplicates = quality.NO_DUPLICATES_FOUND
    assert_rows(
        summary.filter("column_name = 'text'"),
        [
            ("empty", "text", 0, 0, 0, 0, 0, no_duplicates, no_duplicates),
            ("clean", "text", 2, 3, 4, 4, 4, no_duplicates, no_duplicates),
            ("keys", "text", 3, 4, 5, 5, 4, no_duplicates, duplicates),
            ("rows", "text", 5, 4, 7, 5, 4, duplicates, duplicates),
        ],
    )


def test_truncated_domain_keeps_null_and_first_values_in_lexicographic_order(spark):
    numbers = spark.range(1200).selectExpr("nullif(id, 0) AS number")
    domain = profiling.column_domains(cells.cell_counts({"t": numbers}))
    expected_values = [None, *sorted(str(number) for number in range(1, 1200))[:999]]
    assert_rows(domain, [("t", "number", value, 1200) for value in expected_values])


def test_operators_accept_any_flat_schema(awkward):
    (df,) = awkward.values()
    values = [
        ["1.5", "1.5"],
        ["2011-04-05", None],
        ["x", ""],
        ["1", "2"],
        ["true", None],
    ]
    counts = Counter(
        (name, cell) for name, pair in zip(df.columns, values) for cell in pair
    )
    assert_rows(
        cells.value_counts(df), [(*cell, 2 * count) for cell, count in counts.items()]
    )
    assert_rows(profiling.table_overview(awkward), [("it's", 4, 5, 4, 20.0, 2, 50.0)])
    assert_rows(quality.duplicate_check(awkward), [("it's", 4, 2, "Duplicates Found")])
    assert_rows(
        quality.duplicate_key_check(awkward, {"it's": ["a.b", "`day`"]}),
        [("it's", 4, 2, "Duplicates Found")],
    )
    assert_rows(
        quality.null_audit(awkward), zip(["it's"] * 5, df.columns, [0, 2, 2, 0, 2])
    )
    assert_rows(quality.corrupt_text_scan(awkward), [])
    assert distributions.functional_dependencies(df, ["a.b"]).count() == 4
    assert distributions.compute_drift(df, "slot").count() == 4


def test_corrupt_text_scan_is_empty_without_string_columns(spark):
    assert_rows(quality.corrupt_text_scan({"t": spark.range(3)}), [])


def test_store_profiles_overwrites_previous_run(lake, texts):
    store_profiles(lake, {"old": texts["t"], "older": texts["t"]})
    assert store_profiles(lake, texts).count() == 3
    partitions = {
        file.parent.name for file in data_files(lake.path(QUALITY, "profiles"))
    }
    assert partitions == {"table_name=t"}


def test_profile_report_includes_all_sections(awkward):
    rows = profile_report(awkward, top=1).collect()
    metrics = {
        (row.section, row.column_name, row.item_no, row.metric): row.value
        for row in rows
    }
    assert len(metrics) == len(rows)
    assert metrics["overview", None, None, "duplicate_rows"] == "2"
    assert metrics["overview", None, None, "missing_pct"] == "20.0"
    assert metrics["schema", "`day`", None, "data_type"] == "date"
    assert metrics["column", "slot", None, "avg_value"] == "1.5"
    assert metrics["frequent_value", "a.b", 1, "share_pct"] == "100.0"
    assert metrics["warning", "a.b", 1, "alert"] == "constant"
    assert json.loads(metrics["sample_row", None, 1, "row"])["a.b"] == 1.5
    assert json.loads(metrics["duplicate_row", None, 1, "row"])["count"] == "x"
    assert metrics["duplicate_row", None, 1, "copies"] == "2"


@pytest.mark.parametrize("data", ["odd_data", "empty_data"])
def test_profile_report_matches_table_overview(spark, request, data):
    data_dir = request.getfixturevalue(data)
    metrics = ("row_count", "column_count", "missing_cells", "duplicate_rows")
    overview = profiles.profile_report(spark, data_dir).filter("section = 'overview'")
    actual = overview.filter(f"metric IN {metrics}").selectExpr(
        "table_name", "metric", "int(value)"
    )
    expected_sql = (
        f"SELECT table_name, {', '.join(metrics)} FROM ({TABLE_OVERVIEW_SQL})"
    )
    assert_rows(
        actual, fetch(data_dir, f"UNPIVOT ({expected_sql}) ON {', '.join(metrics)}")
    )
