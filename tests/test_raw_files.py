import gzip
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import size

from scorebook.operators.csv_lines import is_data_line
from scorebook.plans.quarantine import validate_deliveries, validate_lines
from scorebook.plans.season import run_season
from scorebook.schemas import CSV_LINES, TEAM
from scorebook.sources import csv_files, line_archive
from scorebook.sources.dataset import read_deliveries, read_lines
from scorebook.sources.lake import RAW
from tests.builders import frame, records, write_raw_zone
from tests.compare import assert_rows


def test_typed_read_tolerates_malformed_lines_without_corrupting_later_rows(
    spark, tmp_path
):
    # Synthetic malformed lines.
    lines = [
        b"a,b,c",
        b'1,2,"open',
        b"3,4,Reds",
        b"5,6,Blues" + b",x" * 30000,
        b"7,8,\xa0Greens",
    ]
    (tmp_path / "teams.csv").write_bytes(b"\r\n".join(lines))
    teams = csv_files.read_typed(spark, str(tmp_path), TEAM)
    assert teams.count() == 4
    rows_after_unclosed_quote = [
        (3, 4, "Reds"),
        (5, 6, "Blues"),
        (7, 8, "\ufffdGreens"),
    ]
    assert_rows(teams.filter("team_sk > 1"), rows_after_unclosed_quote)


def test_line_with_millions_of_fields_keeps_leading_fields(spark, lake):
    write_raw_zone(lake, {})
    path = lake.raw_path(TEAM)
    Path(path).write_text(
        f'a,b,c\n1,2,Reds{"," * 2**21}\n3,4,"Blues, The"{",x" * 2**21}\n'
    )
    string_rows = [("1", "2", "Reds"), ("3", "4", "Blues, The")]
    assert_rows(csv_files.read_by_header(spark, path), string_rows)
    assert_rows(csv_files.read_headerless(spark, path), [("a", "b", "c"), *string_rows])
    run_season(lake)
    assert_rows(lake.processed().teams, [(1, 2, "Reds"), (3, 4, "Blues, The")])


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "64"})
    first_file_rows = [(f"{number:03}", "Reds", None) for number in range(40)]
    body = "".join(f"{number},{name}\n" for number, name, _ in first_file_rows)
    (tmp_path / "one.csv").write_text(f"\ufeffID,Name\n{body}", encoding="utf-8")
    reordered_csv = b'\nname,id,town\n"Blues, The",NULL,Port\n'
    (tmp_path / "two.csv.gz").write_bytes(gzip.compress(reordered_csv))
    df = csv_files.read_by_header(spark, str(tmp_path))
    assert df.columns == ["ID", "Name", "town"]
    assert_rows(df, [*first_file_rows, ("NULL", "Blues, The", "Port")])


def test_headerless_read_infers_column_count_from_first_line(spark, tmp_path):
    (tmp_path / "teams.csv").write_text("id,name\n1\n2,Blues,surplus\n")
    df = csv_files.read_headerless(spark, (tmp_path / "teams.csv").as_uri())
    assert df.columns == ["_c0", "_c1"]
    assert_rows(df, [("id", "name"), ("1", None), ("2", "Blues")])


def test_archived_lines_are_numbered_across_file_splits(lake, configure):
    configure({"spark.sql.files.maxPartitionBytes": "64"})
    raw_lines = ["header", "", *(f"line {number}" for number in range(50))]
    for name in ("Team.csv", "Player.csv/2008/part.csv"):
        path = Path(lake.path(RAW, name))
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(raw_lines))
    assert_rows(
        line_archive.read_raw_zone_lines(lake).select(
            "file_kind", "line_no", "line_text"
        ),
        [
            (kind, *line)
            for kind in ("Team", "Player")
            for line in enumerate(raw_lines, start=1)
        ],
    )


def test_line_is_rejected_with_first_applicable_reason(spark, lake):
    reasons = {
        'x,"2': ("bad_quoting", None),
        "x,2": ("too_few_cells", None),
        "x,2,Reds,": ("too_many_cells", None),
        "x,y,Reds": ("bad_value", "team_sk"),
        "NULL,null,Reds": ("bad_value", "team_id"),
    }
    raw_lines = ["header", *reasons, '"+1",NULL,"Reds, ""The"""', "  "]
    rows = records("line_no line_text", *enumerate(raw_lines, start=1))
    lines = frame(spark, CSV_LINES, [{"file_kind": "Team", **row} for row in rows])
    validation = validate_lines(lake, lines)
    assert_rows(validation.accepted["team"], [(1, None, 'Reds, "The"')])
    assert_rows(
        validation.quarantine.select("line_text", "reason", "column_name"),
        [(text, *reason) for text, reason in reasons.items()],
    )


def test_every_data_line_is_accepted_or_rejected_once(spark, lake, odd_data):
    lines = read_lines(spark, odd_data)
    validation = validate_lines(lake, lines)
    accepted_count = sum(df.count() for df in validation.accepted.values())
    input_count = lines.filter(is_data_line()).count()
    assert accepted_count + validation.quarantine.count() == input_count


def test_every_delivery_is_accepted_or_quarantined_once(spark, lake, odd_data):
    deliveries = read_deliveries(spark, odd_data)
    validation = validate_deliveries(lake, deliveries)
    accepted_df = validation.accepted["ball_by_ball"]
    quarantine_df = validation.quarantine
    assert_rows(accepted_df.union(quarantine_df.drop("broken_rules")), deliveries)
    assert quarantine_df.agg(F.min(size("broken_rules"))).first()[0] == 1
