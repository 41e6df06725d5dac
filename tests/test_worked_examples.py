"""Test queries on small synthetic datasets against hand-calculated expected results."""

from datetime import date

import pytest

from scorebook.queries import (
    analytics,
    audits,
    curation,
    derived_tables,
    exploration,
    models,
    profiles,
    raw_files,
    report_steps,
)
from scorebook.schemas import (
    BALL_BY_BALL,
    BALL_CORRECTIONS,
    CSV_LINES,
    MATCH_INFO,
    PLAYER,
    PLAYER_MATCH,
    TEAM,
)
from tests.builders import records, write_dataset
from tests.compare import assert_rows, collect_rows
from tests.golden_season import TABLES

# A four, a wide, a dot ball with a wicket, a six, null runs, and a delivery with a null match_id.
INNINGS = {
    BALL_BY_BALL: records(
        "match_id innings_no over_id ball_id striker non_striker bowler runs_scored extra_runs "
        "wides bowler_extras player_out bowler_wicket season",
        (1, 1, 1, 1, 2, 1, 9, 4, 0, 0, 0, None, False, 2008),
        (1, 1, 1, 2, 2, 1, 9, 0, 1, 1, 1, None, False, 2008),
        (1, 1, 1, 3, 2, 1, 9, 0, 0, 0, 0, 2, True, 2008),
        (1, 1, 2, 1, 1, 3, 8, 6, None, None, None, None, None, 2008),
        (1, 1, 2, 2, 1, 3, 8, None, 0, 0, 0, None, False, 2008),
        (None, 1, 1, 1, 1, 3, 8, 1, 0, 0, 0, None, False, 2008),
    )
}

# Match 1 is duplicated, match 3 has a null season, and match 4 and player 8 have no parent rows.
UNMATCHED_TABLES = {
    PLAYER: records("player_id", (7,)),
    MATCH_INFO: records(
        "match_id season_year venue_name",
        (1, 2008, "North"),
        (1, 2008, "South"),
        (2, 2008, "North"),
        (3, None, "North"),
    ),
    PLAYER_MATCH: records(
        "player_match_sk match_id player_id season_year",
        (1, 1, 7, 2008),
        (2, 2, 8, 2008),
        (-1, 2, 7, 2008),
        (3, 2, 9, 2010),
    ),
    BALL_BY_BALL: records(
        "match_id season striker runs_scored",
        (1, 2008, 7, 6),
        (1, 2009, 7, 1),
        (2, 2008, 7, 1),
        (2, 2008, 8, 2),
        (2, None, 8, 1),
        (3, 2008, 7, 1),
        (3, 2008, 7, 1),
        (4, 2008, 7, 1),
        (None, 2008, 7, 1),
    ),
}


@pytest.fixture
def run(spark, tmp_path_factory):
    return lambda query, tables: query(
        spark, write_dataset(tmp_path_factory.mktemp("t"), tables)
    )


def test_batting_scorecards(run):
    expected = [
        (1, 1, 1, 6, 2, 0, 1, False, 300.0),
        (1, 1, 2, 4, 2, 1, 0, True, 200.0),
        (1, 1, 3, 0, 0, 0, 0, False, None),
    ]
    assert_rows(run(analytics.batting_scorecards, INNINGS), expected)


def test_bowling_scorecards(run):
    maiden = [{"match_id": 1, "innings_no": 1, "over_id": 3, "bowler": 9}] * 6
    actual_df = run(
        analytics.bowling_scorecards, {BALL_BY_BALL: INNINGS[BALL_BY_BALL] + maiden}
    )
    assert_rows(actual_df, [(1, 1, 8, 2, 6, 0, 0, 18.0), (1, 1, 9, 8, 5, 1, 1, 3.75)])


def test_partnerships(run):
    expected = [(1, 1, 1, 1, 2, 3, 5, 0, 4), (1, 1, 2, 1, 3, 2, 6, 6, 0)]
    assert_rows(run(analytics.partnerships, INNINGS), expected)


def test_dot_balls_exclude_wides(run):
    assert_rows(run(exploration.season_ball_counts, INNINGS), [(2008, 6, 5, 1, 2)])
    assert_rows(run(exploration.dot_ball_shares, INNINGS), [(2008, 100 / 6)])


def test_first_deliveries_sorted_in_bowling_order_with_null_keys_last(run):
    actual_df = run(
        exploration.first_deliveries, {BALL_BY_BALL: INNINGS[BALL_BY_BALL][::-1]}
    )
    assert [row.runs_scored for row in actual_df.collect()] == [4, 0, 0, 6, None, 1]


def test_top_scorers_sorted_by_season_then_runs(run):
    expected = [("Ash", 2008, 9), ("Bo", 2008, 8), ("Cy", 2008, 1), ("Ash", 2009, 6)]
    assert (
        collect_rows(run(report_steps.top_scorers_of_every_season, TABLES)) == expected
    )


def test_venues_sorted_by_mean_score_then_season_and_name(run):
    scores = [
        ("C", 9, 2009),
        ("B", 5, 2008),
        ("D", 5, 2008),
        ("A", 5, 2009),
        ("A", 1, 2008),
    ]
    rows = [(match_id, *scores[match_id]) for match_id in (4, 2, 3, 0, 1)]
    tables = {
        MATCH_INFO: records("match_id venue_name win_margin season_year", *rows),
        BALL_BY_BALL: records("match_id out_type runs_scored season", *rows),
    }
    expected = [(venue, runs, runs, season) for venue, runs, season in scores]
    assert collect_rows(run(report_steps.highest_scoring_venues, tables)) == expected


def test_season_match_scores_exclude_unmatched_deliveries(run):
    assert_rows(
        run(report_steps.season_match_scores, UNMATCHED_TABLES), [(2008, 5.0, 6)]
    )


def test_season_label_audit(run):
    expected = [
        ("ball_by_ball", 2008, 2009, 1, 1),
        ("ball_by_ball", 2008, None, 1, 1),
        ("ball_by_ball", None, 2008, 1, 2),
        ("player_match", 2008, 2010, 1, 1),
    ]
    assert_rows(run(audits.season_label_audit, UNMATCHED_TABLES), expected)


def test_referential_integrity_audit(run):
    expected = [
        ("ball_to_match", 9, 1, 1, 2, 9),
        ("ball_to_striker", 9, 1, 4, 0, 4),
        ("ball_to_bowler", 9, 9, 0, 0, 0),
        ("appearance_to_player", 3, 0, 2, 0, 1),
        ("appearance_to_match", 3, 0, 0, 1, 4),
    ]
    assert_rows(run(audits.orphan_audit, UNMATCHED_TABLES), expected)


def test_report_run_reconciliation(run):
    expected = [(2008, 13, 4, 1, 2, 6, 12), (2009, 1, 1, 0, 0, 0, 0)]
    assert_rows(run(audits.report_run_reconciliation, UNMATCHED_TABLES), expected)


def test_batting_form(run):
    scores = [(10 - day, f"1/{day}/2008", 7, day) for day in range(1, 7)]
    rows = records(
        "match_id match_date striker runs_scored", *scores, (1, "2/30/2008", 7, 50)
    )
    actual_df = run(analytics.batting_form, {BALL_BY_BALL: rows}).filter(
        "match_no IN (2, 6, 7)"
    )
    expected = [
        (7, 8, date(2008, 1, 2), 2, 2, 3, 1.5),
        (7, 4, date(2008, 1, 6), 6, 6, 21, 4.0),
    ]
    assert_rows(actual_df, expected)


def test_standings_and_head_to_head(run):
    matches = [
        (1, "A", "B", "A"),
        (1, "A", "B", "A"),
        (2, "B", "A", "B"),
        (3, "C", "D", None),
    ]
    tables = {
        TEAM: records("team_sk team_name", (1, "A"), (2, "B")),
        MATCH_INFO: records(
            "season_year match_id team1 team2 match_winner",
            *((2008, *row) for row in matches),
        ),
        BALL_BY_BALL: records(
            "season innings_no battingteam_sk bowlingteam_sk runs_scored",
            (2008, 1, 1, 2, 1),
            (2008, 2, 2, 1, 2),
            (2008, 3, 1, 2, 6),
        ),
    }
    expected_standings = [
        (2008, "B", 1, 2, 1, 1, 0, 2, 6.0),
        (2008, "A", 2, 2, 1, 1, 0, 2, -6.0),
        (2008, "C", 3, 1, 0, 0, 1, 1, None),
        (2008, "D", 4, 1, 0, 0, 1, 1, None),
    ]
    assert_rows(run(analytics.season_standings, tables), expected_standings)
    matchups = [
        ("A", "B", 2, 1, 1),
        ("B", "A", 2, 1, 1),
        ("C", "D", 1, 0, 0),
        ("D", "C", 1, 0, 0),
    ]
    assert_rows(run(analytics.head_to_head, tables).drop("season_year"), matchups)


def test_player_team_history(run):
    teams = [
        (5, 1, "A"),
        (5, 2, "A"),
        (5, 3, "B"),
        (-1, 3, "C"),
        (5, 4, "A"),
        (5, 9, "D"),
    ]
    tables = {
        MATCH_INFO: records(
            "match_id match_date", *((day, f"1/{day}/2008") for day in range(5))
        ),
        PLAYER_MATCH: records(
            "player_id player_match_sk match_id player_team",
            *((7, *row) for row in teams),
        ),
    }
    expected = [
        (7, 1, "A", date(2008, 1, 1), date(2008, 1, 3), 2),
        (7, 2, "B", date(2008, 1, 3), date(2008, 1, 4), 1),
        (7, 3, "A", date(2008, 1, 4), None, 1),
    ]
    assert_rows(run(analytics.player_team_history, tables), expected)


def test_player_identity_clusters(run):
    players = [
        (1, "Ash", "1/2/1990"),
        (2, " ASH", "01/02/1990"),
        (3, "A. Lee", "1/2/1990"),
    ]
    players += [(4, "Ash", "2/1/1990"), (5, "n/a", "1/2/1990"), (6, "N/A", "1/2/1990")]
    tables = {
        PLAYER: records("player_id player_name dob", *players),
        PLAYER_MATCH: records(
            "player_match_sk player_id player_name dob", (1, 2, *players[2][1:])
        ),
    }
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]
    assert_rows(run(analytics.player_identity_clusters, tables), expected)


def test_expected_remaining_runs_aggregates_across_matches_at_each_step(run):
    overs = [
        (1, 1, 4, None),
        (1, 2, 6, None),
        (2, 1, 0, 7),
        (2, 2, 1, None),
        (3, 2, 2, None),
    ]
    rows = records(
        "innings_no match_id over_id runs_scored player_out", *((1, *o) for o in overs)
    )
    actual_df = run(models.expected_remaining_runs, {BALL_BY_BALL: rows})
    assert_rows(actual_df, [(1, 0, 2, 4.5), (2, 0, 2, 4.0), (2, 1, 1, 1.0)])


def test_season_drift(run):
    labels = [
        (2008, "1"),
        (2008, None),
        (2010, "1"),
        *[(2010, "Reds")] * 3,
        (None, "2"),
    ]
    actual_df = run(
        profiles.season_drift, {BALL_BY_BALL: records("season team_batting", *labels)}
    )
    assert_rows(
        actual_df.filter("distance > 0"), [("team_batting", 2010, 2008, 0.75, 1, 1)]
    )


def test_column_dependencies(run):
    rows = records("player_id dob", (1, "a"), (1, "a"), (1, None), (None, "b"))
    actual_df = run(profiles.column_dependencies, {PLAYER_MATCH: rows})
    actual_df = actual_df.filter("dependent = 'dob' AND determinant LIKE '%_id'")
    assert_rows(
        actual_df, [("player_id", "dob", 1, 1, 0.75), ("match_id", "dob", 2, 1, 0.5)]
    )


def test_csv_cast_loss_audit(run):
    lines = ["a,b,c", "+1,3000000000,x", "4.0,NULL", " 4,,x,surplus", " "]
    rows = records(
        "file_kind line_no line_text", *(("Team", *row) for row in enumerate(lines, 1))
    )
    actual_df = run(raw_files.csv_cast_loss_audit, {CSV_LINES: rows}).filter(
        "given_cells > 0"
    )
    assert_rows(actual_df, [("team", "team_sk", 3, 2, 2), ("team", "team_id", 1, 1, 0)])


def test_resolve_team_ids(run):
    team_labels = [("Reds", "reds"), (" +9 ", "5"), (None, "4.0")]
    tables = {
        TEAM: records(
            "team_id team_name", (4, "Reds"), (2, "Reds"), (3, "5"), (6, None)
        ),
        BALL_BY_BALL: records("team_batting team_bowling", *team_labels),
    }
    actual_df = run(curation.resolve_team_ids, tables).select(
        "team_batting", "team_bowling"
    )
    assert_rows(actual_df, [(2, None), (9, 3), (None, None)])


def test_date_parsing_audit(run):
    raw_dates = ["12/1/1999", "2/29/2000", "2/29/2001", "n/A", None, " 1/1/2000"]
    actual_df = run(audits.date_parse_audit, {PLAYER: records("dob", *zip(raw_dates))})
    expected = ("player", "dob", 2, 1, 2, 1, date(1999, 12, 1), date(2000, 2, 29))
    assert_rows(actual_df.filter("table_name = 'player'"), [expected])


def test_appearance_conflicts(run):
    rows = [
        (1, 1, "�Ash"),
        (2, 1, "ash"),
        (2, 1, "ash"),
        (3, 1, None),
        (-1, 1, "X"),
        (4, 2, "Y"),
    ]
    tables = {
        PLAYER: records("player_id player_name", (1, "Ash")),
        PLAYER_MATCH: records("player_match_sk player_id player_name", *rows),
    }
    expected = [(1, "player_name", "ash", 2), (1, "player_name", None, 1)]
    assert_rows(run(audits.appearance_conflicts, tables), expected)


def test_delivery_rule_check(run):
    base_rows = INNINGS[BALL_BY_BALL]
    invalid_row = base_rows[1] | {
        "over_id": 21,
        "runs_scored": 8,
        "wides": None,
        "striker": 1,
    }
    rows = [*base_rows, invalid_row, invalid_row, base_rows[2] | {"player_out": None}]
    expected = [
        (None, 1, 1, 1, "missing_key", 1),
        (1, 1, 1, 3, "wicket_without_batter", 1),
    ]
    for rule in ("over_range", "runs_range", "extras_sum", "same_batter"):
        expected.append((1, 1, 21, 2, rule, 2))
    assert_rows(run(audits.delivery_rule_check, {BALL_BY_BALL: rows}), expected)


def test_incomplete_overs_excludes_short_final_over(run):
    assert_rows(run(audits.incomplete_overs, INNINGS), [(1, 1, 1, 3, 0, 2, False)])


def test_dismissal_flags_and_fielding_records(run):
    dismissals = [
        ("Caught", True),
        ("caught", None),
        ("caught", False),
        ("bowled", True),
    ]
    dismissals += [("NULL", True), ("caught and bowled", False), ("stumped", False)]
    rows = records(
        "season player_out bowler fielders out_type caught",
        *((2008, 1, 8, 9, *dismissal) for dismissal in dismissals),
    )
    tables = {BALL_BY_BALL: rows, PLAYER: records("player_id player_name", (9, "Di"))}
    flags_df = run(audits.dismissal_flag_audit, tables)
    assert_rows(flags_df.filter("flag = 'caught'"), [("caught", 3, 1, 1, 1, 1)])
    expected = [(2008, 8, None, 1, 0, 0), (2008, 9, "Di", 4, 1, 0)]
    assert_rows(run(analytics.fielding_records, tables), expected)


def test_repair_deliveries(run):
    appearances = [(10, 1, 7), (10, 1, 7), (11, 1, 8), (11, 1, 9), (-1, 1, 4)]
    appearances += [(12, 1, 5), (12, 2, 6)]
    cases = {
        (None, 10, None, 2009): (1, 7, 2008, 3),
        (1, 10, 3, 2008): (1, 7, 2008, 1),
        (1, 11, 3, 2008): (1, 3, 2008, 0),
        (1, -1, None, None): (1, None, 2008, 1),
        (None, 12, None, 2008): (None, None, 2008, 0),
        (2, 12, None, 2008): (2, 6, 2008, 1),
        (2, 10, 3, 2009): (2, 3, 2009, 0),
    }
    tables = {
        PLAYER_MATCH: records("player_match_sk match_id player_id", *appearances),
        BALL_BY_BALL: records("match_id striker_match_sk striker season", *cases),
    }
    actual_df = run(derived_tables.repair_deliveries, tables)
    assert_rows(
        actual_df.select("match_id", "striker", "season", "repaired_cells"),
        cases.values(),
    )


def test_result_audit(run):
    columns = (
        "over_id ball_id match_id innings_no battingteam_sk runs_scored player_out"
    )
    balls = [(1, 1, 1, 6, None), (1, 1, 1, 6, None), (1, 2, 2, 4, None)]
    balls += [(2, 1, 1, 6, None), (2, 2, 2, 4, 7)]
    balls += [
        (3, 1, 1, 1, None),
        (3, 2, 2, 1, None),
        (3, 3, 2, 2, None),
        (3, 4, 1, 1, None),
    ]
    results = [(1, "reds ", 2), (1, "Reds", 8), (2, "Reds", 2), (3, "Blues", None)]
    results += [(4, "Reds", 1), (4, "NULL", None)]
    tables = {
        TEAM: records("team_sk team_name", (1, "Reds"), (2, "Blues")),
        MATCH_INFO: records("match_id match_winner win_margin", *results),
        BALL_BY_BALL: records(columns, *((1, 1, *ball) for ball in balls)),
        BALL_CORRECTIONS: records(columns, (1, 1, 2, 1, 1, 3, None)),
    }
    derived = [(6, 4, "Reds", 2, "agrees"), (6, 4, "Reds", 2, "margin_differs")]
    derived += [(3, 4, "Blues", 9, "winner_differs"), (1, 1, "Blues", None, "agrees")]
    derived += [
        (None, None, None, None, "undecided"),
        (None, None, None, None, "no_result"),
    ]
    assert_rows(
        run(audits.result_audit, tables), [a + b for a, b in zip(results, derived)]
    )
