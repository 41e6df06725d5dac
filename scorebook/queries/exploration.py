"""Exploratory queries: row counts, spelling variants, missing values and cleaning rule previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    count_distinct,
    count_if,
    desc,
    length,
)

from scorebook.functions import numbers, scoring, text
from scorebook.functions.dates import format_date, parse_date
from scorebook.league.batting import individual_scores
from scorebook.league.cleaning import STYLE_COLUMNS, curate
from scorebook.operators.cells import cell_counts, value_counts
from scorebook.operators.frames import union_with_label, union_all
from scorebook.operators.profiling import column_profile
from scorebook.queries.raw_files import csv_string_scan
from scorebook.schemas import DELIVERY_KEY, MATCH_INFO, PLAYER, PLAYER_MATCH
from scorebook.sources.dataset import read_deliveries, read_league


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the five tables."""
    tables = read_league(spark, data_dir).named()
    return union_with_label(
        {name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()}
    )


def first_deliveries(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Preview the first ``count`` deliveries, ordered by delivery key with nulls last."""
    columns = [
        *DELIVERY_KEY,
        "striker",
        "bowler",
        "runs_scored",
        "extra_runs",
        "out_type",
    ]
    deliveries = read_deliveries(spark, data_dir).select(*columns)
    return deliveries.orderBy(*map(asc_nulls_last, columns)).limit(count)


def fixture_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, teams and venue of each match."""
    matches = read_league(spark, data_dir).matches
    return matches.select("match_id", "match_date", "team1", "team2", "venue_name")


def sides_fielded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each match row's home and away teams into a single column."""
    matches = read_league(spark, data_dir).matches
    return union_all(
        matches.selectExpr("match_id", f"{column} AS team_name")
        for column in ("team1", "team2")
    )


def names_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct spellings of each player's name, labelled by source table."""
    tables = read_league(spark, data_dir).named(PLAYER, PLAYER_MATCH)
    return union_with_label(
        {
            name: df.select("player_id", "player_name").distinct()
            for name, df in tables.items()
        }
    )


def name_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players by name length; a long tail indicates notes entered in the name field."""
    players = read_league(spark, data_dir).players
    by_length = players.groupBy(length("player_name").alias("name_length"))
    return by_length.agg(F.count("*").alias("players"))


def batting_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct batting hand values, including null."""
    return read_league(spark, data_dir).players.select("batting_hand").distinct()


def win_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches by win type, including null."""
    counts = value_counts(read_league(spark, data_dir).matches.select("win_type"))
    return counts.selectExpr("cell_value AS win_type", "frequency AS match_count")


def toss_choice_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct spelling of a toss decision with its normalised value."""
    spellings = read_league(spark, data_dir).matches.select("toss_name").distinct()
    return spellings.withColumn("decision", text.normalise_text("toss_name"))


def commonest_bowling_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent bowling style, possibly null, breaking ties by ascending value."""
    by_style = read_league(spark, data_dir).players.groupBy("bowling_skill")
    counts = by_style.agg(F.count("*").alias("players"))
    return counts.orderBy(desc("players"), "bowling_skill").limit(1)


def venue_name_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's lexicographic min and max venue name, to reveal spelling variants."""
    by_city = read_league(spark, data_dir).matches.groupBy("city_name")
    return by_city.agg(
        F.min("venue_name").alias("first_venue"),
        F.max("venue_name").alias("last_venue"),
    )


def deliveries_without_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries with a null season, which every per-season load skips."""
    return read_deliveries(spark, data_dir).filter("season IS NULL")


def players_without_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players whose bowling style is null or a null placeholder."""
    return read_league(spark, data_dir).players.filter(
        text.is_null_like("bowling_skill")
    )


def players_with_damaged_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players whose bowling style starts with the Unicode replacement character."""
    players = read_league(spark, data_dir).players
    return players.filter(text.starts_with_replacement_character("bowling_skill"))


def repaired_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw playing style with its frequency and curated value."""
    style_counts = value_counts(
        read_league(spark, data_dir).players.select(*STYLE_COLUMNS)
    )
    return style_counts.withColumn(
        "repaired", text.strip_replacement_characters("cell_value")
    )


def parsed_match_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's raw date string and parsed date."""
    dates = read_league(spark, data_dir).matches.select("match_id", "match_date")
    return dates.withColumn("played_on", parse_date("match_date"))


def reformatted_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's date of birth in raw and curated formats."""
    dates = read_league(spark, data_dir).players.select("player_id", "dob")
    return dates.withColumn("curated_dob", format_date(parse_date("dob")))


def players_with_real_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated players with date-typed birth dates, which sort chronologically."""
    return curate(read_league(spark, data_dir).players, PLAYER, typed_dates=True)


def team_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's distinct batting team labels, parsing numeric labels as team ids."""
    labels = (
        read_deliveries(spark, data_dir).select("season", "team_batting").distinct()
    )
    return labels.withColumn("team_id", numbers.parse_integer("team_batting"))


def season_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct matches, strikers and bowlers in each season's deliveries."""
    by_season = read_deliveries(spark, data_dir).groupBy("season")
    return by_season.agg(
        count_distinct("match_id").alias("match_count"),
        count_distinct("striker").alias("strikers"),
        count_distinct("bowler").alias("bowlers"),
    )


def season_ball_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, legal balls, dot balls and boundaries per season."""
    by_season = read_deliveries(spark, data_dir).groupBy("season")
    return by_season.agg(
        F.count("*").alias("deliveries"),
        count_if(scoring.is_legal_ball()).alias("legal_balls"),
        count_if(scoring.is_scoreless()).alias("dot_balls"),
        count_if(scoring.is_boundary()).alias("boundaries"),
    )


def dot_ball_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each season's deliveries with no runs or extras."""
    dot_pct = numbers.percent("dot_balls", "deliveries")
    return season_ball_counts(spark, data_dir).select(
        "season", dot_pct.alias("dot_pct")
    )


def boundary_share_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's boundary percentage as a formatted string."""
    label = numbers.format_percent(numbers.rounded_percent("boundaries", "deliveries"))
    return season_ball_counts(spark, data_dir).select(
        "season", label.alias("boundary_pct")
    )


def scoring_by_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean runs per delivery for each over number, ignoring null runs."""
    by_over = read_deliveries(spark, data_dir).groupBy("over_id")
    return by_over.agg(avg("runs_scored").alias("avg_runs_per_ball"))


def record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's highest individual score."""
    by_season = individual_scores(read_deliveries(spark, data_dir)).groupBy("season")
    return by_season.agg(F.max("score").alias("highest_score"))


def runs_per_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's career mean score, rounded to two decimal places."""
    by_batter = individual_scores(read_deliveries(spark, data_dir)).groupBy("player_id")
    return by_batter.agg(
        numbers.rounded_ratio(F.sum("score"), F.count("*")).alias("mean_score")
    )


def raw_win_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum and mean of numeric win margins per win type in the raw match files."""
    margin = numbers.parse_double("win_margin")
    by_win_type = csv_string_scan(spark, data_dir).groupBy("win_type")
    return by_win_type.agg(
        F.sum(margin).alias("total_margin"), avg(margin).alias("mean_margin")
    )


def raw_match_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the raw match files, read as strings."""
    return column_profile(
        cell_counts({MATCH_INFO.name: csv_string_scan(spark, data_dir)})
    )


def dominant_player_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player column's row count and most frequent value in a single aggregation."""
    profile = column_profile(cell_counts(read_league(spark, data_dir).named(PLAYER)))
    return profile.select(
        "attribute", "row_count", "top_value", "top_frequency", "top_pct"
    )
