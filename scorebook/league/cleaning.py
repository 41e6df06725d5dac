"""Raw-to-curated transformations and optional additional cleaning steps."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from scorebook.functions.dates import format_date, parse_date
from scorebook.functions.numbers import parse_integer
from scorebook.functions.text import nullify, strip_replacement_characters
from scorebook.operators.joins import lookup_join
from scorebook.schemas import BALL_BY_BALL, MATCH_INFO, PLAYER, PLAYER_MATCH, TableSpec
from scorebook.tables import League

# Surrogate key of a placeholder appearance, which refers to no real player.
PLACEHOLDER_KEY = -1

# Each table's date column, and the columns that arrive with decoding errors.
DATE_COLUMNS = {
    PLAYER: "dob",
    MATCH_INFO: "match_date",
    PLAYER_MATCH: "dob",
    BALL_BY_BALL: "match_date",
}
STYLE_COLUMNS = ("batting_hand", "bowling_skill")

_TEAM_COLUMNS = ("team_batting", "team_bowling")

# Columns marked as unused, in schema order. The powerplay report does read bowler_wicket.
UNUSED_COLUMNS = {
    MATCH_INFO: ("win_type",),
    PLAYER_MATCH: (
        "playermatch_key",
        "is_manofthematch",
        "isplayers_team_won",
        "batting_status",
        "bowling_status",
    ),
    BALL_BY_BALL: (
        "caught",
        "bowled",
        "run_out",
        "lbw",
        "retired_hurt",
        "stumped",
        "caught_and_bowled",
        "hit_wicket",
        "obstructingfeild",
        "bowler_wicket",
        "keeper_catch",
    ),
}


@dataclasses.dataclass(frozen=True)
class Cleaning:
    """Optional cleaning steps for a season run. None of them affects row counts or reports."""

    null_placeholders: bool = False
    team_ids: bool = False
    drop_unused: bool = False
    typed_dates: bool = False

    def layout(self, spec: TableSpec) -> TableSpec:
        """Return the table spec with the output schema of the enabled steps."""
        columns = dict(spec.columns)
        if self.typed_dates and spec in DATE_COLUMNS:
            columns[DATE_COLUMNS[spec]] = "date"
        if self.team_ids and spec == BALL_BY_BALL:
            columns.update(dict.fromkeys(_TEAM_COLUMNS, "bigint"))
        if self.drop_unused:
            for name in set(UNUSED_COLUMNS.get(spec, ())) - {"bowler_wicket"}:
                del columns[name]
        return dataclasses.replace(spec, columns=columns)

    def apply(self, raw: League, spec: TableSpec) -> DataFrame:
        """Curate one table from ``raw`` and apply the enabled steps."""
        df = curate(raw.table(spec), spec, typed_dates=self.typed_dates)
        if self.null_placeholders and spec == PLAYER:
            df = nullify_placeholders(df)
        if self.team_ids and spec == BALL_BY_BALL:
            df = resolve_team_ids(df, raw.teams)
        return df.selectExpr(*self.layout(spec).names)


def curate(df: DataFrame, spec: TableSpec, *, typed_dates: bool = False) -> DataFrame:
    """Clean one raw table. Invalid values never raise, and duplicate rows are kept.

    Drops placeholder appearances, strips U+FFFD from the style columns, and formats dates as
    dd-MM-yyyy strings, or null if invalid. ``typed_dates`` uses the date type instead, which
    unlike the strings sorts chronologically.
    """
    if spec == PLAYER_MATCH:
        df = filter_valid_appearances(df)
    cleaned_columns = {
        name: strip_replacement_characters(name)
        for name in STYLE_COLUMNS
        if name in spec.columns
    }
    if spec in DATE_COLUMNS:
        parsed_date = parse_date(DATE_COLUMNS[spec])
        cleaned_columns[DATE_COLUMNS[spec]] = (
            parsed_date if typed_dates else format_date(parsed_date)
        )
    return df.withColumns(cleaned_columns)


def filter_valid_appearances(appearances: DataFrame) -> DataFrame:
    """Return the appearances whose surrogate key is neither the placeholder nor null."""
    return appearances.filter(col("player_match_sk") != PLACEHOLDER_KEY)


def nullify_placeholders(
    df: DataFrame,
    columns: Sequence[str] = ("bowling_skill",),
    tokens: Sequence[str] = ("n/a",),
) -> DataFrame:
    """Strip U+FFFD from ``columns``, then set values matching the lower-case ``tokens`` to null."""
    return df.withColumns(
        {name: nullify(strip_replacement_characters(name), tokens) for name in columns}
    )


def drop_unused_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.drop(*UNUSED_COLUMNS.get(spec, ()))


def resolve_team_ids(deliveries: DataFrame, teams: DataFrame) -> DataFrame:
    """Resolve team_batting and team_bowling to ids, whether they contain a name or an id.

    A name shared by several teams resolves to the smallest of their ids.
    """
    team_lookup = teams.groupBy("team_name").agg(F.min("team_id"))

    def resolve_id(column: str) -> Column:
        return coalesce(f"{column}_id", parse_integer(column))

    return (
        lookup_join(
            deliveries,
            *(team_lookup.toDF(column, f"{column}_id") for column in _TEAM_COLUMNS),
        )
        .withColumns({column: resolve_id(column) for column in _TEAM_COLUMNS})
        .selectExpr(*deliveries.columns)
    )
