"""Names, column types, natural keys and partitioning of the league's tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TableSpec:
    """The schema, key and partitioning of a table.

    ``columns`` maps names to SQL types in stored order. ``key`` is the natural key, which raw
    data may violate. ``season_column`` is the partition column, and ``file_kind`` names the
    source CSV export.
    """

    name: str
    columns: Mapping[str, str] = field(hash=False)
    key: tuple[str, ...] = ()
    season_column: str | None = None
    file_kind: str | None = None

    @classmethod
    def like(
        cls, name: str, df: DataFrame, season_column: str | None = None
    ) -> TableSpec:
        """Build a spec from the schema of ``df``."""
        return cls(name, dict(df.dtypes), season_column=season_column)

    @property
    def names(self) -> list[str]:
        return list(self.columns)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )


# The columns of the five CSV exports, in file order and with the source spellings preserved.
TEAM = TableSpec(
    name="team",
    file_kind="Team",
    key=("team_id",),
    columns={"team_sk": "bigint", "team_id": "bigint", "team_name": "string"},
)

PLAYER = TableSpec(
    name="player",
    file_kind="Player",
    key=("player_id",),
    columns={
        "player_sk": "bigint",
        "player_id": "bigint",
        "player_name": "string",
        "dob": "string",
        "batting_hand": "string",
        "bowling_skill": "string",
        "country_name": "string",
    },
)

MATCH_INFO = TableSpec(
    name="match_info",
    file_kind="Match",
    key=("match_id",),
    season_column="season_year",
    columns={
        "match_sk": "bigint",
        "match_id": "bigint",
        "team1": "string",
        "team2": "string",
        "match_date": "string",
        "season_year": "int",
        "venue_name": "string",
        "city_name": "string",
        "country_name": "string",
        "toss_winner": "string",
        "match_winner": "string",
        "toss_name": "string",
        "win_type": "string",
        "outcome_type": "string",
        "manofmach": "string",
        "win_margin": "int",
        "country_id": "bigint",
    },
)

PLAYER_MATCH = TableSpec(
    name="player_match",
    file_kind="Player_match",
    key=("match_id", "player_id"),
    season_column="season_year",
    columns={
        "player_match_sk": "bigint",
        "playermatch_key": "decimal(20,0)",
        "match_id": "bigint",
        "player_id": "bigint",
        "player_name": "string",
        "dob": "string",
        "batting_hand": "string",
        "bowling_skill": "string",
        "country_name": "string",
        "role_desc": "string",
        "player_team": "string",
        "opposit_team": "string",
        "season_year": "int",
        "is_manofthematch": "boolean",
        "age_as_on_match": "int",
        "isplayers_team_won": "boolean",
        "batting_status": "string",
        "bowling_status": "string",
        "player_captain": "string",
        "opposit_captain": "string",
        "player_keeper": "string",
        "opposit_keeper": "string",
    },
)

DELIVERY_KEY = ("match_id", "innings_no", "over_id", "ball_id")

BALL_BY_BALL = TableSpec(
    name="ball_by_ball",
    file_kind="Ball_By_Ball",
    key=DELIVERY_KEY,
    season_column="season",
    columns={
        "match_id": "bigint",
        "over_id": "int",
        "ball_id": "int",
        "innings_no": "int",
        "team_batting": "string",
        "team_bowling": "string",
        "striker_batting_position": "int",
        "extra_type": "string",
        "runs_scored": "int",
        "extra_runs": "int",
        "wides": "int",
        "legbyes": "int",
        "byes": "int",
        "noballs": "int",
        "penalty": "int",
        "bowler_extras": "int",
        "out_type": "string",
        "caught": "boolean",
        "bowled": "boolean",
        "run_out": "boolean",
        "lbw": "boolean",
        "retired_hurt": "boolean",
        "stumped": "boolean",
        "caught_and_bowled": "boolean",
        "hit_wicket": "boolean",
        "obstructingfeild": "boolean",
        "bowler_wicket": "boolean",
        "match_date": "string",
        "season": "int",
        "striker": "bigint",
        "non_striker": "bigint",
        "bowler": "bigint",
        "player_out": "bigint",
        "fielders": "bigint",
        "striker_match_sk": "bigint",
        "strikersk": "bigint",
        "nonstriker_match_sk": "bigint",
        "nonstriker_sk": "bigint",
        "fielder_match_sk": "bigint",
        "fielder_sk": "bigint",
        "bowler_match_sk": "bigint",
        "bowler_sk": "bigint",
        "playerout_match_sk": "bigint",
        "battingteam_sk": "bigint",
        "bowlingteam_sk": "bigint",
        "keeper_catch": "boolean",
        "player_out_sk": "bigint",
        "matchdatesk": "string",
    },
)

LEAGUE_TABLES = (TEAM, PLAYER, MATCH_INFO, PLAYER_MATCH, BALL_BY_BALL)

# A scorer's correction: either the full updated delivery record or a request to delete it.
BALL_CORRECTIONS = TableSpec(
    name="ball_corrections",
    key=("correction_id",),
    columns={
        "correction_id": "bigint",
        "issued_at": "timestamp_ntz",
        "voided": "boolean",
        **BALL_BY_BALL.columns,
    },
)

# Raw CSV files archived as one row per line; line 1 of a file is its header.
CSV_LINES = TableSpec(
    name="csv_lines",
    key=("file_id", "line_no"),
    columns={
        "file_id": "bigint",
        "line_no": "bigint",
        "file_kind": "string",
        "landed_at": "timestamp_ntz",
        "line_text": "string",
    },
)
