"""Source-independent access to the five league tables."""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scorebook.schemas import (
    BALL_BY_BALL,
    LEAGUE_TABLES,
    MATCH_INFO,
    PLAYER,
    PLAYER_MATCH,
    TEAM,
    TableSpec,
)

DEFAULT_SEASON = 2008


def parse_season(season: int | str) -> int:
    """Parse a season from an integer or integer string, checking that it fits a 32-bit int."""
    if (
        not re.fullmatch(r"-?[0-9]+", str(season))
        or not -(2**31) <= int(season) < 2**31
    ):
        raise ValueError(f"a season must be a whole number, not {season!r}")
    return int(season)


class League:
    """The league's tables, each loaded lazily by ``read_table`` on first access."""

    def __init__(self, read_table: Callable[[TableSpec], DataFrame]) -> None:
        self._read = functools.cache(read_table)

    def table(self, spec: TableSpec) -> DataFrame:
        return self._read(spec)

    def named(self, *specs: TableSpec) -> dict[str, DataFrame]:
        """Return the given tables keyed by name, defaulting to all five."""
        return {spec.name: self.table(spec) for spec in specs or LEAGUE_TABLES}

    def seasons(self, seasons: Collection[int]) -> League:
        """Return a league with matches, appearances and deliveries filtered to ``seasons``."""

        def read_filtered(spec: TableSpec) -> DataFrame:
            if spec.season_column is None:
                return self.table(spec)
            return self.table(spec).filter(col(spec.season_column).isin(list(seasons)))

        return League(read_filtered)

    def with_table(self, target_spec: TableSpec, df: DataFrame) -> League:
        return League(lambda spec: df if spec == target_spec else self.table(spec))

    @property
    def teams(self) -> DataFrame:
        return self.table(TEAM)

    @property
    def players(self) -> DataFrame:
        return self.table(PLAYER)

    @property
    def matches(self) -> DataFrame:
        return self.table(MATCH_INFO)

    @property
    def appearances(self) -> DataFrame:
        return self.table(PLAYER_MATCH)

    @property
    def deliveries(self) -> DataFrame:
        return self.table(BALL_BY_BALL)
