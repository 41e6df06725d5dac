"""Generate a small league dataset with frequent and varied data quality issues.

All names, corrupted strings and malformed lines in this module are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal

from scorebook.schemas import (
    BALL_BY_BALL,
    BALL_CORRECTIONS,
    CSV_LINES,
    LEAGUE_TABLES,
    MATCH_INFO,
    PLAYER,
    PLAYER_MATCH,
    TEAM,
    TableSpec,
)

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1

TEAMS = ["Reds", "Blues", "Greens", "REDS", "Reds ", "7", "NULL"]
TEAM_LABELS = [*TEAMS, "1", " +2 ", "-3", "\t4", "4.0", "", "n/a", str(LONG_MAX + 1)]
NAMES = [
    "Ash",
    "ASH ",
    " ash",
    "Ásh",
    "Bo",
    'Cy, "Jr"',
    "Di\\",
    "",
    "N/A",
    "null",
    "😀",
    "￮",
]
VENUES = ["North", "North ", "north", "South, Upper", "Ωmega", "x" * 3000, ""]
STYLES = [
    "Spin",
    "SPIN ",
    "\ufffdSpin",
    "Sp\ufffdin",
    " \ufffdFast",
    "\ufffd",
    "\ufffdN/A",
]
STYLES += ["N/A", "n/a ", "NA", "NULL", "", " "]
DATES = [
    "4/5/2011",
    "04/05/2011",
    "2/29/2008",
    "12/31/1999",
    "1/1/1500",
    "4/9/2011",
] * 3
DATES += [
    "2/29/2011",
    "13/1/2011",
    "0/1/2011",
    "1/1/0000",
    "4/5/11",
    "2011-04-05",
    " 4/5/2011",
]
DATES += ["4/5/2011 0:00", "001/1/2011", "1/1/+20111", "٤/٥/٢٠١١", "NULL", "n/a", ""]
OUT_TYPES = [
    "caught",
    "Keeper Catch ",
    "RUN OUT",
    "caught and bowled",
    "",
    "N/a",
    "NULL",
    " ",
]
SEASONS = [2008, 2008, 2008, 2009, 2010, 2013]
BAD_CELLS = [
    "4.0",
    " 4",
    "4 ",
    "+4",
    "-0",
    "007",
    "four",
    "1e3",
    "٤",
    "+",
    "NULL",
    "null",
    "yes",
]
BAD_CELLS += [
    "t",
    "TRUE",
    "fAlSe",
    "2",
    "\t1",
    "9" * 10,
    "9" * 11,
    "9" * 20,
    "9" * 21,
    "0" * 40,
]
BAD_CELLS += [
    str(INT_MAX),
    str(INT_MAX + 1),
    str(-INT_MAX - 1),
    str(LONG_MAX),
    str(LONG_MAX + 1),
]


def generate_edge_case_tables(seed: int = 7) -> dict[TableSpec, list[dict]]:
    return _RandomTableGenerator(seed).tables()


class _RandomTableGenerator(random.Random):
    """Generate rows from narrow ranges to force duplicate keys, with match 1 and player 1 as hot keys."""

    def tables(self) -> dict[TableSpec, list[dict]]:
        maiden_over = [
            {
                **self.delivery(),
                "match_id": 3,
                "innings_no": 1,
                "over_id": 17,
                "ball_id": ball,
            }
            | {
                "bowler": 5,
                "runs_scored": 0,
                "bowler_extras": None,
                "wides": 0,
                "noballs": None,
            }
            for ball in range(1, 7)
        ]
        tables = {
            TEAM: self.spoil([self.team() for _ in range(12)]),
            PLAYER: self.spoil([self.player() for _ in range(60)]),
            MATCH_INFO: self.spoil([self.match() for _ in range(90)]),
            PLAYER_MATCH: self.spoil([self.appearance() for _ in range(400)]),
            BALL_BY_BALL: self.spoil([self.delivery() for _ in range(1500)])
            + maiden_over,
        }
        corrections = self.corrections(tables[BALL_BY_BALL])
        return {**tables, BALL_CORRECTIONS: corrections, CSV_LINES: self.lines(tables)}

    def spoil(self, rows: list[dict]) -> list[dict]:
        """Inject random nulls and duplicate rows, then shuffle the result."""
        rows = [
            {name: value for name, value in row.items() if self.random() > 0.05}
            for row in rows
        ]
        rows += self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def some_id(self, max_id: int) -> int:
        regular_id = self.randint(2, max_id)
        return self.choices([1, regular_id, -regular_id, LONG_MAX], [30, 66, 2, 2])[0]

    def season_of(self, match_id: int) -> int:
        inject_error = self.random() > 0.9
        return (
            self.choice([*SEASONS, -1])
            if inject_error
            else SEASONS[match_id % len(SEASONS)]
        )

    def small_count(self) -> int:
        return self.choices([0, 1, 5, -1, INT_MAX], [85, 10, 3, 1.5, 0.5])[0]

    def team(self) -> dict:
        ids = {"team_sk": self.randint(0, 5), "team_id": self.randint(1, 6)}
        return {**ids, "team_name": self.choice(TEAMS)}

    def player(self) -> dict:
        player_id = self.some_id(30)
        return {
            "player_sk": self.randint(0, 99),
            "player_id": player_id,
            "player_name": (
                self.choice(NAMES) if self.random() < 0.3 else f"Player {player_id}"
            ),
            "dob": self.choice(DATES),
            "batting_hand": self.choice(STYLES),
            "bowling_skill": self.choice(STYLES),
            "country_name": self.choice(
                ["\ufffdNowhere", "Nowhere", " 1.5e1 ", "-.25", "1d"]
            ),
        }

    def match(self) -> dict:
        match_id = self.some_id(24)
        teams = self.choices(TEAMS, [5, 5, 5, 1, 1, 1, 1], k=2)
        return {
            "match_sk": self.randint(0, 99),
            "match_id": match_id,
            "team1": teams[0],
            "team2": teams[1],
            "match_date": self.choice(DATES),
            "season_year": self.season_of(match_id),
            "venue_name": self.choice(VENUES),
            "city_name": self.choice(["#1 Town", "Port"]),
            "toss_winner": self.choice([*teams * 4, "NULL"]),
            "match_winner": self.choice([*teams * 4, "NULL"]),
            "toss_name": self.choice(["bat", "field", " Bat", "FIELD ", "", "NULL"]),
            "win_type": self.choice(["runs", "wickets", "Tie", "NULL", ""]),
            "win_margin": self.randint(0, 50),
        }

    def appearance(self) -> dict:
        match_id = self.some_id(26)
        return {
            **{
                name: value
                for name, value in self.player().items()
                if name != "player_sk"
            },
            "player_match_sk": self.randint(-1, 12),
            "playermatch_key": Decimal(self.choice([-1, 5, 12345678901, 10**20 - 1])),
            "match_id": match_id,
            "player_team": self.choice(TEAMS[:4]),
            "season_year": self.season_of(match_id),
            "is_manofthematch": self.random() < 0.1,
            "bowling_status": "note" if self.random() < 0.2 else None,
        }

    def delivery(self) -> dict:
        match_id = self.some_id(25)
        striker = self.some_id(32)
        extras = (
            "extra_runs",
            "wides",
            "legbyes",
            "byes",
            "noballs",
            "penalty",
            "bowler_extras",
        )
        flags = ("caught", "stumped", "run_out", "caught_and_bowled")
        return {
            "match_id": match_id,
            "innings_no": self.choice([1, 1, 1, 2, 2, 2, 3]),
            "over_id": self.choice(
                [1, 2, 6, 7, 10, 11, 15, 16, 20] * 4 + [0, 21, -INT_MAX - 1]
            ),
            "ball_id": self.choice([*range(1, 9)] * 4 + [0, -1, INT_MAX]),
            "team_batting": self.choice(TEAM_LABELS),
            "team_bowling": self.choice(TEAM_LABELS),
            "runs_scored": self.choice([0, 0, 1, 1, 2, 4, 6] * 6 + [-1, 7, 8, 44]),
            **{name: self.small_count() for name in extras},
            "out_type": self.choice(OUT_TYPES),
            **{flag: self.choice([True, False, False, None]) for flag in flags},
            "fielders": self.some_id(32),
            "bowler_wicket": self.random() < 0.2,
            "match_date": self.choice(DATES) if match_id % 5 else "NULL",
            "season": self.season_of(match_id),
            "striker": striker,
            "non_striker": self.some_id(32),
            "bowler": self.some_id(32),
            "player_out": self.choice([None] * 5 + [striker, self.some_id(40)]),
            "battingteam_sk": self.randint(0, 6),
            "bowlingteam_sk": self.randint(0, 6),
        }

    def corrections(self, deliveries: list[dict]) -> list[dict]:
        keys = [
            {name: row.get(name) for name in BALL_BY_BALL.key}
            for row in deliveries[:60]
        ]
        updates = [
            {**self.delivery(), **self.choice([*keys, *[{}] * 10])} for _ in range(120)
        ]
        messages = [
            {
                **row,
                "correction_id": correction_id,
                "issued_at": datetime(2013, 1, 1)
                + timedelta(microseconds=self.randint(0, 3)),
                "voided": self.choice([True, False, False, None]),
            }
            for correction_id, row in enumerate(self.spoil(updates))
        ]
        return self.sample(messages + messages[::5], len(messages + messages[::5]))

    def lines(self, tables: dict[TableSpec, list[dict]]) -> list[dict]:
        files = [
            ("Notes", ["remark", 'rain, "then sun', ""]),
            ("team", ["a,b,c", "1,2,Reds"]),
        ]
        for spec in LEAGUE_TABLES:
            columns = spec.names
            headers = [
                "\ufeff" + ",".join(columns).upper(),
                ",".join(
                    f'"{name}"' for name in [columns[1], columns[0], *columns[2:]]
                ),
                " , ".join(columns),
                ",".join([*columns[:-1], "extra", columns[0], columns[-1]]),
                "",
                None,
            ]
            for i, header in enumerate(headers):
                body = [self.line(spec, row) for row in tables[spec][i :: len(headers)]]
                edge_case_lines = ["", "   ", "\t", ",,,", '""', "#1,2", headers[0]]
                files.append((spec.file_kind, [header, *body, *edge_case_lines]))
            files.append((spec.file_kind, [",".join(columns[:-1])]))
        rows = [
            dict(
                zip(
                    CSV_LINES.names,
                    (file_id, line_no, kind, datetime(2013, 1, 1), text),
                )
            )
            for file_id, (kind, file_lines) in enumerate(files)
            for line_no, text in enumerate(file_lines, start=1)
            if text is not None
        ]
        return self.sample(rows, len(rows))

    def line(self, spec: TableSpec, row: dict) -> str:
        null_marker = self.choice(["", "NULL"])
        fields = [
            null_marker if row.get(name) is None else row[name] for name in spec.names
        ]
        if self.random() < 0.5:
            fields = [
                int(value) if isinstance(value, bool) else value for value in fields
            ]
        if self.random() < 0.3:
            fields[self.randrange(len(fields))] = self.choice(BAD_CELLS)
        fields = self.choices(
            [fields, fields[:2], fields[:-1], [*fields, "a", "b"]], [90, 3, 3, 4]
        )[0]
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL] * 4 + [csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue()
