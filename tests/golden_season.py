"""Two synthetic seasons, small enough to verify every report by hand."""

from scorebook.schemas import BALL_BY_BALL, MATCH_INFO, PLAYER, PLAYER_MATCH, TEAM
from tests.builders import records

TABLES = {
    TEAM: records("team_id team_name", (1, "Reds"), (2, "Blues")),
    PLAYER: records(
        "player_id player_name", (1, "Ash"), (2, "Bo"), (3, "Cy"), (4, "Di"), (5, "Ash")
    ),
    MATCH_INFO: records(
        "match_id season_year venue_name toss_winner toss_name match_winner",
        (10, 2008, "North", "Reds", "bat", "Reds"),
        (11, 2008, "North", "Reds", "field", "Blues"),
        (12, 2008, "South", "Blues", "bat", None),
        (13, 2008, "East", None, None, None),
        (20, 2009, "North", "Reds", "bat", "Reds"),
    ),
    PLAYER_MATCH: records(
        "player_match_sk match_id player_id player_team season_year",
        (1, 10, 1, "Reds", 2008),
        (2, 10, 2, "Reds", 2008),
        (3, 10, 3, "Blues", 2008),
        (4, 11, 2, "Reds", 2008),
        (5, 11, 3, "Blues", 2008),
        (6, 11, 5, "Blues", 2008),
        (7, 12, 1, "Reds", 2008),
        (-1, 12, 4, "Blues", 2008),
        (None, 12, 2, "Reds", 2008),
        (8, 20, 1, "Reds", 2009),
        (9, 20, 3, "Blues", 2009),
    ),
    BALL_BY_BALL: records(
        "match_id innings_no over_id ball_id striker bowler runs_scored extra_runs bowler_wicket "
        "season",
        (10, 1, 1, 1, 1, 3, 4, 0, False, 2008),
        (10, 1, 6, 1, 1, 3, 0, 0, True, 2008),
        (10, 1, 7, 1, 2, 3, 6, 0, False, 2008),
        (10, 2, 1, 1, 3, 2, 1, 1, None, 2008),
        (11, 1, 1, 1, 2, 3, 2, 0, False, 2008),
        (11, 2, 2, 1, 5, 2, 2, 0, False, 2008),
        (11, 2, 2, 2, 5, 2, None, 0, None, 2008),
        (12, 1, 1, 1, 1, 4, 3, 0, False, 2008),
        (12, 1, 1, 2, 2, 4, 1, 0, False, 2008),
        (20, 1, 1, 1, 1, 3, 6, 0, False, 2009),
    ),
}

REPORTS_OF_2008 = {
    # Both players named Ash are grouped. Bo's run in match 12 is dropped (null surrogate key).
    "top_scorers": [("Ash", 2008, 9), ("Bo", 2008, 8), ("Cy", 2008, 1)],
    # Includes over 6 but not over 7. False wicket flags count too. Di has only a placeholder row.
    "powerplay_economy": [("Bo", 1.5, 1, 2008), ("Cy", 2.0, 3, 2008)],
    # A null match winner maps to Lost. Match 13 is excluded because it has no toss.
    "toss_impact": [
        (10, "Reds", "bat", "Reds", "Won", 2008),
        (11, "Reds", "field", "Blues", "Lost", 2008),
        (12, "Blues", "bat", None, "Lost", 2008),
    ],
    # The delivery with null runs is included in the count but not in the mean.
    "runs_in_wins": [("Ash", 2.0, 4, 2008), ("Bo", 6.0, 1, 2008)],
    # Scores sum both innings and exclude extras. East has no deliveries.
    "venue_scores": [("North", 7.5, 11, 2008), ("South", 4.0, 4, 2008)],
}
