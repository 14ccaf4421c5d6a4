"""Elo ratings on a hand-worked schedule; undecided or malformed games are skipped."""

from scorelake.plans.game_log import leagues, team_elo_ratings

SCHEMA = "game_id string, game_date string, team_id long, wl string"


def test_elo_hand_worked(spark):
    games = spark.createDataFrame(
        [
            ("g1", "2023-10-01", 1, "W"), ("g1", "2023-10-01", 2, "L"),
            ("g2", "2023-10-02", 2, "W"), ("g2", "2023-10-02", 1, "L"),
            ("g3", "2023-10-03", 1, "W"), ("g3", "2023-10-03", 2, "W"),  # two winners: skipped
            ("g4", "2023-10-04", 3, None), ("g4", "2023-10-04", 1, None),  # unplayed: skipped
        ],
        SCHEMA,
    )
    got = {r.team_id: (r.rating, r.games) for r in team_elo_ratings(games).collect()}
    a, b = 1510.0, 1490.0
    eb = 1 / (1 + 10 ** ((a - b) / 400))
    want_b = b + 20 * (1 - eb)
    want_a = a + 20 * (0 - (1 - eb))
    assert set(got) == {1, 2}
    assert abs(got[1][0] - want_a) < 1e-9 and abs(got[2][0] - want_b) < 1e-9
    assert got[1][1] == got[2][1] == 2


def test_leagues_that_never_meet_are_rated_apart(spark):
    chain = [(n, n + 1) for n in range(20, 30)] + [(5, 30), (3, 2), (9, 2)]
    found = leagues(spark.createDataFrame(chain, "winner long, loser long"))
    assert {r.team_id: r.league for r in found.collect()} == {**dict.fromkeys([5, *range(20, 31)], 5), **dict.fromkeys([2, 3, 9], 2)}

    def season(first, shift):
        days = [(first, first + 1), (first + 1, first + 2), (first, first + 2), (first + 2, first)]
        return [(f"g{first}-{d}", f"2023-10-{d + shift:02}", t, r) for d, pair in enumerate(days) for t, r in zip(pair, "WL")]

    ratings = lambda rows: {r.team_id: (r.rating, r.games) for r in team_elo_ratings(spark.createDataFrame(rows, SCHEMA)).collect()}
    one, both = ratings(season(1, 1)), ratings(season(1, 1) + season(11, 2))
    assert both == one | {team + 10: rated for team, rated in one.items()}
