"""Tests for match detection, connected components of teams and strength ratings."""

import random

import numpy as np
import pytest

from marketlake import schemas
from marketlake.operators import graphs, teams
from tests.support import make_df, outcomes, price, collect_sorted_rows


def dimension(spark, market_labels):
    rows = [
        row
        for n, labels in enumerate(market_labels)
        for row in outcomes(f"m{n}", *labels)
    ]
    return make_df(spark, schemas.DIM_OUTCOME, rows)


def test_match_requires_exactly_two_distinct_team_labels(spark):
    market_labels = [
        ("A", "a"),
        ("yes", " "),
        ("A", "A"),
        ("A", None),
        ("A", ""),
        ("Over", "A"),
        ("A",),
        ("A", "B", None),
    ]
    assert collect_sorted_rows(
        teams.matches(dimension(spark, market_labels)), "market_id"
    ) == [("m0",), ("m1",)]


@pytest.mark.parametrize("broadcast_bytes", [graphs.BROADCAST_BYTES, 0])
def test_finds_components_in_chain_star_and_pair_graphs(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(graphs, "BROADCAST_BYTES", broadcast_bytes)
    chain_edges = [(f"c{n + 1:03d}", f"c{n:03d}") for n in range(200)]
    star_edges = [("hub", f"h{n:03d}") for n in range(100)]
    components_df = teams.find_team_components(
        dimension(spark, [*chain_edges, *star_edges, ("Ñ", "z"), ("z", "Ñ")])
    )
    stats_by_team = {team: stats for team, *stats in collect_sorted_rows(components_df)}
    assert len(stats_by_team) == 304
    assert {
        (team[0], component, size)
        for team, (component, size, _) in stats_by_team.items()
    } == {
        ("c", "c000", 201),
        ("h", "h000", 101),
        ("z", "z", 2),
        ("Ñ", "z", 2),
    }
    assert [stats_by_team[team][2] for team in ("c000", "c001", "hub", "z")] == [
        1,
        2,
        100,
        2,
    ]


def test_connected_components_converges_on_long_chain(spark):
    edges_df = spark.range(100_000).selectExpr(
        "string(id) AS node", "string(id + 1) AS other"
    )
    assert collect_sorted_rows(
        graphs.connected_components(edges_df).groupBy("component").count(), "count"
    ) == [(100_001,)]


def test_team_strength_matches_ridge_regression_solution(spark):
    rng, num_teams = random.Random(8), 16
    games = [
        (*rng.sample(range(num_teams), 2), rng.choice([0, 1, rng.randrange(100) / 100]))
        for _ in range(30)
    ]
    games += [(0, opponent, 0.7) for opponent in range(1, num_teams)]
    prices = [
        price(hour, f"m{n}:0", p)
        for n, game in enumerate(games)
        for hour, p in enumerate([0.5, game[2], None])
    ]
    team_pairs = [(f"t{home:02d}", f"t{away:02d}") for home, away, _ in games] + [
        ("t00", "never priced")
    ]

    design_matrix = np.zeros((len(games), num_teams))
    for row, (home, away, _) in zip(design_matrix, games):
        row[[home, away]] = 1, -1
    win_probs = np.clip([game[2] for game in games], 0.01, 0.99)
    expected_ratings = np.linalg.solve(
        design_matrix.T @ design_matrix + np.eye(num_teams),
        design_matrix.T @ np.log(win_probs / (1 - win_probs)),
    )

    actual_rows = collect_sorted_rows(
        teams.team_strength(
            dimension(spark, team_pairs),
            make_df(spark, schemas.FACT_OUTCOME_SNAPSHOT, prices),
        )
    )
    assert [match_count for _, match_count, _ in actual_rows] == list(
        abs(design_matrix).sum(axis=0)
    )
    assert np.log([strength for *_, strength in actual_rows]) == pytest.approx(
        expected_ratings, abs=2e-9
    )


def test_team_results_are_empty_without_matches(spark):
    non_match_df = dimension(spark, [("Yes", "No")])
    assert teams.find_team_components(non_match_df).isEmpty()
    assert teams.team_strength(
        non_match_df,
        make_df(spark, schemas.FACT_OUTCOME_SNAPSHOT, [price(0, "m0:0", 0.5)]),
    ).isEmpty()
