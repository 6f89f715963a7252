"""Test that time-bucketed windows over lake records match a sequential pass over each market."""

import random
from itertools import groupby

import pytest

from marketlake import schemas
from marketlake.operators import history
from tests.support import at, make_df, lake_row, collect_sorted_rows


@pytest.fixture(scope="module")
def by_market():
    rng, markets = random.Random(5), {}
    for run in range(300):
        extraction_ts = at(seconds=3 * run, milliseconds=rng.randrange(1000))
        for seq in range(rng.randint(1, 4)):
            market = "hot" if rng.random() < 0.6 else f"m{rng.randrange(20)}"
            fields = {
                "title": rng.choices(["A", "B", "", None], [20, 2, 1, 1])[0],
                "active": rng.choices([True, None], [20, 1])[0],
                "volume": rng.choice(
                    [None, "junk", *[str(run + rng.randrange(-8, 8))] * 8]
                ),
            }
            markets.setdefault(market, []).append(
                (extraction_ts, lake_row(extraction_ts, seq, id=market, **fields))
            )
    markets["blank"] = [
        (at(-1, seconds=n), lake_row(at(-1, seconds=n), id="blank")) for n in (0, 1, 30)
    ]
    return dict(sorted(markets.items()))


@pytest.fixture(scope="module")
def raw(spark, by_market):
    rows = [row for entries in by_market.values() for _, row in entries]
    return make_df(
        spark,
        schemas.RAW_MARKETS,
        [*rows[::-1], *rows[::7], lake_row(at(9), title="no key", volume="1")],
    )


@pytest.mark.parametrize("slice_seconds", [1, 10, 86_400])
def test_market_history(raw, by_market, slice_seconds):
    expected = []
    for market, entries in by_market.items():
        versions = [
            (state, [*group])
            for state, group in groupby(
                entries, lambda e: [*map(e[1].get, history.TRACKED_FIELDS)]
            )
        ]
        start_times = [group[0][0] for _, group in versions] + [None]
        for index, (state, group) in enumerate(versions):
            expected.append(
                (
                    market,
                    index + 1,
                    *state,
                    start_times[index],
                    start_times[index + 1],
                    len(group),
                )
            )
    assert (
        collect_sorted_rows(history.market_history(raw, slice_seconds=slice_seconds))
        == expected
    )


@pytest.mark.parametrize("slice_seconds", [1, 10, 86_400])
def test_volume_regressions(raw, by_market, slice_seconds):
    expected = []
    for market, entries in by_market.items():
        rows = [row for _, row in entries if row.get("volume") not in (None, "junk")]
        for index, row in enumerate(rows):
            volume = int(row["volume"])
            peak = max(int(prior_row["volume"]) for prior_row in rows[: index + 1])
            if volume < peak:
                expected.append(
                    (
                        row["_extracted_at_epoch_ms"],
                        row["_seq"],
                        market,
                        volume,
                        peak,
                        peak - volume,
                    )
                )
    assert collect_sorted_rows(
        history.volume_regressions(raw, slice_seconds)
    ) == sorted(expected)
