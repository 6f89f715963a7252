"""Test sketches against exact results and models on held-out data. The chat messages are synthetic."""

import math
import random
from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd

from marketlake import schemas
from marketlake.models import intent, moves, segments, volume
from marketlake.operators import sketches
from marketlake.plans import estimates, estimates_sql
from tests.support import (
    assert_matches_sql,
    at,
    fact,
    make_df,
    collect_rows,
    price,
    collect_sorted_rows,
    sql_rows,
)


def as_pandas(df):
    return pd.DataFrame(collect_rows(df), columns=df.columns)


def test_approx_distinct_markets_is_within_tolerance(spark, data_dir, duck):
    exact = {
        row[:4]: row[4]
        for row in sql_rows(duck, estimates_sql.EXACT_DISTINCT_MARKETS)[1]
    }
    approx = {
        row[:4]: row[4]
        for row in collect_sorted_rows(
            estimates.approx_distinct_markets(spark, data_dir)
        )
    }
    assert approx.keys() == exact.keys()
    assert all(
        abs(approx[key] - count) <= max(2, 0.05 * count) for key, count in exact.items()
    )


def test_merged_sketches_do_not_double_count_overlapping_markets(spark):
    raw_df = spark.range(300_000).selectExpr(
        "string(id DIV 3) AS id", "'2026-03-01' AS _dt", "int(id % 5) AS _hour"
    )
    ((record_count, market_count),) = collect_sorted_rows(
        sketches.estimate_distinct_markets(
            sketches.build_hourly_market_sketches(raw_df)
        )
    )
    assert record_count == 300_000
    assert abs(market_count - 100_000) < 3_000


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, duck
):
    by_day = dict(sql_rows(duck, estimates_sql.SORTED_DAILY_LIQUIDITY)[1])
    rows = collect_sorted_rows(estimates.approx_liquidity_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (day, len(values)) for day, values in by_day.items()
    )
    for day, count, *quantile_values in rows:
        for quantile, value in zip((0.5, 0.9, 0.99), quantile_values):
            min_rank = bisect_left(by_day[day], value) + 1
            max_rank = bisect_right(by_day[day], value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_intent_model_is_accurate_on_held_out_questions(spark, data_dir):
    result = as_pandas(estimates.learn_question_intent(spark, data_dir))
    labelled = result.dropna(subset="intent_label")
    assert result.question_id.is_unique and result.confidence.between(0, 1).all()
    assert (labelled.intent_label == labelled.predicted_intent).mean() >= 0.85


def test_intent_model_tolerates_typos_and_has_no_label_leakage(spark):
    def predict(train_rows):
        test_rows = [
            (" MAYOR volumne", "leak"),
            ("mayor volumne", None),
            ("ultimas noticas", "leak"),
            (None, None),
        ]
        rows = [(n, 1, at(1), *row) for n, row in enumerate(test_rows)]
        rows += [
            (n, 1, at(0), *row)
            for n, row in enumerate(train_rows, start=len(test_rows))
        ]
        return [
            row[2:]
            for row in collect_sorted_rows(
                intent.train_and_predict_intent(
                    make_df(spark, schemas.QUESTION_LOG, rows * 2), at(1)
                )
            )
        ]

    predictions = predict(
        [
            ("mayor volumen", "volume"),
            ("últimas noticias", "news"),
            ("unlabelled", None),
        ]
    )
    assert [label for label, _ in predictions[:3]] == ["volume", "volume", "news"]
    assert predictions[0] == predictions[1] and predictions[3][0] in ("volume", "news")
    assert predict([("", "other")]) == [("other", 1.0)] * 4
    assert predict([]) == [(None, None)] * 4


def test_volume_forecast_beats_previous_hour_baseline(spark, data_dir, duck):
    forecast_df = estimates.forecast_hourly_volume(spark, data_dir)
    assert_matches_sql(
        forecast_df.drop("predicted"), duck, estimates_sql.FORECAST_HOURS
    )
    logs = np.log1p(as_pandas(forecast_df)[["traded", "previous_traded", "predicted"]])
    assert (logs.predicted >= 0).all()
    assert np.linalg.norm(logs.predicted - logs.traded) <= 0.92 * np.linalg.norm(
        logs.previous_traded - logs.traded
    )


def test_price_move_scores_meet_auc_threshold_on_held_out_hours(spark, data_dir, duck):
    scored_df = estimates.predict_price_moves(spark, data_dir)
    assert_matches_sql(scored_df.drop("score"), duck, estimates_sql.PRICE_MOVES)
    result = as_pandas(scored_df)
    n_positive = result.moved.sum()
    n_negative = (~result.moved).sum()
    auc = (
        result.score.rank()[result.moved].sum() - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)
    assert result.score.between(0, 1).all() and auc >= 0.65


def test_predictions_have_no_lookahead_bias(spark):
    def predict(shock):
        rng, facts, prices = random.Random(9), [], []
        for market in "abc":
            for hour in range(50):
                shift = shock if hour >= 45 else 0
                facts.append(
                    fact(
                        hour,
                        market,
                        100 * hour + rng.randrange(90) + 1000 * shift,
                        liquidity=5 + shift,
                    )
                )
                prices.append(
                    price(
                        hour, f"{market}:0", (rng.randrange(40, 45) + 30 * shift) / 100
                    )
                )
        facts = make_df(spark, schemas.FACT_MARKET_SNAPSHOT, facts)
        prices = make_df(spark, schemas.FACT_OUTCOME_SNAPSHOT, prices)
        forecasts = collect_sorted_rows(
            volume.forecast_hourly_volume(facts, at(40)),
            "snapshot_ts",
            "market_id",
            "predicted",
        )
        scores = collect_sorted_rows(
            moves.predict_price_moves(prices, facts, at(40)),
            "snapshot_ts",
            "market_id",
            "score",
        )
        return [row[2] for row in forecasts if row[0] <= at(45)] + [
            row[2] for row in scores if row[0] < at(45)
        ]

    baseline = predict(0)
    assert len(baseline) == 3 * (6 + 5)
    assert np.allclose(baseline, predict(1), rtol=1e-6)


def test_models_handle_empty_training_set(spark):
    facts_df = make_df(
        spark,
        schemas.FACT_MARKET_SNAPSHOT,
        [fact(hour, "a", 10 * hour) for hour in range(3)],
    )
    prices_df = make_df(
        spark,
        schemas.FACT_OUTCOME_SNAPSHOT,
        [price(0, "b:0", 0.5), price(1, "b:0", 0.52)],
    )
    ((predicted,),) = collect_sorted_rows(
        volume.forecast_hourly_volume(facts_df, at(0)), "predicted"
    )
    assert math.isclose(predicted, 10)
    assert collect_sorted_rows(
        moves.predict_price_moves(prices_df, facts_df, at(0)), "moved", "score"
    ) == [(True, 0.5)]
    assert segments.segment_markets(facts_df).isEmpty()


def test_segments_have_low_within_cluster_variance(spark, data_dir, duck):
    segmented_df = estimates.segment_markets(spark, data_dir)
    assert_matches_sql(segmented_df.drop("segment"), duck, estimates_sql.MARKET_TRAITS)
    result = as_pandas(segmented_df)
    features = result[list(segments.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    distances = (
        (scaled.to_numpy()[:, None] - scaled.groupby(result.segment).mean().to_numpy())
        ** 2
    ).sum(axis=2)
    assert set(result.segment) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (
        distances[result.index, result.segment].sum()
        <= 0.5 * (scaled.to_numpy() ** 2).sum()
    )


def test_identical_markets_share_a_segment(spark):
    rows = [
        fact(hour, market, hour, liquidity=-1, best_bid=0.1, best_ask=0.2)
        for market in "abc"
        for hour in (0, 1)
    ]
    actual = collect_sorted_rows(
        segments.segment_markets(make_df(spark, schemas.FACT_MARKET_SNAPSHOT, rows)),
        "depth",
        "segment",
    )
    assert actual == [(0.0, 0)] * 3


def test_intent_model_supports_high_cardinality_labels(spark):
    texts = [f"{number * 7919:x} {number * 104_729:o}" for number in range(600)]
    rows = [
        (600 * hour + n, 1, at(hour), text, f"label {n}")
        for hour in (0, 1)
        for n, text in enumerate(texts)
    ]
    predictions_df = intent.train_and_predict_intent(
        make_df(spark, schemas.QUESTION_LOG, rows), at(1)
    )
    assert predictions_df.where("predicted_intent = intent_label").count() == 600


def test_volume_regression_fits_on_single_training_hour(spark):
    rows = [fact(hour, "a", total) for hour, total in enumerate([0, 1, 8, 9, 30])]
    facts_df = make_df(spark, schemas.FACT_MARKET_SNAPSHOT, rows)
    assert [
        round(row.predicted)
        for row in volume.forecast_hourly_volume(facts_df, at(3)).collect()
    ] == [7, 7]
