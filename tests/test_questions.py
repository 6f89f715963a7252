"""Tests for question routing and answering. All chat messages and model responses are synthetic."""

import io
import json
import sys
from http.client import IncompleteRead

import pytest
from pyspark import cloudpickle

from marketlake import schemas
from marketlake.operators import answers, assistant, evidence, questions
from marketlake.operators.requests import RequestPolicy
from marketlake.plans.questions import model_sql_answers
from marketlake.plans.questions_sql import ROUTE_QUESTIONS
from tests.support import (
    at,
    evaluate,
    fact,
    make_df,
    collect_sorted_rows,
    rss,
    sql_rows,
    make_star_schema,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_question_log_df(spark, texts):
    return make_df(
        spark,
        schemas.QUESTION_LOG,
        [(question_id, 1, at(), text) for question_id, text in enumerate(texts)] * 2,
    )


def test_routes_questions(spark):
    cases = {
        "mayor VOLUMEN esta semana": "top_volume_7d",
        "más volumen en 7 días": "top_volume_7d",
        "volumen de la ÚLTIMA semana": "top_volume_24h",
        "mercados con más volumen": "top_volume_default",
        "noticias y volumen 24h": "top_volume_24h",
        "un problema con mi ultima apuesta": "top_probability_change_24h",
        "liquidity change 24h": "top_liquidity_change_24h",
        "cambio de liquidez esta semana": "top_liquidity_change_7d",
        "los mas activos": "most_active_markets",
        "¿activos actualmente?": "most_active_markets",
        "inactivos actualmente": "unmatched",
        "qué cambió de liquidez en 24 horas": "unmatched",
        "el ma\N{COMBINING ACUTE ACCENT}s activo": "unmatched",
        "top volume 24h": "unmatched",
        "news prob": "unmatched",
        "news: problemas 24h": "news_only",
        "hi show me markets": "unmatched",
        "?!": "unmatched",
        "¡Hola!": "small_talk",
        " \t": "small_talk",
        None: "small_talk",
    }
    assert collect_sorted_rows(
        questions.routed(make_question_log_df(spark, cases))
    ) == list(enumerate(cases.values()))


def test_classifies_small_talk(spark):
    cases = {
        "Muchas\n gracias…": "thanks",
        "thank-you": "thanks",
        "ADIÓS": "farewell",
        "ok.": "acknowledgement",
        "hey, ¿cómo te va?": "greeting",
        "hola cómo estas": "greeting",
        "cómo estas": "other",
        "": "other",
        "...": None,
        "hola 👋": None,
        "ok gracias": None,
    }
    expected = [
        (question_id, kind is not None, kind)
        for question_id, kind in enumerate(cases.values())
    ]
    assert (
        collect_sorted_rows(questions.small_talk(make_question_log_df(spark, cases)))
        == expected
    )


def test_volume_topic_matches_whole_words_anywhere_in_text(spark):
    cases = {
        "(Volume)": True,
        "x " * 50_000 + "volumen": True,
        "volumes": False,
        "ñvolumen": False,
        "volume_24": False,
    }
    flags_df = questions.flag_topics(make_question_log_df(spark, cases))
    assert collect_sorted_rows(flags_df, "question_id", "about_volume") == list(
        enumerate(cases.values())
    )


def test_finds_frequent_unmatched_questions(spark):
    log_df = make_question_log_df(
        spark, ["Who\twins? ", "who wins?", "who wins", "other", "hola"]
    )
    assert collect_sorted_rows(questions.find_frequent_unmatched(log_df, one_in=2)) == [
        ("who wins?", 2, 4)
    ]


@pytest.fixture(scope="module")
def tables(spark):
    return make_star_schema(
        spark,
        dim_market=[("a", "Alpha vs Beta")],
        fact_market_snapshot=[fact(1, "a", 1), fact(2, "a", 4)],
    )


def make_feeds_df(spark, *documents):
    return make_df(
        spark,
        schemas.NEWS_FEEDS,
        [(n, None, at(n // 2), "outlet", xml) for n, xml in enumerate(documents)],
    )


def test_news_answers_use_latest_valid_feed(spark, tables):
    log_df = make_question_log_df(
        spark, ["volumen 24h y noticias", "news", "hola", "liquidity change 24h"]
    )
    feeds_df = make_feeds_df(
        spark, rss("older"), rss("calm day", "Beta rest"), *["<rss"] * 40
    )
    assert collect_sorted_rows(
        answers.answer_questions(log_df, tables, feeds_df, at(2)).drop("route")
    ) == [
        (0, "market", 1, "Alpha vs Beta", 3),
        (0, "news", 1, "Beta rest", None),
        (1, "news", 1, "calm day", None),
        (1, "news", 2, "Beta rest", None),
        (2, "none", 0, None, None),
        (3, "none", 0, None, None),
    ]
    without_news_df = answers.answer_questions(
        log_df, tables, make_feeds_df(spark, None), at(2)
    )
    assert collect_sorted_rows(without_news_df, "question_id", "kind") == [
        (0, "market"),
        (1, "none"),
        (2, "none"),
        (3, "none"),
    ]


NO_DELAY_RETRY_POLICY = RequestPolicy(retry_delay=0)
SCRIPTED_RESPONSES = {
    "how many facts?": "```sql\nSELECT count(*) AS facts FROM fact_market_snapshot WHERE snapshot_ts < :now;\n```",
    "volumen 24h, harmful": "DROP VIEW dim_market",
    "volumen 24h, wrong": "SELECT nothing FROM dim_market",
    "volumen 24h, failing": "SELECT raise_error(title) FROM dim_market",
    "volumen 24h, empty": "SELECT * FROM dim_market WHERE false",
}


def scripted_model(instructions, prompt):
    if instructions.startswith("Answer") and "how many" in prompt:
        return f"Worded from {prompt.splitlines()[-1]}"
    return SCRIPTED_RESPONSES[prompt]


def test_falls_back_to_ranking_when_model_fails(spark, tables):
    log_df = make_question_log_df(
        spark,
        [*SCRIPTED_RESPONSES, "volumen 24h, no reply", "no reply", "news", "gracias"],
    )
    feeds_df = make_feeds_df(spark, rss("calm"))
    answers_df = assistant.answer_with_model(
        log_df, tables, feeds_df, scripted_model, at(2), patience=NO_DELAY_RETRY_POLICY
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(answers_df, "question_id", "basis", "answer")
    ] == [
        ("query", 'Worded from {"facts":1}'),
        *[("ranking", "1. Alpha vs Beta | change 3 | latest 4")] * 5,
        ("none", assistant.MODEL_UNAVAILABLE_REPLY),
        ("news", "calm link-calm"),
        ("small_talk", assistant.SMALL_TALK_REPLIES["thanks"]),
    ]


def test_evidence_preserves_all_rows_and_distinguishes_failure_types(
    spark, tables, tmp_path
):
    def fake_model(instructions, prompt):
        if prompt == "cut off":
            raise IncompleteRead(b"")
        return SCRIPTED_RESPONSES.get(prompt, prompt)

    large_query = "SELECT id AS market_id FROM range(0, 500, 1, 4) ORDER BY id DESC"
    reformatted_query = large_query.replace(" ", "\n  ") + ";"
    log_df = make_question_log_df(
        spark,
        [
            large_query,
            reformatted_query,
            "SELECT wrong",
            "cut off",
            "gracias",
            *list(SCRIPTED_RESPONSES)[1:],
        ],
    )
    result = evidence.gather_evidence(
        log_df, tables, fake_model, str(tmp_path), at(2), NO_DELAY_RETRY_POLICY
    )
    summary = collect_sorted_rows(evidence.summarise(result))
    assert [(*row[2:5], row[7]) for row in summary] == [
        *[("rows", "model", 500, False)] * 2,
        ("failed", "none", 0, True),
        ("down", "none", 0, True),
        ("skipped", "none", 0, False),
        *[
            (status, "template", 1, False)
            for status in ("refused", "failed", "failed", "empty")
        ],
    ]
    assert summary[0][5:7] == ("499", "0") and "IncompleteRead" in summary[3][8]
    (shared_result_id,) = {
        row.result_id
        for row in result.questions.filter("answered_by = 'model'").collect()
    }
    stored_rows = collect_sorted_rows(
        result.rows.filter(result.rows.result_id == shared_result_id), "position", "row"
    )
    assert [json.loads(row)["market_id"] for _, row in stored_rows] == list(
        range(499, -1, -1)
    )


def test_normalise_query_preserves_quoted_text_and_comments(spark):
    response = (
        "Try:\n```SQL\nSELECT  'a  \\'  b',\n\t`c  d` -- it's  so\n  FROM t ;\n```"
    )
    assert evaluate(spark, evidence.normalise_query, [response]) == [
        "SELECT 'a  \\'  b', `c  d` -- it's  so\n FROM t"
    ]


def test_every_question_gets_one_answer_without_a_model(spark, data_dir, duck):
    rows = collect_sorted_rows(model_sql_answers(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(sql_rows(duck, ROUTE_QUESTIONS)[1])
    for _, route, basis, query, answer, *_ in rows:
        assert answer and query is None
        assert (
            (basis == "ranking")
            == (route in questions.RANKING_ROUTES)
            == answer.startswith("1. ")
        )


def test_chat_endpoint_builds_request(monkeypatch):
    def fake_urlopen(request, timeout):
        request_parts = [
            request.full_url,
            request.headers["Authorization"],
            json.loads(request.data)["messages"][1]["content"],
        ]
        return io.StringIO(
            json.dumps({"choices": [{"message": {"content": " ".join(request_parts)}}]})
        )

    monkeypatch.setattr(assistant, "urlopen", fake_urlopen)
    # The API key is a dummy value.
    model = assistant.ChatEndpoint("https://model.example/v1/", "small", api_key="key")
    assert (
        model("instructions", "prompt")
        == "https://model.example/v1/chat/completions Bearer key prompt"
    )
