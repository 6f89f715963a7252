"""Answer free-form questions in batch with a language model, falling back to the standard rankings."""

import json
from dataclasses import dataclass, field
from datetime import UTC, datetime
from urllib.request import Request, urlopen

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import lookup
from marketlake.functions.text import null_if_empty, strip
from marketlake.operators import questions, rankings
from marketlake.operators.answers import route_answers
from marketlake.operators.evidence import FALLBACK_STATUSES, Model, gather_evidence
from marketlake.operators.requests import RequestPolicy, call_per_row
from marketlake.operators.skew import join_skewed
from marketlake.operators.topk import top_k_per_group
from marketlake.session import materialize_as_parquet, create_scratch_dir
from marketlake.sources.warehouse import StarSchema

# Maximum result rows included in an answer, followed by a count of the omitted rows. The evidence retains all rows.
MAX_CONTEXT_ROWS = 50

SMALL_TALK_REPLIES = {
    "thanks": "You are welcome.",
    "farewell": "Goodbye.",
    "acknowledgement": "Ask away whenever you like.",
    "greeting": "Hello. Ask me about volume, liquidity, probabilities, active markets or news.",
    "other": "Ask me about volume, liquidity, probabilities, active markets or news.",
}
NO_ANSWER_REPLY = (
    "I found nothing on that. Try asking which markets had the most volume this week."
)
MODEL_UNAVAILABLE_REPLY = "I could not look that up just now. Please try again later."

_ANSWER_PROMPT = "Answer the question briefly and in its own language, using only the findings given."


@dataclass(frozen=True)
class ChatEndpoint:
    """Client for the ``/chat/completions`` HTTP endpoint of a hosted or local model server."""

    url: str
    model: str
    api_key: str | None = field(default=None, repr=False)
    timeout: float = 120.0

    def __call__(self, system_prompt: str, user_prompt: str) -> str:
        messages = [
            {"role": "system", "content": system_prompt},
            {"role": "user", "content": user_prompt},
        ]
        body = json.dumps(
            {"model": self.model, "temperature": 0, "messages": messages}
        ).encode()
        headers = {"Content-Type": "application/json"}
        if self.api_key:
            headers["Authorization"] = f"Bearer {self.api_key}"
        with urlopen(
            Request(f"{self.url.rstrip('/')}/chat/completions", body, headers),
            timeout=self.timeout,
        ) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def _format_headline(title: Column, url: Column) -> Column:
    return F.concat_ws(" ", title, url)


def _build_prompt_context(rows: DataFrame) -> DataFrame:
    top_rows = top_k_per_group(
        rows, ["result_id"], MAX_CONTEXT_ROWS, ["position"]
    ).groupBy("result_id")
    return top_rows.agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("rank", "row")))["row"], "\n"
        ).alias("quoted")
    )


def answer_with_model(
    question_log: DataFrame,
    star: StarSchema[DataFrame],
    feeds: DataFrame,
    model: Model | None,
    now: datetime | None = None,
    evidence_location: str | None = None,
    patience: RequestPolicy = RequestPolicy(),
) -> DataFrame:
    """Return a natural-language ``answer`` for each question, with its ``basis`` and the generated ``query``.

    The model is called on the executors, once per distinct question text, to generate a query and then to summarise
    the findings. If the query yields no rows, the ranking for the question's route is used instead. If ``model`` is
    None or returns no summary, the raw findings are the answer. ``row_count``, ``result_id`` and ``error`` come from
    :func:`gather_evidence`, which writes all rows to ``evidence_location``. The default location is a scratch
    directory that lasts until the application ends.
    """
    now = now or datetime.now(UTC)
    location = evidence_location or create_scratch_dir(question_log.sparkSession)
    evidence = gather_evidence(
        question_log,
        star,
        model,
        location,
        now,
        patience,
        (*FALLBACK_STATUSES, "down", "skipped"),
    )
    questions_df = evidence.questions.fillna("", ["question"])

    templates = route_answers(
        rankings.ranked_report(rankings.compute_all_rankings(star, now)), feeds
    ).select(
        "route",
        null_if_empty(F.array_join("markets.line", "\n")).alias("ranking"),
        null_if_empty(
            F.array_join(F.zip_with("news.title", "news.url", _format_headline), "\n")
        ).alias("news"),
    )
    headlines = F.when(F.col("wants_news"), F.col("news"))
    is_model_answer = F.col("answered_by") == "model"
    omitted_count = F.col("row_count") - MAX_CONTEXT_ROWS
    query_context = F.concat_ws(
        "\n",
        "quoted",
        F.when(omitted_count > 0, F.format_string("and %d more rows", omitted_count)),
    )
    findings = null_if_empty(
        F.concat_ws(
            "\n",
            F.when(is_model_answer, query_context).otherwise(F.col("ranking")),
            headlines,
        )
    )
    basis = (
        F.when(F.col("route") == questions.SMALL_TALK, "small_talk")
        .when(is_model_answer, "query")
        .when(F.col("ranking").isNotNull(), "ranking")
        .when(headlines.isNotNull(), "news")
        .otherwise("none")
    )
    distinct_questions = questions_df.select(
        "question", "route", "wants_news", "answered_by", "result_id", "row_count"
    ).distinct()
    findings_df = materialize_as_parquet(
        join_skewed(
            distinct_questions,
            _build_prompt_context(evidence.rows),
            ["result_id"],
            "left",
        )
        # Small enough to broadcast: one row for each of the ten routes.
        .join(F.broadcast(templates), "route").select(
            "question", basis.alias("basis"), findings.alias("findings")
        )
    )

    if model is not None:
        prompt = F.concat(
            F.lit("Question: "),
            strip(F.col("question")),
            F.lit("\nFindings:\n"),
            "findings",
        )
        prompts = findings_df.select("question", prompt.alias("prompt")).dropna()
        replies = call_per_row(
            prompts, "prompt", lambda text: model(_ANSWER_PROMPT, text), patience
        )
        findings_df = findings_df.join(
            replies.select("question", "reply"), "question", "left"
        )
        findings_df = findings_df.withColumn(
            "findings", F.coalesce(null_if_empty(strip(F.col("reply"))), "findings")
        )

    small_talk_reply = lookup(
        SMALL_TALK_REPLIES,
        questions.classify_small_talk(F.lower(strip(F.col("question")))),
    )
    answers = findings_df.select(
        "question", "basis", F.coalesce("findings", small_talk_reply).alias("answer")
    )
    answer = F.coalesce(
        "answer",
        F.when(F.isnull("error"), NO_ANSWER_REPLY).otherwise(MODEL_UNAVAILABLE_REPLY),
    ).alias("answer")
    columns = [
        "question_id",
        "route",
        "basis",
        "query",
        answer,
        "row_count",
        "result_id",
        "error",
    ]
    return join_skewed(questions_df, answers, ["question"]).select(*columns)
