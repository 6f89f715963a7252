"""Small test datasets and helpers. All texts are synthetic."""

import os
import re
from random import Random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "a\x00b c\x00",
    "  two  spaces \n\n and  lines\r\n\r\n ",
    "no\xa0break   wide　 \x85 x \x1c y",
    "Ünïcödé ÉCOLE 中文字符 🙂🙂 नमस्ते мир",
    "<s> </s> <unk> <0x41> ▁mark ▁ <|endoftext|> a<|endoftext|>b  <|endoftext|>",
    "it's they're 12345 3.14 ... !!",
    "x" * 3000,
    " " * 200 + "indented",
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    seed,
    num_words,
    syllables=("ta", "ne", "ori", "su", "lem", "ka", "vo", "ist", "ur", "de"),
):
    """Generate ``num_words`` words from random syllables, split into sentences."""
    rng, tokens = Random(seed), []
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 4])))
        tokens.append(word + "." * (position % 11 == 0 or position == num_words))
    return " ".join(tokens)


def documents(spark, texts):
    return spark.createDataFrame(
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_clashing_columns(df, *names):
    """Add columns to ``df`` whose names collide with an operator's output and intermediate columns."""
    clashing_names = {
        "row",
        "key",
        "size",
        "group",
        "count",
        "result",
        "odd.`name",
        *names,
    } - set(df.columns)
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name.replace('`', '``')}`" for name in sorted(clashing_names)),
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
