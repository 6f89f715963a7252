"""Main text extraction for web pages: a decision tree classifies each block by its own and its neighbours' features."""

from collections.abc import Iterable
from functools import cache
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import make_chunked_text_udf, utf8_text_column
from marketlake.llm.decision_tree import Tree, predict, fit_tree
from marketlake.llm.html_blocks import FEATURES, flatten
from marketlake.llm.html_examples import generate_example_pages


def _to_feature_matrix(rows: list[tuple]) -> np.ndarray:
    return np.array(rows, float).reshape(len(rows), len(FEATURES))


def _train(
    pages: Iterable[tuple[str, str]],
    max_depth: int = 12,
    min_leaf: int = 5,
    min_gain: float = 1.5e-4,
) -> Tree:
    features, labels = [], []
    for html, main_text in pages:
        blocks, block_features = flatten(html)
        content_blocks = set(main_text.split("\n"))
        features += block_features
        labels += [block in content_blocks for block in blocks]
    return fit_tree(
        _to_feature_matrix(features),
        np.array(labels, bool),
        max_depth,
        min_leaf,
        min_gain * len(labels),
    )


@cache
def default_classifier() -> Tree:
    """Return a decision tree trained on the built-in example pages."""
    return _train(generate_example_pages())


def train_classifier(
    labelled: DataFrame, max_pages: int = 2_000, **tree_params: int
) -> Tree:
    """Train a decision tree on rows of ``html`` and the expected ``main_text``, which has one block per line.

    Samples at most ``max_pages`` pages by hash. ``tree_params`` accepts ``max_depth``, ``min_leaf`` and ``min_gain``,
    the minimum improvement per split as a fraction of all blocks. Nulls are treated as empty strings. If there are
    no training blocks, the tree keeps everything.
    """
    pages = labelled.select(
        utf8_text_column("html").alias("html"),
        utf8_text_column("main_text").alias("main_text"),
    )
    return _train(
        pages.orderBy(F.xxhash64("html", "main_text")).limit(max_pages).collect(),
        **tree_params,
    )


def extract_text_batch(pages: Iterable[str], classifier: Tree) -> list[str]:
    flattened = [flatten(html) for html in pages]
    keep_flags = iter(
        predict(
            classifier,
            _to_feature_matrix([row for _, rows in flattened for row in rows]),
        ).tolist()
    )
    return [
        "\n".join(compress(blocks, islice(keep_flags, len(blocks))))
        for blocks, _ in flattened
    ]


def extract_main_text(
    pages: DataFrame, classifier: Tree | None = None, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column to ``pages`` with the main content blocks in document order, one per line.

    Null, empty or boilerplate-only pages produce an empty string. All rows are preserved, including duplicates, and
    an existing ``text`` column is overwritten. No shuffle is required.
    """
    tree = default_classifier() if classifier is None else classifier
    extract_udf = make_chunked_text_udf(
        pages.sparkSession,
        lambda chunk: pa.array(extract_text_batch(chunk.to_pylist(), tree)),
        "string",
    )
    return pages.withColumn("text", extract_udf(utf8_text_column(html)))
