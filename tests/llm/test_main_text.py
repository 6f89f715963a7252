import html
import re

import numpy as np
import pytest

from marketlake.llm import queries
from marketlake.llm.decision_tree import predict, fit_tree
from marketlake.llm.html_blocks import FEATURES, flatten
from marketlake.llm.html_examples import generate_example_pages
from marketlake.llm.main_text import (
    default_classifier,
    extract_main_text,
    extract_text_batch,
    train_classifier,
)
from tests.llm.corpus import prose, with_clashing_columns

# Synthetic pages with hand-written layouts that differ from the default classifier's training data.
BLOCKS = ["A headline", prose(1, 60), "Yes.", prose(2, 45)]
ARTICLE = "<h1>{}</h1><p>{}</p><p>{}<p>{}</p>".format(*BLOCKS)
SECTIONS = "<section><h1>{}</h1><p>{}</section><section><p>{}<p>{}</section>".format(
    *BLOCKS
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/c">Contact</a></ul>'
COMMENTS = f"<div><b>A reader</b><p>{prose(3, 50)}</p></div><div><b>Another</b><p>{prose(4, 70)}</p></div>"
LAYOUTS = [
    ARTICLE,
    f"<article>{ARTICLE}</article>",
    f"<nav>{MENU}</nav>{ARTICLE}<footer>{prose(9, 30)}</footer>",
    f'<div>{ARTICLE}</div><div><div class="post"><a href="/">More</a> {prose(10, 8)}</div></div>',
    f'<header>{MENU}</header><main><article>{ARTICLE}<section class="comments">{COMMENTS}</section></article></main>',
    f'<body class="has-sidebar"><form><div id="mainContent"><div class="entry">{ARTICLE}</div></div>{MENU}</form>',
    f"<form><div>{MENU}</div><div>{ARTICLE}</div><div>Small print</div></form>",
    f'<div class="content-with-sidebar"><div>{ARTICLE}</div><div class="sidebar">{COMMENTS}</div></div>',
    f'<article class="share-enabled">{ARTICLE}</article><article class="teaser"><p>{prose(11, 30)}</article>',
    f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{prose(5, 20)}</table><div>All rights reserved</div>",
    f"<div>{prose(6, 35)} <button>OK</button></div><div>{MENU}</div><div>{ARTICLE}</div><div>{COMMENTS}</div>",
    f'<article>{ARTICLE}<aside>{prose(7, 40)}</aside><p hidden>unseen</p></article><div id="comments"><article>{COMMENTS}',
    f"<nav>{MENU}</nav><article>{SECTIONS}</article>",
    "<article><header><h1>{}</h1></header><div><div><p>{}<p>{}<p>{}</div></div></article><p>Legal".format(
        *BLOCKS
    ),
    f"<div><h1>The site</h1><p>Its motto</p></div><article>{ARTICLE.replace('h1>', 'h2>')}</article><div>{COMMENTS}</div>",
]


@pytest.mark.parametrize("page", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_unseen_layouts(page):
    assert extract_text_batch([page], default_classifier()) == ["\n".join(BLOCKS)]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp;lt; <b>b</b>c &#233;&copy;\n\t d </p>", ["a &lt; bc é© d"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style>a<!-- <p>no</p> -->b',
            ["ab"],
        ),
        ("one<br>line<br> <br>next<P TITLE='a>b'>1 < 2", ["one line", "next", "1 < 2"]),
        ('<p>a<span style="display: none">x<span>y</span>z</span>b</div></b>', ["ab"]),
        (f"<![odd]><p>a&#{'9' * 5000};b&#000000000065;", ["a�bA"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=range(6),
)
def test_flatten_handles_edge_case_markup(page, blocks):
    assert flatten(page)[0] == blocks


def test_block_features_include_adjacent_blocks():
    features = dict(
        zip(
            FEATURES,
            flatten(
                '<p><a href="/">ab</a></p><p>x y z</p><p>abc <a href="/">d</a></p>'
            )[1][1],
        )
    )
    expected = {
        "words": 3,
        "previous_words": 1,
        "previous_link_density": 1,
        "next_words": 2,
        "next_link_density": 0.2,
    }
    assert expected.items() <= features.items()


def test_default_classifier_held_out_accuracy():
    is_correct = []
    for page, main_text in generate_example_pages(1300)[1000:]:
        blocks, features = flatten(page)
        predictions = predict(default_classifier(), np.array(features, float))
        is_correct += [
            is_main_text == (block in main_text.split("\n"))
            for block, is_main_text in zip(blocks, predictions)
        ]
    assert np.mean(is_correct) > 0.96


def test_held_out_exact_match_rate_by_markup_style():
    pages, expected = zip(*generate_example_pages(2100)[900:])
    exact_matches = np.array(
        extract_text_batch(pages, default_classifier()), object
    ) == np.array(expected, object)
    semantic_rate, named_rate, unnamed_rate = exact_matches.reshape(-1, 3).mean(axis=0)
    assert min(semantic_rate, named_rate) > 0.97 and unnamed_rate > 0.62


def test_decision_tree_learns_feature_interaction():
    features = np.random.default_rng(0).random((2000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.8)
    assert (
        predict(fit_tree(features[:1500], labels[:1500], 4, 2), features[1500:])
        == labels[1500:]
    ).mean() > 0.98


def test_custom_training_labels_change_extracted_text(spark):
    training_rows = [
        (f"<p>{prose(n, 3)}</p><p>{prose(n, 40)}</p>", prose(n, 3)) for n in range(30)
    ] + [(None, None)]
    tree = train_classifier(
        spark.createDataFrame(training_rows, "html string, main_text string"),
        max_pages=20,
    )
    assert extract_text_batch([f"<p>{prose(50, 45)}</p><p>only this</p>"], tree) == [
        "only this"
    ]


def test_extract_main_text_handles_edge_case_rows(spark):
    long_text = prose(8, 400_000)
    rows = [
        (None, None),
        (1, ""),
        (2, f"<nav>{MENU}</nav>"),
        *2 * [(3, f"<article><p>{long_text}</article>")],
    ]
    pages = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "text"
    )
    assert [row.text for row in extract_main_text(pages).collect()] == [
        "",
        "",
        "",
        long_text,
        long_text,
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_page_texts_query_extracts_article_text(spark, data_dir):
    result_df = queries.page_texts(spark, data_dir).join(
        queries.read_corpus(spark, data_dir, "pages"), "page_id"
    )
    for row in result_df.collect():
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        assert row.text == "\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )
