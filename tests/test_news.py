"""Tests for feed parsing, team terms and headline matching. All headlines and malformed documents are synthetic."""

import random
from decimal import Decimal
from xml.etree import ElementTree

from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import news, terms
from marketlake.operators.substrings import find_substrings
from marketlake.sources import feeds
from marketlake.sources.tables import read_table
from tests.support import (
    at,
    evaluate,
    make_df,
    outcomes,
    price,
    collect_sorted_rows,
    rss,
)


def fetches(spark, *rows):
    """Build a news feeds DataFrame from (list_id, hour, xml) tuples, with feed IDs starting at 0."""
    feed_rows = [
        (n, list_id, at(hour), "outlet", xml)
        for n, (list_id, hour, xml) in enumerate(rows)
    ]
    return make_df(spark, schemas.NEWS_FEEDS, feed_rows)


def test_feed_parsing_handles_edge_case_documents(spark):
    def make_feed(content):
        return f'<rss xmlns:media="m"><channel><title>feed</title><item>{content}</item></channel></rss>'

    cases = {
        make_feed(
            "<title>\n\t a <![CDATA[<b>]]> &amp; &#233; </title><title>second</title>"
        ): ["a <b> & é"],
        make_feed(
            "<media:title>no</media:title><title xmlns='other'>no</title><title lang='es'>007</title>"
        ): ["007"],
        make_feed("<title/><title>second</title>"): [""],
        make_feed("<source><title>deeper</title></source>"): [""],
        make_feed(""): [""],
        "<x><channel/><channel><item/></channel><item/><channel><item><title>b</title></item></channel></x>": [
            "",
            "b",
        ],
        f"<?xml version='1.0'?><!-- <old> --><!DOCTYPE rss>{rss('a')}\n<!-- cached -->\n": [
            "a"
        ],
        rss("a", "b")[:-3]: [],
        rss("<![CDATA[</rss>]]>"): ["</rss>"],
        rss(*["a"] * 20_000): ["a"] * 20_000,
        rss("a") + "junk": [],
        rss("a") + rss("b"): [],
        rss("a &nbsp;"): [],
        "<html><body>Try later</body></html>": [],
        "": [],
        None: [],
    }
    assert evaluate(
        spark, lambda xml: feeds.items_of(xml)["title"], list(cases)
    ) == list(cases.values())
    assert evaluate(
        spark, lambda xml: feeds.items_of(xml, 0)["title"], [rss("a", "b")]
    ) == [["a"]]


def parse_items_strictly(document):
    try:
        items = ElementTree.fromstring(document).findall("channel/item")
    except ElementTree.ParseError:
        return []
    tags = ("title", "link", "pubDate")
    return [
        (n, *(item.findtext(tag, "").strip() for tag in tags))
        for n, item in enumerate(items)
    ]


def test_feed_parsing_matches_strict_parser_on_fuzzed_markup(spark):
    fragments = [
        '<link value="x">u</link>',
        "<rss>inner</rss>",
        "<title>a<!-- c -->b</title>",
    ]
    fragments += ["<TITLE>up</TITLE>", "<x:y/>"]
    fragments += [
        "<title>&own;</title>",
        "</item><ITEM/><item>",
        "<title>a</link>",
        "<media:title>m</media:title>",
        "\n",
    ]
    texts = [
        "real",
        "",
        " ",
        "null",
        "007",
        "a\r\n b",
        "&lt;&#233;",
        "&",
        "]]>",
        "\x01",
    ]
    texts += ["<![CDATA[]]>", "<![CDATA[<a>]]>"]
    fragments += [
        f"<{tag}>{text}</{tag}>"
        for tag in ("title", "link", "description")
        for text in texts
    ] + ["<title/>"]
    roots = [
        '<rss xmlns:media="m">',
        '<rss xmlns:media="m">',
        "<rss>",
        '<!DOCTYPE rss [<!ENTITY own "mine">]><rss>',
    ]
    rng = random.Random(1)
    template = "{}<channel>{}<item>{}{}</item><item>{}</item></channel></rss>"
    documents = [
        template.format(rng.choice(roots), *rng.choices(fragments, k=4))
        for _ in range(3000)
    ]
    for document, items in zip(
        documents, evaluate(spark, feeds.items_of, documents), strict=True
    ):
        assert list(map(tuple, items)) == parse_items_strictly(document), document


def test_feed_items_match_elementtree(spark, data_dir):
    feeds_df = read_table(spark, data_dir, "news_feeds")
    expected = []
    for feed_id, xml in collect_sorted_rows(feeds_df, "feed_id", "xml"):
        try:
            items = ElementTree.XML(xml or "").iterfind("channel/item")
        except ElementTree.ParseError:
            continue
        for pos, item in enumerate(items):
            expected.append(
                (
                    feed_id,
                    pos,
                    *(
                        item.findtext(tag, "").strip()
                        for tag in ("title", "link", "pubDate")
                    ),
                )
            )
    assert (
        collect_sorted_rows(
            feeds.explode_feed_items(feeds_df),
            "feed_id",
            "pos",
            "title",
            "url",
            "published",
        )
        == expected
    )


def test_extracts_terms_from_titles(spark):
    cases = {
        "Counter-Strike: Vitalis vs. NAVO (BO3)": [
            "Counter",
            "Strike Vitalis",
            "NAVO BO3",
        ],
        "Nouns vs G2 - BO3 - 2026": ["G2"],
        " v Alpha\tV.\tBeta VS vs Gamma ": ["v Alpha", "Beta", "vs Gamma"],
        "Alpha - vs Beta vs - Alpha - alpha": ["Alpha", "vs Beta", "alpha"],
        "🔥 Ñandúes O'Crew_2 | Волки vs x": ["Ñandúes O'Crew_2"],
        f"a b c d e - a b c d e f - {'x' * 40} - {'x' * 41} - Who Wins": [
            "a b c d e",
            "x" * 40,
        ],
        " " * 50_000 + "Alpha" + " " * 50_000 + "Team": ["Alpha Team"],
        None: [],
    }
    assert evaluate(
        spark, lambda title: terms.extract_terms(F.array(title)), list(cases)
    ) == list(cases.values())


def test_team_terms_respect_rules_and_row_order(spark):
    rows = [
        (1, 30, "Unread"),
        (1, 10, "Nouns vs Beta", "Gamma Team"),
        (1, 20, None, "Beta - Delta"),
        (2, 1, "1"),
    ]
    titles_df = make_df(spark, schemas.TITLE_LISTS, rows)
    rules = terms.TermRules(stop_terms=["BETA"], dropped_fragments=[], max_rows=2)
    assert collect_sorted_rows(terms.explode_team_terms(titles_df, rules)) == [
        (1, 1, "Nouns"),
        (1, 2, "Gamma Team"),
        (1, 3, "Delta"),
    ]
    (_, team_query), (_, base_query) = collect_sorted_rows(
        terms.build_news_search_queries(titles_df, terms.TermRules(max_terms=2))
    )
    assert team_query == f'{base_query} OR Beta OR "Gamma Team"'


def test_match_news_falls_back_to_first_items_only_without_matches(spark):
    def make_feed(match_pos):
        return rss(
            *("ALPHAS win" if pos == match_pos else f"story {pos}" for pos in range(45))
        )

    feeds_df = fetches(
        spark,
        (1, 0, make_feed(39)),
        (1, 0, make_feed(40)),
        (None, 0, make_feed(0)),
        (99, 0, make_feed(0)),
        (1, 0, "<rss"),
    )
    titles_df = make_df(spark, schemas.TITLE_LISTS, [(1, 1, "Alpha vs Beta")])
    actual = collect_sorted_rows(
        news.match_news(feeds_df, titles_df), "feed_id", "rank", "pos", "matched"
    )
    assert actual == [
        (0, 1, 39, True),
        *((feed_id, pos + 1, pos, False) for feed_id in (1, 2, 3) for pos in range(8)),
    ]


def test_archive_keeps_first_occurrence_and_latest_headline(spark):
    feeds_df = fetches(
        spark,
        (None, 9, rss(("edited", "u", "Sun, 01 Mar 2026 08:00:00 GMT"))),
        (
            None,
            5,
            rss(
                ("", "u", "Sun, 01 Mar 2026 04:00:00 +0200"),
                ("again", "u", ""),
                ("no link", " ", ""),
            ),
        ),
    )
    assert collect_sorted_rows(news.build_news_archive(feeds_df)) == [
        ("u", "", "edited", "outlet", at(2), at(5), 2)
    ]


def test_substring_join_matches_brute_force(spark):
    rng = random.Random(6)
    texts = [
        "".join(
            rng.choices("ab ñ🔥\n.?", [9, 9, 2, 1, 1, 1, 1, 1], k=rng.randrange(60))
        )
        for _ in range(150)
    ]
    texts += ["a" * 30_000 + "the very end"]
    needles = [
        text[start : start + rng.randrange(1, 50)]
        for text in texts
        for start in (0, rng.randrange(40))
    ]
    needles += ["the very end", "?", "?a", "absent"]
    matches_df = find_substrings(
        make_df(spark, "id int, text string", enumerate([*texts, None])),
        make_df(spark, "needle string", [(needle,) for needle in [*needles, "", None]]),
    )
    expected = {
        (n, needle)
        for n, text in enumerate(texts)
        for needle in needles
        if needle and needle in text
    }
    assert collect_sorted_rows(matches_df) == sorted(expected)


def test_links_latest_stories_to_markets_without_duplicates(spark):
    rng = random.Random(7)
    team_names = ["Alpha", "Alpha Two", "Beta", "Gamma", "Delta"]
    stories = [
        (
            f"u{n}",
            " beat ".join(rng.sample(team_names, 2)).upper(),
            at(rng.randrange(9)),
        )
        for n in range(60)
    ]
    teams_by_market = {
        f"m{n}": rng.sample([*team_names, "Unseen"], 2) for n in range(20)
    } | {"none": ["Unseen", "Yes"]}
    expected = []
    for market, teams in teams_by_market.items():
        matches = sorted(
            story
            for story in stories
            if any(team.upper() in story[1] for team in teams)
        )
        latest_stories = sorted(matches, key=lambda story: story[2], reverse=True)[:8]
        expected += [
            (market, rank, *story) for rank, story in enumerate(latest_stories, start=1)
        ]
    links_df = news.link_news_to_markets(
        make_df(
            spark,
            schemas.DIM_MARKET,
            [(market, " vs ".join(teams)) for market, teams in teams_by_market.items()],
        ),
        make_df(spark, "url string, title string, first_fetched_at timestamp", stories),
    )
    assert collect_sorted_rows(links_df) == sorted(expected)


def test_price_impact_requires_probability_before_and_after(spark):
    published_at = at(1, minutes=59)
    stories = [("u", "Alphas rest", published_at), ("v", "Beta", None)]
    dim_outcome = [
        *outcomes("a", "Alpha", "Beta"),
        *outcomes("b", "Beta", "Alpha"),
        *outcomes("c", "Alpha", "ALPHA"),
    ]
    probabilities = {
        "a:0": (0.2, 0.4),
        "b:1": (0.6, 0.6),
        "c:0": (0.1, None),
        "c:1": (0.9, 0.8),
        "a:1": (0.8, 0.6),
    }
    impact_df = news.compute_news_price_impact(
        make_df(spark, "url string, title string, published_at timestamp", stories),
        make_df(spark, schemas.DIM_OUTCOME, dim_outcome),
        make_df(
            spark,
            schemas.FACT_OUTCOME_SNAPSHOT,
            [
                price(h, o, p)
                for o in probabilities
                for h, p in zip((1, 4), probabilities[o])
            ],
        ),
    )
    assert collect_sorted_rows(impact_df) == [
        ("u", "ALPHA", published_at, 1, Decimal("0.9"), Decimal("0.8"), 0),
        ("u", "Alpha", published_at, 2, Decimal("0.4"), Decimal("0.5"), 1),
    ]
