"""Tests for API page parsing and pagination. The malformed response bodies are synthetic."""

import io
import json
import random
import sys
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import ingest
from marketlake.sources import pages, paging
from marketlake.sources.page_parser import Page
from marketlake.sources.paging import (
    HttpFetcher,
    PagingConfig,
    read_pages,
    replay_pages,
)
from tests.support import EDGE_CASE_PAGES, api_record, at, make_df, collect_sorted_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_page_bodies(spark, *bodies):
    texts = [
        body if body is None or isinstance(body, str) else json.dumps(body)
        for body in bodies
    ]
    rows = [(at(), index, text) for index, text in enumerate(texts)]
    return pages.explode_pages(make_df(spark, schemas.API_PAGES, rows))


def test_parses_supported_page_formats_and_skips_invalid_bodies(spark):
    invalid_bodies = [None, "", '"x"', "null", "12", "<html>"]
    invalid_bodies += ['[{"id":8},{"id"', '[{"id":8}] x', '[{"id":NaN}]', "[{'id':8}]"]
    records_df = parse_page_bodies(
        spark,
        [7, {"id": 1}, '{"id": 9}', None, [{"id": 9}], {}],
        {"data": [{"id": "02", "ID": 3, "slug": None}], "next": None},
        ' \n{"id": 12345678901234567890123, "data": "no list"} ',
        {"data": []},
        *invalid_bodies,
    )
    assert collect_sorted_rows(
        records_df, "page_offset", "pos", pages.field_text("id"), F.size("record")
    ) == [
        (0, 1, "1", 1),
        (0, 5, None, 0),
        (1, 0, "02", 3),
        (2, 0, "12345678901234567890123", 2),
    ]


def test_replay_preserves_all_records_in_edge_case_pages(spark):
    pages_df = make_df(
        spark,
        schemas.API_PAGES,
        [(at(), 2 * n, body) for n, body in enumerate(EDGE_CASE_PAGES)],
    )
    records_df = pages.explode_pages(replay_pages(pages_df))
    texts = [
        text
        for *_, text in collect_sorted_rows(
            records_df, "page_offset", "pos", pages.field_text("x")
        )
    ]
    assert texts[1::2] == list(EDGE_CASE_PAGES.values()) and set(texts[::2]) == {None}
    types_df = pages.profile_field_types(records_df).filter("field_name = 'x'")
    assert collect_sorted_rows(types_df, "json_type", "records") == [
        ("array", 1),
        ("number", 2),
        ("object", 1),
        ("string", 1),
    ]


@settings(max_examples=3000, deadline=None)
@given(
    st.lists(
        st.sampled_from([*'[]{},"\\0 ', "[0]", '{"data":', '"]"', "{}"]), max_size=7
    ).map("".join)
)
def test_page_parses_if_and_only_if_valid_json(body):
    try:
        value = json.loads(body)
    except ValueError:
        with pytest.raises(ValueError):
            Page(body)
        return
    if isinstance(value, dict):
        value = value["data"] if isinstance(value.get("data"), list) else [value]
    assert len(Page(body).elements) == (len(value) if isinstance(value, list) else 0)


def test_profiles_field_types(spark):
    values = (None, True, 1, 1.5, 1e300, "1", "[]", [], {"b": [1]})
    records_df = parse_page_bodies(spark, [{"a": value} for value in values], {"A": 1})
    counts = {
        (name, json_type): count
        for name, json_type, count, *_ in pages.profile_field_types(
            records_df
        ).collect()
    }
    expected = {
        "null": 1,
        "boolean": 1,
        "number": 3,
        "string": 2,
        "array": 1,
        "object": 1,
    }
    assert counts == {("A", "number"): 1} | {
        ("a", json_type): count for json_type, count in expected.items()
    }


def test_only_json_true_opens_or_closes_a_market(spark):
    flags = [{}, {"closed": None}, {"closed": "true", "archived": 1}]
    flags += [
        {"active": "true"},
        {"active": 1},
        {"active": None},
        {"closed": True},
        {"archived": True},
    ]
    records_df = parse_page_bodies(
        spark, [api_record(index, **overrides) for index, overrides in enumerate(flags)]
    )
    assert collect_sorted_rows(records_df.filter(ingest.is_open()), "pos") == [
        (0,),
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("inline_chars", [ingest.INLINE_SETTINGS_CHARS, 0])
def test_inlined_and_joined_keyword_sets_return_same_matches(spark, inline_chars):
    markets = [
        {"slug": "CSGO-final"},
        {"title": "Águilas (BO3)", "question": "Who?", "slug": "cs2"},
        {"title": 12},
        {},
    ]
    keyword_sets = [
        " csgo , ",
        "ÁGUILAS,águilas",
        "aguilas",
        "? cs2",
        ".*",
        "(bo3),12",
        " , ",
        None,
        "  csgo",
    ]
    texts_df = parse_page_bodies(spark, markets).select(
        "pos", ingest.search_text().alias("text")
    )
    matches_df = ingest.match_keyword_sets(
        texts_df,
        make_df(spark, schemas.KEYWORD_SETS, enumerate(keyword_sets)),
        inline_chars,
    )
    match_all_rows = [(set_id, pos) for set_id in (6, 7) for pos in range(4)]
    assert collect_sorted_rows(matches_df) == [
        (0, 0),
        (1, 1),
        (3, 1),
        (5, 1),
        (5, 2),
        *match_all_rows,
        (8, 0),
    ]


def test_filters_by_single_keyword_set(spark):
    records_df = parse_page_bodies(
        spark, [{"slug": "csgo-final"}, {"slug": "cs2-final"}]
    )
    assert collect_sorted_rows(
        ingest.filter_keywords(records_df, [" CSGO ", ""]), "pos"
    ) == [(0,)]
    assert ingest.filter_keywords(records_df, " , ").count() == 2


def expected_offsets(page_sizes, limit):
    """Return the offsets a sequential scan reads, given each offset's element count or "bare" for a single object."""
    offsets = [0]
    while page_sizes.get(offsets[-1]) not in (None, 0, "bare"):
        offsets.append(offsets[-1] + page_sizes[offsets[-1]])
    if page_sizes.get(offsets[-1]) != "bare":
        offsets.pop()
    counts = [
        1 if page_sizes[offset] == "bare" else page_sizes[offset] for offset in offsets
    ]
    expected_size = next((count for count in counts if count < limit), limit)
    return offsets[
        : next(
            (index + 1 for index, count in enumerate(counts) if count < expected_size),
            None,
        )
    ]


def test_span_pagination_matches_sequential_pagination(spark):
    rng, limit = random.Random(3), 5
    rows, expected = [], []
    for run in range(150):
        page_sizes, offset, default_size = {}, 0, rng.choice([2, 3, 5])
        for _ in range(rng.randint(1, 14)):
            size = (
                default_size
                if rng.random() < 0.85
                else rng.choice([None, 0, "bare", 1, 4, 5, 12])
            )
            if size is not None:
                page_sizes[offset] = size
            offset += size if isinstance(size, int) and size else 1
        page_sizes.setdefault(rng.randint(-2, offset), rng.choice([0, 3]))
        rows += [
            (at(run), start, json.dumps({} if size == "bare" else [0] * size))
            for start, size in page_sizes.items()
        ]
        expected += [(at(run), start) for start in expected_offsets(page_sizes, limit)]
    replayed_df = replay_pages(
        make_df(spark, schemas.API_PAGES, rows),
        PagingConfig(limit=limit, pause=0, span_pages=2),
    )
    assert collect_sorted_rows(replayed_df, "extracted_at", "page_offset") == expected


def test_long_run_needs_few_fetch_rounds(spark, monkeypatch):
    checkpoints = []
    original_checkpoint = paging.checkpoint
    monkeypatch.setattr(
        paging,
        "checkpoint",
        lambda df: checkpoints.append(df) or original_checkpoint(df),
    )
    pages_df = make_df(
        spark,
        schemas.API_PAGES,
        [(at(), 2 * index, "[1, 2]") for index in range(20_000)],
    )
    assert (
        replay_pages(pages_df, PagingConfig(limit=4, pause=0, max_spans=1_000)).count()
        == 20_000
    )
    assert len(checkpoints) == 5


class FlakyServer:
    """Serves ``total`` records at most 100 at a time, after failing each request ``failures`` times."""

    def __init__(self, log_path, total, failures):
        self.log = log_path
        self.total = total
        self.failures = failures
        self.seen = Counter()

    def __call__(self, run, parameters):
        with self.log.open("a") as file:
            file.write(json.dumps({**run, **parameters}) + "\n")
        offset = parameters["offset"]
        self.seen[offset] += 1
        if self.seen[offset] <= self.failures:
            raise OSError("try again")
        return json.dumps(
            [{"id": index} for index in range(offset, min(offset + 100, self.total))]
        )

    def requests(self):
        return [json.loads(line) for line in self.log.read_text().splitlines()]


def test_read_pages_passes_parameters_and_retries_twice(spark, tmp_path):
    server = FlakyServer(tmp_path / "log", total=250, failures=2)
    pages_df = read_pages(
        make_df(spark, "tag string", [("esports",)]),
        server,
        PagingConfig(pause=0, retry_delay=0),
    )
    assert collect_sorted_rows(
        pages.explode_pages(pages_df), pages.field("id").cast("int")
    ) == [(index,) for index in range(250)]
    assert pages_df.count() == 3
    parameters = {
        "tag": "esports",
        "active": "true",
        "closed": "false",
        "archived": "false",
        "limit": 500,
    }
    assert server.requests() == [
        {**parameters, "offset": offset} for offset in (0, 100, 200) for _ in range(3)
    ]


def test_read_pages_raises_after_three_failed_attempts(spark, tmp_path):
    server = FlakyServer(tmp_path / "log", total=250, failures=3)
    with pytest.raises(paging.FetchError, match="try again"):
        read_pages(
            make_df(spark, "tag string", [("esports",)]),
            server,
            PagingConfig(pause=0, retry_delay=0),
        )
    assert len(server.requests()) == 3


def test_ignores_fetch_errors_past_last_page(spark):
    def strict_server(run, parameters):
        if parameters["offset"] > 7:
            raise OSError("offset out of range")
        return json.dumps([{}] * min(2, 7 - parameters["offset"]))

    config = PagingConfig(pause=0, retry_delay=0, limit=2, span_pages=1)
    pages_df = read_pages(make_df(spark, "tag string", [("a",)]), strict_server, config)
    assert collect_sorted_rows(pages_df, "page_offset") == [(0,), (2,), (4,), (6,)]


def test_requests_are_rate_limited(spark):
    def fetch_timestamp(run, parameters):
        return json.dumps(
            [{"at": paging.time.monotonic()}] if parameters["offset"] < 3 else []
        )

    pages_df = read_pages(
        make_df(spark, "tag string", [("a",)]), fetch_timestamp, PagingConfig(pause=0.1)
    )
    first, second, third = (
        row[0]
        for row in collect_sorted_rows(
            pages.explode_pages(pages_df), pages.field("at").cast("double")
        )
    )
    assert min(second - first, third - second) >= 0.099


def test_http_fetcher_builds_url_and_rejects_non_json(monkeypatch):
    requested_urls, responses = [], [b"[]", b"<html>"]

    def fake_urlopen(request, timeout):
        requested_urls.append(request.full_url)
        return io.BytesIO(responses.pop(0))

    monkeypatch.setattr(paging, "urlopen", fake_urlopen)
    fetcher = HttpFetcher("https://api.example/markets")
    assert fetcher({"extracted_at": at(), "tag": "a b"}, {"offset": 5}) == "[]"
    assert requested_urls == ["https://api.example/markets?tag=a+b&offset=5"]
    with pytest.raises(ValueError):
        fetcher({}, {"offset": 0})
