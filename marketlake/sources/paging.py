"""Read offset-paginated JSON endpoints on the executors.

Each page determines the next offset, so a scan is inherently sequential. To keep one long run from becoming
one long task, a run is split into spans of pages. The first span discovers the server's page size. Later
spans are fetched speculatively in parallel, assuming that size holds, and a span is accepted only if the
previous one ended exactly at its start offset. The result always matches that of a sequential scan.
"""

import math
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any, NamedTuple
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.operators.skew import join_skewed
from marketlake.schemas import BOOLEAN, LONG, STRING, struct
from marketlake.session import checkpoint, materialize_as_parquet, ship_package
from marketlake.sources.page_parser import Page

# Takes the columns of a run and the parameters of one request. Returns the body, or None if there is no page.
Fetcher = Callable[[Mapping[str, Any], Mapping[str, Any]], str | None]

OPEN_MARKET_PARAMS = {"active": "true", "closed": "false", "archived": "false"}

# Task output schema: each row is either a page with its body or the end cursor of a span.
_SCAN_STEP_SCHEMA = struct(
    span=LONG,
    page_offset=LONG,
    body=STRING,
    stride=LONG,
    server_size=LONG,
    turn=BOOLEAN,
    error=STRING,
)
# A task flushes its buffered pages once they reach this many characters.
_FLUSH_CHARS = 8_000_000
# Target bytes of recorded pages per task. Spark sends Python thousands of spans at a time, each with all its pages.
_RECORDED_BYTES = 16_000_000


class FetchError(OSError):
    """Raised when a required page could not be fetched after all retries."""


@dataclass(frozen=True)
class PagingConfig:
    """Pagination, retry and rate limit settings for an endpoint.

    ``limit`` and ``options`` are sent with every request. A request is tried up to ``attempts`` times,
    ``retry_delay`` seconds apart, and each task waits ``pause`` seconds after every request. A task reads
    about ``span_pages`` pages of a run, and at most ``max_spans`` tasks work on one run concurrently.

    ``requests_per_second`` is a global rate limit across tasks, runs and retries. If ``strict``, a missing, empty
    or malformed page is treated as a failed request rather than the end of its run.
    """

    limit: int = 500
    options: Mapping[str, str] = field(default_factory=OPEN_MARKET_PARAMS.copy)
    attempts: int = 3
    retry_delay: float = 2.0
    pause: float = 0.2
    span_pages: int = 20
    max_spans: int = 8
    requests_per_second: float | None = None
    strict: bool = False

    def __post_init__(self) -> None:
        if min(self.limit, self.attempts, self.span_pages, self.max_spans) < 1:
            raise ValueError(
                "limit, attempts, span_pages and max_spans must be at least 1"
            )
        if self.requests_per_second is not None and not self.requests_per_second > 0:
            raise ValueError("requests_per_second must be above 0")


# Replaying recorded pages needs no throttling.
REPLAY_PAGING = PagingConfig(pause=0, retry_delay=0, max_spans=1 << 20)


class ScanResult(NamedTuple):
    """The fetched ``pages`` and all ``runs``, with ``failed_offset`` and ``error`` set for failed runs."""

    pages: DataFrame
    runs: DataFrame

    def all_pages(self) -> DataFrame:
        """Return the pages, or raise :class:`FetchError` if any run failed."""
        if error := self.runs.agg(F.min("error")).first()[0]:
            raise FetchError(error)
        return self.pages


@dataclass(frozen=True)
class HttpFetcher:
    """Fetches pages with GET requests. A run's columns other than ``extracted_at`` are sent as query parameters."""

    url: str
    timeout: float = 30.0

    def __call__(self, run: Mapping[str, Any], parameters: Mapping[str, Any]) -> str:
        query = {
            name: value for name, value in run.items() if name != "extracted_at"
        } | dict(parameters)
        request_url = f"{self.url}{'&' if '?' in self.url else '?'}{urlencode(query)}"
        request = Request(
            request_url,
            headers={"Accept": "application/json", "User-Agent": "marketlake"},
        )
        with urlopen(request, timeout=self.timeout) as response:
            body = response.read().decode()
        # A truncated or HTML response raises here and is retried, instead of ending the scan early.
        Page(body)
        return body


def read_pages(
    runs_df: DataFrame, fetcher: Fetcher, paging: PagingConfig | None = None
) -> DataFrame:
    """Scan the endpoint once per row of ``runs_df`` and return its columns plus ``page_offset`` and ``body``.

    A scan starts at offset 0 and advances by the number of elements received. The first page with fewer than
    ``limit`` elements sets the server's page size. An even shorter page or a bare object is the last page, and a
    missing or empty page also ends the scan. Fetched pages are checkpointed, so they are not refetched later.
    """
    return scan_endpoint(runs_df, fetcher, paging or PagingConfig()).all_pages()


def scan_endpoint(
    runs_df: DataFrame, fetcher: Fetcher, paging: PagingConfig
) -> ScanResult:
    """Like :func:`read_pages`, but report failed runs in the result without affecting other runs."""

    def repartition_across_cores(spans_df: DataFrame) -> DataFrame:
        return spans_df.repartition(
            runs_df.sparkSession.sparkContext.defaultParallelism
        )

    return _run_scan(
        runs_df,
        paging,
        repartition_across_cores,
        lambda span: partial(fetcher, span["run"]),
    )


def replay_pages(pages: DataFrame, paging: PagingConfig | None = None) -> DataFrame:
    """Scan every run as :func:`read_pages` does, using the recorded ``pages`` instead of a live endpoint."""
    return scan_recorded_pages(pages, paging or REPLAY_PAGING).all_pages()


def scan_recorded_pages(pages: DataFrame, paging: PagingConfig) -> ScanResult:
    """Like :func:`replay_pages`, but report failed runs in the result without affecting other runs."""
    recorded_df = pages.select(
        F.struct("extracted_at").alias("run"), "page_offset", "body"
    )
    total_bytes = pages.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    num_tasks = max(
        math.ceil(total_bytes / _RECORDED_BYTES),
        pages.sparkSession.sparkContext.defaultParallelism,
    )

    def attach_recorded_pages(spans_df: DataFrame) -> DataFrame:
        # Each span receives only the pages in its own offset range, never those of the whole run.
        first_spans_df = spans_df.where(F.col("span") == 0).select(
            "run", "start", "stop"
        )
        span_index = F.floor(
            (F.col("page_offset") - F.col("start")) / (F.col("stop") - F.col("start"))
        )
        span_pages_df = (
            join_skewed(recorded_df, first_spans_df, ["run"])
            .where(F.col("page_offset") >= F.col("start"))
            .select(
                "run",
                span_index.alias("span"),
                F.struct("page_offset", "body").alias("page"),
            )
            # The aggregation would otherwise reuse the join's partitions, which hold whole runs.
            .repartition(num_tasks, "run", "span")
            .groupBy("run", "span")
            .agg(F.map_from_entries(F.collect_list("page")).alias("served"))
        )
        return spans_df.repartition(num_tasks, "run", "span").join(
            span_pages_df, ["run", "span"], "left"
        )

    def make_replay_fetcher(span: dict) -> Callable:
        bodies_by_offset = dict(span["served"] or ())
        return lambda parameters: bodies_by_offset.get(parameters["offset"])

    return _run_scan(
        pages.select("extracted_at"), paging, attach_recorded_pages, make_replay_fetcher
    )


def _run_scan(
    runs_df: DataFrame, paging: PagingConfig, distribute: Callable, connect: Callable
) -> ScanResult:
    """Fetch spans in successive waves until every run has finished.

    ``distribute`` partitions the spans across tasks, and ``connect`` turns one span into a function that takes
    request parameters and returns a response body.
    """
    cursors_df = runs_df.distinct().select(
        F.struct(*runs_df.columns).alias("run"),
        F.lit(0).cast(LONG).alias("page_offset"),
        F.lit(paging.limit).cast(LONG).alias("stride"),
        F.lit(None).cast(LONG).alias("server_size"),
        F.lit(1).cast(LONG).alias("width"),
    )
    schema = StructType([cursors_df.schema["run"], *_SCAN_STEP_SCHEMA])
    ship_package(runs_df.sparkSession)

    page_dfs, finished_run_dfs = [], []
    while True:
        spans_df = _plan_next_spans(cursors_df, paging)
        distributed_df = distribute(spans_df)
        interval = 0.0
        if paging.requests_per_second:
            # Split the rate limit evenly across a fixed number of tasks so they need no coordination.
            num_tasks = (
                min(
                    spans_df.count(),
                    runs_df.sparkSession.sparkContext.defaultParallelism,
                )
                or 1
            )
            distributed_df = distributed_df.repartition(num_tasks)
            interval = num_tasks / paging.requests_per_second
        fetch_batches = partial(
            _walk_batches, connect, paging, interval, to_arrow_schema(schema)
        )
        steps_df = checkpoint(distributed_df.mapInArrow(fetch_batches, schema))
        # A run's cutoff (``turn``) is the first span after which speculation failed or the scan or wave ended.
        cursor = F.struct("span", "page_offset", "stride", "server_size", "error")
        cutoffs_df = (
            steps_df.where("turn").groupBy("run").agg(F.min(cursor).alias("at"))
        )
        fetched_df = join_skewed(steps_df.dropna(subset="body"), cutoffs_df, ["run"])
        page_dfs.append(
            fetched_df.where(F.col("span") <= F.col("at.span")).select(
                "run.*", "page_offset", "body"
            )
        )

        status_exprs = [
            "run.*",
            "nvl2(at.error, at.page_offset, NULL) AS failed_offset",
            "at.error",
        ]
        finished_run_dfs.append(
            cutoffs_df.where("at.stride = 0").selectExpr(*status_exprs)
        )
        unfinished_df = cutoffs_df.select("run", "at.*").where("stride > 0")
        if unfinished_df.isEmpty():
            return ScanResult(
                reduce(DataFrame.unionByName, page_dfs),
                reduce(DataFrame.unionByName, finished_run_dfs),
            )
        # Scale each run's next wave with the number of spans accepted in this one, up to max_spans.
        cursors_df = materialize_as_parquet(
            unfinished_df.withColumn(
                "width", F.least(8 * (F.col("span") + 1), F.lit(paging.max_spans))
            )
        )


def _plan_next_spans(cursors_df: DataFrame, paging: PagingConfig) -> DataFrame:
    """Plan the next ``width`` spans of each run, assuming every page has ``stride`` elements."""
    span_length = F.col("stride") * paging.span_pages
    last_span = F.col("width") - 1
    start = F.col("page_offset") + F.col("span") * span_length
    return cursors_df.withColumn(
        "span", F.explode(F.sequence(F.lit(0), last_span))
    ).select(
        "run",
        "span",
        "server_size",
        start.alias("start"),
        (start + span_length).alias("stop"),
        (F.col("span") == last_span).alias("last_of_wave"),
    )


def _walk_batches(
    connect: Callable,
    paging: PagingConfig,
    interval: float,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_chars, last_request_time = [], 0, time.monotonic()

    def fetch_with_rate_limit(fetch: Callable, parameters: dict) -> str | None:
        nonlocal last_request_time
        time.sleep(max(0.0, last_request_time + interval - time.monotonic()))
        last_request_time = time.monotonic()
        return fetch(parameters)

    # A replayed span includes all its pages, so convert one span at a time to Python objects to limit memory use.
    for span in (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    ):
        for step in _fetch_span(
            span, partial(fetch_with_rate_limit, connect(span)), paging
        ):
            rows.append({"run": span["run"], "span": span["span"], **step})
            buffered_chars += len(step.get("body", "")) + 100
            if buffered_chars >= _FLUSH_CHARS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _fetch_span(span: dict, fetch: Callable, paging: PagingConfig) -> Iterator[dict]:
    """Yield the pages of one span, followed by its end cursor. A ``stride`` of 0 ends the scan."""
    offset = span["start"]
    server_size = span["server_size"]
    stride = None
    while stride != 0 and offset < span["stop"]:
        try:
            body, page_size, is_bare = _fetch_page(
                fetch,
                {**paging.options, "limit": paging.limit, "offset": offset},
                paging,
            )
        except Exception as error:
            # Report the error instead of raising it, since this span may turn out to be past the end of its run.
            error_message = f"offset {offset} of {span['run']}: {error!r}"
            yield {
                "page_offset": offset,
                "stride": 0,
                "turn": True,
                "error": error_message,
            }
            return
        if page_size or paging.strict:
            yield {"page_offset": offset, "body": body}
        if server_size is None and page_size < paging.limit:
            server_size = page_size
        stride = 0 if is_bare or page_size < (server_size or 0) else page_size
        offset += page_size
    matches_prediction = stride > 0 and (offset, server_size) == (
        span["stop"],
        span["server_size"],
    )
    is_cutoff = span["last_of_wave"] or not matches_prediction
    yield {
        "page_offset": offset,
        "stride": stride,
        "server_size": server_size,
        "turn": is_cutoff,
    }


def _fetch_page(
    fetch: Callable, parameters: dict, paging: PagingConfig
) -> tuple[str | None, int, bool]:
    """Fetch a page with retries and return its body, its element count and whether it is a bare object."""
    failures = 0
    while True:
        try:
            body = fetch(parameters)
            shape = _shape(body, paging.strict)
        except Exception:
            failures += 1
            if failures == paging.attempts:
                raise
            time.sleep(paging.pause + paging.retry_delay)
        else:
            time.sleep(paging.pause)
            return body, *shape


def _shape(body: str | None, strict: bool) -> tuple[int, bool]:
    try:
        page = Page(body)
    except ValueError:
        if strict:
            raise
        return 0, False
    return len(page.elements), page.is_bare
