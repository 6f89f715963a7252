"""Download news feeds on the executors."""

from datetime import UTC, datetime
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.times import instant
from marketlake.operators.requests import RequestPolicy, call_per_row


def download_feeds(
    outlets: DataFrame,
    fetched_at: datetime | None = None,
    timeout: float = 20.0,
    policy: RequestPolicy = RequestPolicy(),
) -> DataFrame:
    """Download each feed in ``outlets``, returning one news feed table row per ``source`` and ``url``.

    An outlet that is still unreachable after all retries gets a null ``xml`` and does not fail the others. The
    result is materialized, so reading it does not repeat the downloads.
    """

    def download(url: str) -> str:
        with urlopen(
            Request(url, headers={"User-Agent": "marketlake"}), timeout=timeout
        ) as response:
            return response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )

    fetch_ts = instant(fetched_at or datetime.now(UTC))
    return call_per_row(
        outlets.select("source", "url"), "url", download, policy
    ).select(
        F.xxhash64("source", "url", fetch_ts).alias("feed_id"),
        F.lit(None).cast("long").alias("list_id"),
        fetch_ts.alias("fetched_at"),
        "source",
        F.col("reply").alias("xml"),
    )
