"""Run slow external requests on the executors, one per row."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marketlake.schemas import STRING, struct
from marketlake.session import materialize_as_parquet, ship_package


class RequestPolicy(NamedTuple):
    """Concurrency and retry settings. ``concurrency`` is per task, and ``attempts`` includes the initial request."""

    concurrency: int = 8
    attempts: int = 3
    retry_delay: float = 1.0


def _call_with_retries(
    request_fn: Callable[[str], str], argument: str, policy: RequestPolicy
) -> tuple[str | None, str | None]:
    last_error = None
    for attempt in range(policy.attempts):
        time.sleep(attempt * policy.retry_delay)
        try:
            return request_fn(argument).encode(errors="replace").decode(), None
        except Exception as error:
            last_error = repr(error)
    return None, last_error


def call_per_row(
    df: DataFrame,
    input_col: str,
    request_fn: Callable[[str], str],
    policy: RequestPolicy,
) -> DataFrame:
    """Call ``request_fn`` on each value of ``input_col``, adding the result as ``reply`` or the last ``error``.

    A failed request does not affect the others. The result is materialized, so reading it does not repeat requests.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(policy.concurrency) as pool:
            for batch in batches:
                results = list(
                    pool.map(
                        lambda value: _call_with_retries(request_fn, value, policy),
                        batch[input_col].to_pylist(),
                    )
                )
                responses, errors = (
                    pa.array([result[index] for result in results], pa.string())
                    for index in (0, 1)
                )
                yield batch.append_column("reply", responses).append_column(
                    "error", errors
                )

    ship_package(df.sparkSession)
    repartitioned_df = df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return materialize_as_parquet(
        repartitioned_df.mapInArrow(
            process_batches,
            StructType([*df.schema, *struct(reply=STRING, error=STRING)]),
        )
    )
