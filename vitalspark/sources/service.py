"""Source for the paginated record service: takes a DataFrame of fetches and returns their pages.

A *fetch* requests one collection over one time range. Its row has ``request_id``, ``endpoint`` and
``window_start``, and optionally ``user_id``, ``until`` and ``page_size``. ``read`` adds

* ``outcome``: ``ok``, or ``missing_page``, ``retries_exhausted``, ``refused``, ``bad_body``,
  ``repeated_token``, ``too_many_pages`` or ``unreachable``, with an explanation in ``detail``;
* ``page_no`` and ``page_token`` of the last requested page and, if the service rejected it, its
  ``status_code`` and ``service_text``;
* ``pages``, the number of valid pages, their ``elements`` in order, and their record count in ``records_seen``;
* ``attempts`` and ``wait_seconds``, the request count and total backoff time of the fetch.
"""

import sys
import time
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from vitalspark import schemas
from vitalspark.functions.json_text import is_object
from vitalspark.functions.sql import to_columns, eval_once
from vitalspark.operators.normalize import add_missing_columns
from vitalspark.operators.pages import (
    page_elements_sql,
    page_error_sql,
    filter_reachable_replies,
    parse_responses,
    follow_pagination,
)
from vitalspark.operators.ranges import page_size
from vitalspark.schemas import BIGINT, FETCH_KEY, INT, TIMESTAMP
from vitalspark.session import repartition_small_scan, stage
from vitalspark.sources import paging
from vitalspark.sources.paging import (
    DEFAULT_RETRY_POLICY,
    Fetch,
    FetchPage,
    PageRequest,
    RetryPolicy,
)

# Pickle these modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(paging)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FETCH_OPTIONS_SCHEMA = schemas.struct(user_id=BIGINT, until=TIMESTAMP, page_size=INT)
_FETCH_RESULT_SCHEMA = pa.schema(
    {
        "outcome": pa.string(),
        "problem": pa.string(),
        "page_no": pa.int32(),
        "page_token": pa.string(),
        "status_code": pa.int32(),
        "service_text": pa.string(),
        "bodies": pa.list_(pa.string()),
        "attempts": pa.int64(),
        "wait_seconds": pa.float64(),
    }
)
_ERROR_DETAIL_EXPR = """CASE outcome
    WHEN 'missing_page' THEN 'no response'
    WHEN 'repeated_token' THEN 'page ' || page_no || ' leads back to an earlier one'
    WHEN 'too_many_pages' THEN 'no end after ' || page_no || ' pages'
    ELSE coalesce(problem, 'status ' || status_code || coalesce(': ' || nullif(service_text, ''), '')) END AS detail"""

# Each task yields its results after this many fetches to bound memory usage.
_FETCHES_PER_BATCH = 256


class PagedService(Protocol):
    """Interface for executing a DataFrame of fetches. ``live`` indicates that unnecessary fetches have a real cost."""

    live: bool

    def read(self, fetches: DataFrame) -> DataFrame:
        """Return the fetches with their pages and outcomes."""


class LiveService:
    """Fetches pages using a caller-supplied function that handles URLs and credentials.

    The function runs on executors, in at most ``connections`` concurrent tasks. Any exception it raises fails
    only the current fetch. Every action on the result calls the service again, so write the
    result to storage before reusing it, as the load jobs do.
    """

    live = True

    def __init__(
        self,
        fetch_page: FetchPage,
        *,
        connections: int | None = None,
        limits: RetryPolicy = DEFAULT_RETRY_POLICY,
        pause: Callable[[float], object] = time.sleep,
    ):
        self.new_fetch = partial(Fetch, fetch_page, pause, limits)
        self.connections = connections

    def read(self, fetches: DataFrame) -> DataFrame:
        """Return the fetches with their pages and outcomes.

        The client extracts only the next token from each page. Records are parsed the same way as for recorded
        pages, and an unparseable page fails its fetch.
        """
        request_expr = (
            "struct(user_id, endpoint, unix_micros(window_start) AS start, unix_micros(until) AS end,"
            f" {page_size('page_size')} AS page_size) AS request"
        )
        num_partitions = (
            self.connections or fetches.sparkSession.sparkContext.defaultParallelism
        )
        output_schema = schemas.struct(
            fetches.schema, from_arrow_schema(_FETCH_RESULT_SCHEMA)
        )
        first_invalid_page_expr = f"int(array_position(transform(bodies, body -> {is_object('body')}), false))"
        valid_bodies_expr = (
            "IF(unreadable > 0, slice(bodies, 1, unreadable - 1), bodies)"
        )
        elements_expr = (
            f"transform({valid_bodies_expr}, body -> {page_elements_sql('body')})"
        )
        return (
            add_missing_columns(fetches, _FETCH_OPTIONS_SCHEMA)
            .selectExpr(*fetches.columns, request_expr)
            .repartition(num_partitions, *FETCH_KEY)
            .mapInArrow(partial(_run_fetches, new_fetch=self.new_fetch), output_schema)
            .selectExpr("*", f"{eval_once(first_invalid_page_expr)} AS unreadable")
            .selectExpr(
                "* EXCEPT (outcome, problem, bodies, unreadable)",
                "IF(unreadable > 0, 'bad_body', outcome) AS outcome",
                f"IF(unreadable > 0, {page_error_sql('bodies[unreadable - 1]')}, problem) AS problem",
                f"{eval_once(elements_expr)} AS elements",
            )
            .selectExpr(
                "* EXCEPT (problem)",
                "bigint(size(elements)) AS pages",
                "bigint(size(array_compact(flatten(elements)))) AS records_seen",
                _ERROR_DETAIL_EXPR,
            )
        )


class RecordedService:
    """Replays fetches from a table of recorded responses, without network calls, sleeps or Python UDFs.

    Responses are collected per fetch for replay. If a fetch has more than ``max_responses``, joins first
    filter them to those reachable through its page tokens.
    """

    live = False

    def __init__(
        self,
        responses: DataFrame,
        *,
        limits: RetryPolicy = DEFAULT_RETRY_POLICY,
        max_responses: int = 2_000,
    ):
        self.responses = responses
        self.limits = limits
        self.max_responses = max_responses

    def fetches(self) -> DataFrame:
        """Return all recorded fetches, each with the ID of its first response."""
        agg_exprs = (
            "max(window_end) AS until",
            "min(response_id) AS first_response_id",
        )
        return self.responses.groupBy(*FETCH_KEY).agg(*to_columns(*agg_exprs))

    def read(self, fetches: DataFrame) -> DataFrame:
        """Return the fetches with their pages and outcomes."""
        return self._replay(fetches, carried=["elements"])

    def audit(self, fetches: DataFrame) -> DataFrame:
        """Like ``read``, but omit ``elements`` to avoid shuffling the records."""
        return self._replay(fetches, carried=[])

    def _replay(self, fetches: DataFrame, carried: Sequence[str]) -> DataFrame:
        replayed_df = follow_pagination(
            fetches, self._bounded_replies(), self.limits, carried
        )
        return replayed_df.selectExpr("* EXCEPT (problem)", _ERROR_DETAIL_EXPR)

    def _bounded_replies(self) -> DataFrame:
        oversized_df = (
            self.responses.groupBy(*FETCH_KEY)
            .count()
            .where(f"count > {self.max_responses}")
        )
        if oversized_df.isEmpty():
            return parse_responses(repartition_small_scan(self.responses, *FETCH_KEY))
        oversized_keys_df = stage(oversized_df, "large-fetches")
        small_df, large_df = (
            parse_responses(
                self.responses.join(oversized_keys_df, list(FETCH_KEY), how)
            )
            for how in ("anti", "semi")
        )
        return small_df.unionByName(filter_reachable_replies(large_df, self.limits))


def _run_fetches(
    batches: Iterator[pa.RecordBatch], new_fetch: Callable[[], Fetch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _FETCHES_PER_BATCH):
            chunk = batch.slice(offset, _FETCHES_PER_BATCH)
            completed_fetches = [
                new_fetch().run(_build_first_page_request(**request))
                for request in chunk["request"].to_pylist()
            ]
            result = chunk.drop_columns("request")
            for column in _FETCH_RESULT_SCHEMA:
                values = [getattr(fetch, column.name) for fetch in completed_fetches]
                result = result.append_column(column, pa.array(values, column.type))
            yield result


def _build_first_page_request(start: int, end: int | None, **options) -> PageRequest:
    epoch = datetime.fromtimestamp(0, UTC)
    bounds = [
        None if micros is None else epoch + timedelta(microseconds=micros)
        for micros in (start, end)
    ]
    return PageRequest(start=bounds[0], end=bounds[1], **options)
