"""Parse recorded responses from the paginated API and replay pagination and retries.

A *reply* is a parsed response: a valid page has a ``next_token``, its ``elements`` and a ``records`` count,
while an invalid page has a ``problem``. Downstream steps operate on replies, so every page goes through the
same parser regardless of the size of its fetch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalspark.functions.json_text import (
    exceeded_limit,
    field_objects,
    id_value,
    parse_json,
    parse_object,
    string_value,
)
from vitalspark.functions.records import record_id
from vitalspark.functions.sql import double_literal, to_columns, let, listed, eval_once
from vitalspark.operators.ranking import top_n_per_key
from vitalspark.schemas import FETCH_KEY
from vitalspark.session import materialize
from vitalspark.sources.paging import (
    DEFAULT_RETRY_POLICY,
    NOT_AN_OBJECT_ERROR,
    TOKEN_FIELDS,
    RetryPolicy,
)

PAGE_KEY = (*FETCH_KEY, "page_token")

_IS_RATE_LIMITED = "status_code = 429"
_IS_SERVER_ERROR = "status_code BETWEEN 500 AND 599"
_IS_RETRYABLE = f"({_IS_RATE_LIMITED} OR {_IS_SERVER_ERROR})"
_RETRY_AFTER_SECONDS = rf"IF({_IS_RATE_LIMITED} AND retry_after RLIKE r'\A\d+(?:\.\d+)?\z', double(retry_after), NULL)"


def page_error_sql(body: str) -> str:
    """Build a SQL expression for the parse error of an invalid page body."""
    return f"coalesce({exceeded_limit(body)}, '{NOT_AN_OBJECT_ERROR}')"


def page_elements_sql(body: str) -> str:
    """Build a SQL expression for a valid page's ``records`` elements; empty if the field is missing or not an array."""
    return f"coalesce({field_objects(body, 'records')}, array())"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse raw responses into replies. The body of a non-200 response is kept as ``service_text``."""
    page_expr = parse_object("body", listed(f"{name} VARIANT" for name in TOKEN_FIELDS))
    token_exprs = listed(
        f"nullif({string_value(f'page.{name}')}, '')" for name in TOKEN_FIELDS
    )
    return (
        responses.selectExpr(
            "*", f"{eval_once(f'IF(status_code = 200, {page_expr}, NULL)')} AS page"
        )
        .selectExpr(
            "* EXCEPT (page, body)",
            f"coalesce({token_exprs}) AS next_token",
            f"IF(page IS NULL, NULL, {page_elements_sql('body')}) AS elements",
            f"IF(page IS NULL AND status_code = 200, {page_error_sql('body')}, NULL) AS problem",
            "IF(status_code = 200, NULL, body) AS service_text",
        )
        .selectExpr("*", "array_size(array_compact(elements)) AS records")
    )


def _with_record_id(records: DataFrame) -> DataFrame:
    id_fields = ("id", "cycle_id", "sleep_id")
    parsed_ids = parse_json(
        "record_json", listed(f"{name} VARIANT" for name in id_fields)
    )
    id_expr = record_id(
        "endpoint",
        *(id_value(f"ids.{name}", "record_json", name) for name in id_fields),
    )
    parsed_df = records.filter("record_json IS NOT NULL").selectExpr(
        "*", f"{eval_once(parsed_ids)} AS ids"
    )
    return parsed_df.selectExpr("* EXCEPT (ids)", f"{id_expr} AS record_id")


def unnest_pages(responses: DataFrame) -> DataFrame:
    """Explode every valid page into records, even if its pagination chain is broken."""
    pages = responses.filter("status_code = 200").select(
        "response_id", "request_id", "endpoint", "status_code", "body"
    )
    records = parse_responses(pages.distinct()).selectExpr(
        "*", "posexplode_outer(elements) AS (pos, record_json)"
    )
    return _with_record_id(records).selectExpr(
        "response_id",
        "pos",
        "request_id",
        "endpoint",
        "record_id",
        "record_json",
        "next_token",
        "next_token IS NULL AS last_page",
    )


def explode_fetched_records(fetch_results: DataFrame) -> DataFrame:
    """Explode successful fetches into records, with a 1-based page number and a 0-based position."""
    records = (
        fetch_results.filter("outcome = 'ok'")
        .selectExpr(*FETCH_KEY, "posexplode(elements) AS (page_index, on_page)")
        .selectExpr("*", "posexplode(on_page) AS (pos, record_json)")
    )
    return _with_record_id(records).selectExpr(
        *FETCH_KEY, "page_index + 1 AS page_no", "pos", "record_id", "record_json"
    )


def get_page_attempts(
    responses: DataFrame, retry_policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Return each page's responses up to the first non-retryable one or the attempt limit, numbered in ``attempt``."""
    attempts = top_n_per_key(
        responses.distinct(),
        PAGE_KEY,
        ["~response_id"],
        retry_policy.attempts_per_page,
        "attempt",
    )
    final_attempt_expr = f"min(IF({_IS_RETRYABLE}, NULL, attempt)) OVER (PARTITION BY {listed(PAGE_KEY)}) AS answered_at"
    return (
        attempts.selectExpr("*", final_attempt_expr)
        .filter("(attempt > answered_at) IS NOT TRUE")
        .drop("answered_at")
    )


def _retry_delay_sql(
    is_retryable: str, retry_after: str, attempt: str, retry_policy: RetryPolicy
) -> str:
    """Build a SQL expression for the delay in seconds after a 1-based attempt: Retry-After, else capped backoff."""
    backoff = (
        f"{double_literal(retry_policy.first_wait_seconds)} * pow(2, {attempt} - 1)"
    )
    return f"IF({is_retryable}, coalesce({retry_after}, least({backoff}, {double_literal(retry_policy.longest_wait_seconds)})), 0)"


def summarize_retry_waits(
    responses: DataFrame, retry_policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Aggregate attempts, rate limits, server errors and retry wait time per request and endpoint."""
    return (
        get_page_attempts(
            responses.select(*PAGE_KEY, "response_id", "status_code", "retry_after"),
            retry_policy,
        )
        .groupBy("request_id", "endpoint")
        .agg(
            *to_columns(
                "count_if(attempt = 1) AS page_requests",
                "count(*) AS attempts",
                f"count_if({_IS_RATE_LIMITED}) AS rate_limited",
                f"count_if({_IS_SERVER_ERROR}) AS server_errors",
                f"count_if(attempt = 1) - count_if(NOT {_IS_RETRYABLE}) AS gave_up",
                f"sum({_retry_delay_sql(_IS_RETRYABLE, _RETRY_AFTER_SECONDS, 'attempt', retry_policy)}) AS wait_seconds",
            )
        )
    )


def follow_pagination(
    fetches: DataFrame,
    replies: DataFrame,
    retry_policy: RetryPolicy,
    collect_columns: Sequence[str],
) -> DataFrame:
    """Replay client pagination for each fetch. All replies of a fetch must fit in a single row.

    Returns the outcome of each fetch, plus an array of the valid pages' values for each of ``collect_columns``.
    """
    pagination_columns = (
        "response_id",
        "page_token",
        "status_code",
        "next_token",
        "records",
        "problem",
        "service_text",
    )
    reply_struct = f"struct({listed((*pagination_columns, *collect_columns))}, {_IS_RETRYABLE} AS retried, {_RETRY_AFTER_SECONDS} AS told)"
    sorted_replies = "sort_array(collect_list(reply))"
    deduplicated_replies = let(
        "rs",
        sorted_replies,
        "filter(rs, (r, i) -> NOT r.response_id <=> get(rs, i - 1).response_id)",
    )
    replies_by_fetch = (
        replies.selectExpr(*FETCH_KEY, f"{reply_struct} AS reply")
        .repartition(*FETCH_KEY)
        .groupBy(*FETCH_KEY)
        .agg(*to_columns(f"{deduplicated_replies} AS recording"))
    )
    is_http_error = "walk.outcome IN ('refused', 'retries_exhausted')"
    return (
        fetches.join(replies_by_fetch.hint("merge"), list(FETCH_KEY), "left")
        .selectExpr(
            "*",
            f"{eval_once(let('replies', 'coalesce(recording, array())', _pagination_sql(retry_policy)))} AS walk",
        )
        .selectExpr(
            "*",
            "filter(walk.ends, r -> r.records >= 0) AS good",
            "try_element_at(walk.ends, -1) AS final",
        )
        .selectExpr(
            *fetches.columns,
            "walk.* EXCEPT (ends)",
            "size(walk.ends) AS page_no",
            *(
                f"IF({is_http_error}, final.{name}, NULL) AS {name}"
                for name in ("status_code", "service_text")
            ),
            "final.problem",
            "bigint(size(good)) AS pages",
            "aggregate(good, 0L, (n, r) -> n + r.records) AS records_seen",
            *(f"good.{name} AS {name}" for name in collect_columns),
        )
    )


def _pagination_sql(retry_policy: RetryPolicy) -> str:
    """Build SQL that paginates over the ``replies`` array. ``ends`` holds each requested page's last reply, or null."""
    outcome_expr = f"""CASE
        WHEN final IS NULL THEN 'missing_page'
        WHEN final.retried THEN 'retries_exhausted'
        WHEN final.status_code != 200 THEN 'refused'
        WHEN final.problem IS NOT NULL THEN 'bad_body'
        WHEN final.next_token IS NULL THEN 'ok'
        WHEN exists(w.ends, r -> r.next_token = final.next_token) THEN 'repeated_token'
        WHEN page = {retry_policy.pages} THEN 'too_many_pages' END"""
    retry_delays = f"transform(tried, (r, i) -> {_retry_delay_sql('r.retried', 'r.told', 'i + 1', retry_policy)})"
    next_state = (
        f"named_struct('outcome', {outcome_expr}, 'page_token', token, 'attempts', w.attempts + size(tried),"
        f" 'wait_seconds', aggregate({retry_delays}, w.wait_seconds, (a, b) -> a + b), 'ends', w.ends || array(final))"
    )
    final_attempt_expr = "nullif(int(array_position(offered.retried, false)), 0)"
    next_state = let("final", "try_element_at(tried, -1)", next_state)
    next_state = let(
        "tried",
        f"slice(offered, 1, least({final_attempt_expr}, {retry_policy.attempts_per_page}))",
        next_state,
    )
    next_state = let(
        "offered", "filter(replies, r -> r.page_token <=> token)", next_state
    )
    next_state = let("token", "try_element_at(w.ends, -1).next_token", next_state)
    initial_state = (
        "named_struct('outcome', string(NULL), 'page_token', string(NULL), 'attempts', 0L, 'wait_seconds', 0D,"
        " 'ends', slice(replies || array(NULL), 1, 0))"
    )
    page_numbers = f"sequence(1, least(size(replies) + 1, {retry_policy.pages}))"
    return f"aggregate({page_numbers}, {initial_state}, (w, page) -> IF(w.outcome IS NULL, {next_state}, w))"


def filter_reachable_replies(
    replies: DataFrame, retry_policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Keep the replies that are reachable by following page tokens from the first page of each fetch.

    Uses pointer doubling: each iteration doubles both the traversal depth and the number of pages an edge
    spans. This reduces a fetch of any size to a few hundred pages using only joins.
    """
    attempts = materialize(get_page_attempts(replies, retry_policy).drop("attempt"))
    # Wrap tokens in a struct so that the first page's null token can be used as a join key.
    page_expr = "named_struct('token', page_token) AS page"
    join_keys = [*FETCH_KEY, "page"]
    edges = attempts.filter("next_token IS NOT NULL")
    edges = edges.selectExpr(
        *FETCH_KEY, page_expr, "named_struct('token', next_token) AS target"
    )
    reachable_pages = materialize(
        attempts.filter("page_token IS NULL")
        .selectExpr(*FETCH_KEY, page_expr)
        .distinct()
    )
    for _ in range((retry_policy.pages - 1).bit_length()):
        edges = materialize(edges)
        target_pages = edges.join(reachable_pages, join_keys, "semi").selectExpr(
            *FETCH_KEY, "target AS page"
        )
        new_pages = materialize(target_pages.subtract(reachable_pages))
        if new_pages.isEmpty():
            break
        reachable_pages = reachable_pages.union(new_pages)
        first_hop = edges.selectExpr(*FETCH_KEY, "page AS origin", "target AS page")
        edges = first_hop.join(edges, join_keys).selectExpr(
            *FETCH_KEY, "origin AS page", "target"
        )
    return (
        attempts.selectExpr("*", page_expr)
        .join(reachable_pages, join_keys, "semi")
        .select(*replies.columns)
    )
