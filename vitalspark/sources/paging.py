"""Pagination client for the record service: follows page tokens, retries with backoff and stops endless pagination.

Pages within a fetch are sequential because each request depends on the previous response; Spark runs separate
fetches in parallel. This module imports nothing from the package, so it can be serialized with each task.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

# Response fields that may contain the next page token, in order of precedence.
TOKEN_FIELDS = ("nextToken", "next_token")

NOT_AN_OBJECT_ERROR = "the page is not a JSON object"


class PageRequest(NamedTuple):
    """A request for one page of a user's collection. ``end`` is None for an open range, ``token`` for a first page."""

    user_id: int | None
    endpoint: str
    start: datetime
    end: datetime | None
    page_size: int
    token: str | None = None


class PageResponse(NamedTuple):
    """A service response: HTTP status, body text and ``Retry-After`` header."""

    status_code: int
    body: str | None = None
    retry_after: str | None = None


# Sends a single request. Returns None if there is no response.
FetchPage = Callable[[PageRequest], PageResponse | None]


@dataclass(frozen=True)
class RetryPolicy:
    """Retry and page limits for a fetch. The backoff doubles from the initial delay up to the maximum."""

    attempts_per_page: int = 7
    first_wait_seconds: float = 1.0
    longest_wait_seconds: float = 60.0
    pages: int = 200

    def wait_after(self, attempt: int, response: PageResponse) -> float | None:
        """Return the delay in seconds after the given 1-based attempt, or None if the response is not retryable."""
        if response.status_code == 429:
            parts = (response.retry_after or "").split(".", 1)
            if all(part.isascii() and part.isdigit() for part in parts):
                return float(response.retry_after)
        elif response.status_code // 100 != 5:
            return None
        return min(
            self.first_wait_seconds * 2 ** (attempt - 1), self.longest_wait_seconds
        )


DEFAULT_RETRY_POLICY = RetryPolicy()


class PaginationError(Exception):
    """Raised when a fetch cannot be completed. The argument is the fetch outcome."""


@dataclass
class Fetch:
    """The state of one paginated fetch: the pages retrieved so far, retry metrics and the outcome.

    ``page_no`` and ``page_token`` identify the last requested page. If the service rejected it, ``status_code``
    and ``service_text`` hold the last response; ``problem`` describes any other error.
    """

    fetch_page: FetchPage
    pause: Callable[[float], object]
    limits: RetryPolicy = DEFAULT_RETRY_POLICY
    bodies: list[str] = field(default_factory=list)
    attempts: int = 0
    wait_seconds: float = 0.0
    outcome: str = "ok"
    page_no: int = 1
    page_token: str | None = None
    status_code: int | None = None
    service_text: str | None = None
    problem: str | None = None

    def run(self, first_request: PageRequest) -> "Fetch":
        """Fetch all pages, starting from the first. Failures are recorded in ``outcome`` rather than raised."""
        try:
            seen_tokens = set()
            while token := self._read_page(
                first_request._replace(token=self.page_token)
            ):
                if token in seen_tokens:
                    raise PaginationError("repeated_token")
                if self.page_no == self.limits.pages:
                    raise PaginationError("too_many_pages")
                seen_tokens.add(token)
                self.page_no, self.page_token = self.page_no + 1, token
        except PaginationError as exc:
            (self.outcome,) = exc.args
        return self

    def _read_page(self, request: PageRequest) -> str | None:
        """Fetch and store one page, and return the next page token, if any."""
        body = self._answer(request).body
        try:
            # Skip integer conversion: Python rejects very long integers, and numeric values are not needed here.
            page = json.loads(body or "", parse_int=len)
        except ValueError:
            page = None
        except RecursionError:
            self.problem, page = "nested too deeply", None
        if not isinstance(page, dict):
            self.problem = self.problem or NOT_AN_OBJECT_ERROR
            raise PaginationError("bad_body")
        self.bodies.append(body)
        candidate_tokens = (page.get(name) for name in TOKEN_FIELDS)
        return next(
            (token for token in candidate_tokens if token and isinstance(token, str)),
            None,
        )

    def _answer(self, request: PageRequest) -> PageResponse:
        """Return the HTTP 200 response to a request, retrying on rate limits and server errors."""
        last_response, outcome = None, "missing_page"
        for attempt in range(1, self.limits.attempts_per_page + 1):
            if (response := self._send(request)) is None:
                break
            self.attempts += 1
            if response.status_code == 200:
                return response
            last_response = response
            delay_seconds = self.limits.wait_after(attempt, response)
            if delay_seconds is None:
                outcome = "refused"
                break
            outcome = "retries_exhausted"
            self.wait_seconds += delay_seconds
            self.pause(delay_seconds)
        if last_response is not None:
            self.status_code, self.service_text = (
                last_response.status_code,
                last_response.body,
            )
        raise PaginationError(outcome)

    def _send(self, request: PageRequest) -> PageResponse | None:
        """Call ``fetch_page``. It is caller-supplied code, so any exception it raises fails only this fetch."""
        try:
            return self.fetch_page(request)
        except Exception as exc:
            self.attempts += 1
            self.problem = f"{type(exc).__name__}: {exc}"
            raise PaginationError("unreachable") from exc
