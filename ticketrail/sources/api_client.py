"""Client for the paginated order API, used within a single Spark task."""

from __future__ import annotations

import gzip
import json
import os
import sys
import time
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from http.client import HTTPException
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit
from urllib.request import Request, urlopen

from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HTTP_OK = 200
HTTP_RATE_LIMITED = 429
TOKEN_ENV_VAR = "ORDER_API_TOKEN"

Reply = tuple[int | None, str | None]


@dataclass(frozen=True)
class FetchPolicy:
    """Rate limiting and retry settings for a fetch.

    Attributes:
        attempts: Maximum attempts per page while the API returns 429.
        pause_seconds: Delay between pages. Also the base delay for exponential backoff after a 429.
        skip_throttled_pages: Skip a page that exhausts its attempts instead of ending the run.
        patience_pages: Maximum consecutive throttled pages to try beyond the last known page. The run is
            then reported as failed, and resumes from that point when the job is rerun.
    """

    attempts: int
    pause_seconds: float
    skip_throttled_pages: bool
    patience_pages: int = 200

    def __post_init__(self) -> None:
        if min(self.attempts, self.patience_pages) < 1 or self.pause_seconds < 0:
            raise ValueError(
                "attempts and patience_pages must be at least 1, and pause_seconds at least 0"
            )

    def backoff_seconds(self, attempt: int) -> float:
        """Return the backoff delay after a rate-limited attempt (1-based)."""
        return self.pause_seconds * 2**attempt


RETRY_POLICY = FetchPolicy(attempts=3, pause_seconds=2, skip_throttled_pages=True)
NO_RETRY_POLICY = FetchPolicy(attempts=1, pause_seconds=1, skip_throttled_pages=False)


class Response(NamedTuple):
    """Log record for one request attempt, including its pagination state."""

    page: int
    attempt: int
    answered_at: datetime
    status_code: int | None
    body: str | None
    last_page: int | None
    ends_run: bool


def http_get(
    url: str, headers: Mapping[str, str], timeout_seconds: float = 60
) -> Reply:
    """Send a GET request and return its status and body, or ``(None, None)`` if the connection or read fails."""
    request = Request(url, headers={"Accept-Encoding": "gzip"})
    for name, value in headers.items():
        # Avoid leaking the token to another host on a redirect.
        request.add_unredirected_header(name, value)
    try:
        try:
            response = urlopen(request, timeout=timeout_seconds)
        except HTTPError as error_response:
            response = error_response
        with response:
            body = response.read()
        if response.headers.get("Content-Encoding") == "gzip":
            body = gzip.decompress(body)
        return response.status, body.decode("utf-8", errors="replace")
    except (OSError, HTTPException, EOFError, zlib.error):
        return None, None


def token_from_environment(account_id: int) -> str:
    """Read ``ORDER_API_TOKEN_<account>`` from the executor's environment, falling back to ``ORDER_API_TOKEN``."""
    token = os.environ.get(f"{TOKEN_ENV_VAR}_{account_id}") or os.environ.get(
        TOKEN_ENV_VAR
    )
    if not token:
        raise LookupError(
            f"set {TOKEN_ENV_VAR} or {TOKEN_ENV_VAR}_{account_id} on the executors"
        )
    return token


@dataclass(frozen=True)
class OrderApi:
    """Order API client with a configurable fetch policy, token provider and transport.

    Tokens are resolved inside the task, so they never appear in query plans, event logs or landed tables.
    """

    base_url: str
    policy: FetchPolicy = RETRY_POLICY
    token_for: Callable[[int], str] = token_from_environment
    get: Callable[[str, Mapping[str, str]], Reply] = http_get
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        parsed_url = urlsplit(self.base_url)
        if parsed_url.scheme not in ("http", "https") or not parsed_url.hostname:
            raise ValueError(
                f"base_url must be an http(s) address, got {self.base_url!r}"
            )

    def has_token(self, account_id: int) -> bool:
        try:
            return bool(self.token_for(account_id))
        except LookupError:
            return False

    def equip(self, page_ranges_df: DataFrame) -> DataFrame:
        """Hook for subclasses to join per-account or per-run data onto the planned page ranges."""
        return page_ranges_df

    def for_leg(self, page_range: Mapping[str, Any]) -> OrderApi:
        """Return the client to use for one page range returned by ``equip``."""
        return self

    def walk(
        self,
        account_id: int,
        business_date: date,
        status: int,
        pages: range,
        reference_after: int | None = None,
        lanes: int = 1,
    ) -> Iterator[Response]:
        """Request ``pages`` sequentially, yielding every response until one ends the run.

        ``lanes`` is the number of tasks fetching the account concurrently. Each multiplies its delay by
        that number, so the account's overall request rate stays the same.
        """
        query = {
            "filter[business_date]": business_date.isoformat(),
            "filter[status]": status,
            "include": "branch",
            "sort": "-created_at",
        }
        if reference_after is not None:
            query["filter[reference_after]"] = reference_after
        headers = {"Authorization": f"Bearer {self.token_for(account_id)}"}
        for page in pages:
            if page > 1 or lanes > 1:
                self.sleep(self.policy.pause_seconds * lanes)
            url = f"{self.base_url.rstrip('/')}/orders?{urlencode({'page': page, **query})}"
            responses = list(self._attempts(url, headers, page))
            yield from responses
            if responses[-1].ends_run:
                return

    def _attempts(
        self, url: str, headers: Mapping[str, str], page: int
    ) -> Iterator[Response]:
        for attempt in range(1, self.policy.attempts + 1):
            status, body = self.get(url, headers)
            now = datetime.now(UTC).replace(tzinfo=None)
            if status != HTTP_RATE_LIMITED:
                current, last = (
                    _parse_page_numbers(body) if status == HTTP_OK else (None, None)
                )
                yield Response(
                    page,
                    attempt,
                    now,
                    status,
                    body,
                    last,
                    last is None or current >= last,
                )
                return
            should_abort = (
                attempt == self.policy.attempts and not self.policy.skip_throttled_pages
            )
            yield Response(page, attempt, now, status, body, None, should_abort)
            if not should_abort:
                self.sleep(self.policy.backoff_seconds(attempt))


# Builds a client from a base URL and a policy. Jobs accept a factory so callers can inject tokens and transport.
ApiFactory = Callable[[str, FetchPolicy], OrderApi]


def _parse_page_numbers(body: str | None) -> tuple[int, int] | tuple[None, None]:
    """Return the current and last page numbers, or ``(None, None)`` if the body is malformed."""
    try:
        envelope = json.loads(body or "")
    except (ValueError, RecursionError):
        return None, None
    match envelope:
        case {
            "data": list(),
            "meta": {"current_page": int(current), "last_page": int(last)},
        }:
            return int(current), int(last)
    return None, None
