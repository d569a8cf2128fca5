"""Executor-side entity service client with rate limiting and per-request error handling."""

import logging
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from http import HTTPStatus
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limit imposed by the entity service.
MAX_IDS_PER_REQUEST = 50

_RESPONSE_SCHEMA = "ids string, status_code int, body string"
_RESPONSES_PER_CHUNK = 100


@dataclass(frozen=True)
class LookupSettings:
    """Request settings for the entity service. The rate limit is shared across all connections.

    A request that times out, is throttled or gets a server error is retried up to ``retries``
    times with exponential backoff.
    """

    language: str = "en"
    ids_per_request: int = MAX_IDS_PER_REQUEST
    user_agent: str = "changeflow/0.1"
    timeout_seconds: float = 10.0
    requests_per_second: float = 20.0
    connections: int = 4
    retries: int = 0
    retry_pause_seconds: float = 1.0

    def __post_init__(self) -> None:
        if not 1 <= self.ids_per_request <= MAX_IDS_PER_REQUEST:
            raise ValueError(f"ids_per_request must be from 1 to {MAX_IDS_PER_REQUEST}")
        if self.requests_per_second <= 0 or self.connections < 1:
            raise ValueError("requests_per_second and connections must be positive")
        if self.retries < 0 or self.retry_pause_seconds < 0:
            raise ValueError("retries and retry_pause_seconds must not be negative")


# Takes one request row and returns the response status and body, or raises.
Transport = Callable[[Any, LookupSettings], tuple[int, str]]


def send_requests(
    requests: DataFrame, transport: Transport, settings: LookupSettings
) -> DataFrame:
    """Return ``(ids, status_code, body)`` per request; the last two are null on transport errors."""
    sender = partial(_send_partition, transport, settings)
    return requests.repartition(settings.connections, "ids").mapInPandas(
        sender, _RESPONSE_SCHEMA
    )


def rate_limit_requests(requests: DataFrame, settings: LookupSettings) -> DataFrame:
    """Pass requests through unchanged, delaying each one to respect the rate limit."""

    def throttle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        limiter = _RateLimiter(settings)
        for batch in batches:
            for row_index in range(batch.num_rows):
                limiter.wait_for_turn()
                yield batch.slice(row_index, 1)
        limiter.wait_for_turn()

    return requests.repartition(settings.connections, "ids").mapInArrow(
        throttle_partition, requests.schema
    )


def http_get(endpoint: str, request: Any, settings: LookupSettings) -> tuple[int, str]:
    """Look up a request's ids in one GET, preserving any query parameters in ``endpoint``."""
    import requests

    response = requests.get(
        endpoint,
        params={"ids": request.ids, "languages": settings.language, "format": "json"},
        headers={"User-Agent": settings.user_agent},
        timeout=settings.timeout_seconds,
    )
    return response.status_code, response.content.decode("utf-8", errors="replace")


class _RateLimiter:
    """Enforces a minimum interval between requests on one connection."""

    def __init__(self, settings: LookupSettings):
        self._interval = settings.connections / settings.requests_per_second
        self._next_turn = time.monotonic()

    def wait_for_turn(self) -> None:
        time.sleep(max(0.0, self._next_turn - time.monotonic()))
        self._next_turn = time.monotonic() + self._interval


def _send_partition(
    transport: Transport, settings: LookupSettings, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    limiter = _RateLimiter(settings)
    for batch in batches:
        for start in range(0, len(batch), _RESPONSES_PER_CHUNK):
            responses = [
                (
                    request.ids,
                    *_send_with_retries(transport, request, settings, limiter),
                )
                for request in batch[start : start + _RESPONSES_PER_CHUNK].itertuples(
                    index=False
                )
            ]
            yield pd.DataFrame(
                responses, columns=["ids", "status_code", "body"], dtype=object
            )
    # Wait out the final interval so the rate limit also holds across tasks and micro-batches.
    limiter.wait_for_turn()


def _send_with_retries(
    transport: Transport, request: Any, settings: LookupSettings, limiter: _RateLimiter
) -> tuple[int | None, str | None]:
    backoff_delays = [
        settings.retry_pause_seconds * 2**retry for retry in range(settings.retries)
    ]
    for delay in [0.0, *backoff_delays]:
        time.sleep(delay)
        limiter.wait_for_turn()
        status, body = _send_once(transport, request, settings)
        if not _is_transient(status):
            break
    return status, body


def _is_transient(status: int | None) -> bool:
    return status in (None, HTTPStatus.TOO_MANY_REQUESTS) or 500 <= status < 600


def _send_once(
    transport: Transport, request: Any, settings: LookupSettings
) -> tuple[int | None, str | None]:
    try:
        return transport(request, settings)
    except ImportError:
        raise
    except Exception as error:
        logging.getLogger(__name__).warning(
            "Lookup of %s failed: %r", request.ids, error
        )
        return None, None
