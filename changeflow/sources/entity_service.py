"""Entity lookup services, backed by either the HTTP API or a snapshot table of its records."""

from dataclasses import dataclass
from functools import partial
from typing import Protocol, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.entities import parse_requested_ids
from changeflow.operators.entities import extract_entity_text
from changeflow.operators.responses import get_request_outcomes
from changeflow.schemas import ENTITY_SCHEMA
from changeflow.sources.service_client import (
    LookupSettings,
    Transport,
    http_get,
    rate_limit_requests,
    send_requests,
)


class EntityService(Protocol):
    """Interface for batched entity lookups."""

    settings: LookupSettings

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return ``qid``, ``label``, ``desc`` and ``outcome`` for each requested id.

        ``requests_df`` holds ``(request_no, ids)`` rows. Ids unknown to the service may be omitted.
        """


@dataclass(frozen=True)
class RemoteService:
    """Calls the live service from the executors through a pluggable transport."""

    transport: Transport
    settings: LookupSettings = LookupSettings()

    @classmethod
    def over_http(
        cls, endpoint: str, settings: LookupSettings = LookupSettings()
    ) -> Self:
        """Create a client for the given HTTP endpoint."""
        return cls(partial(http_get, endpoint), settings)

    def answer(self, requests_df: DataFrame) -> DataFrame:
        responses_df = send_requests(
            requests_df.select("ids"), self.transport, self.settings
        )
        return get_request_outcomes(responses_df, self.settings.language).select(
            *ENTITY_SCHEMA.names, "outcome"
        )


@dataclass(frozen=True)
class SnapshotService:
    """Serves lookups by joining to a ``(qid, record_json)`` table. Preferred for large backlogs.

    Only requested records are parsed, and ids without a parseable record are omitted. A table needs
    no rate limit, but ``rate_limited`` can be set to enforce the limit in ``settings`` anyway.
    """

    records: DataFrame
    settings: LookupSettings = LookupSettings()
    rate_limited: bool = False

    def answer(self, requests_df: DataFrame) -> DataFrame:
        if self.rate_limited:
            requests_df = rate_limit_requests(requests_df, self.settings)
        ids_df = requests_df.select(
            F.explode(parse_requested_ids(F.col("ids"))).alias("qid")
        )
        entities_df = extract_entity_text(
            self.records.join(ids_df, "qid", "left_semi"), self.settings.language
        )
        return entities_df.withColumn("outcome", F.lit("ok"))
