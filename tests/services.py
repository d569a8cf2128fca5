"""A fake entity service that records the requests it receives."""

import json

from pyspark.sql import DataFrame, SparkSession

from changeflow.schemas import ENTITY_RECORD_SCHEMA
from changeflow.sources.entity_service import SnapshotService
from tests.builders import make_entity_record, table


class RecordingService:
    """Serve the given labels and record each request's entity IDs in ``requests``."""

    def __init__(self, spark: SparkSession, **labels: str):
        rows = [
            (qid, json.dumps(make_entity_record(label)))
            for qid, label in labels.items()
        ]
        self._snapshot = SnapshotService(table(spark, rows, ENTITY_RECORD_SCHEMA))
        self.settings = self._snapshot.settings
        self.requests: list[list[str]] = []

    def answer(self, requests_df: DataFrame) -> DataFrame:
        self.requests += [row.ids.split("|") for row in requests_df.collect()]
        return self._snapshot.answer(requests_df)
