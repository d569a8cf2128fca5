"""Parse raw responses from the entity service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.entities import (
    DEFAULT_LANGUAGE,
    HTTP_OK,
    parse_response_records,
    parse_record,
    record_text,
    parse_requested_ids,
)
from changeflow.operators.columns import with_column_evaluated_once


def parse_response_bodies(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``answers``, a map from id to raw record; null for failed requests."""
    records_by_id = parse_response_records(F.col("status_code"), F.col("body"))
    return with_column_evaluated_once(responses, "answers", records_by_id).drop("body")


def extract_response_entities(
    responses: DataFrame, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Return one row per entity in each response, requested or not, with its ``qid`` and text."""
    records_by_id = F.col("answers")
    entries = F.transform(
        F.array_distinct(F.map_keys(records_by_id)),
        lambda qid: F.struct(
            qid.alias("qid"), parse_record(records_by_id[qid], language).alias("record")
        ),
    )
    return (
        parse_response_bodies(responses.where(F.col("status_code") == HTTP_OK))
        .select("*", F.inline(entries))
        .withColumns(record_text(F.col("record"), language))
        .drop("answers", "record")
    )


def get_request_outcomes(
    responses: DataFrame, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Return a row per response and requested id, with its ``outcome`` and, if ``ok``, its text."""
    records_by_id = F.col("answers")
    status = F.col("status_code")
    entries = F.transform(
        parse_requested_ids(F.col("ids")),
        lambda qid: F.struct(
            qid.alias("qid"),
            F.when(status.isNull(), "timeout")
            .when(status != HTTP_OK, "http_error")
            .when(records_by_id.isNull(), "bad_body")
            .when(~F.array_contains(F.map_keys(records_by_id), qid), "not_returned")
            .otherwise("ok")
            .alias("outcome"),
            parse_record(records_by_id[qid], language).alias("record"),
        ),
    )
    is_ok = F.col("outcome") == "ok"
    text_cols = record_text(F.col("record"), language)
    return (
        parse_response_bodies(responses)
        .select("*", F.inline(entries))
        .withColumns({name: F.when(is_ok, value) for name, value in text_cols.items()})
        .drop("answers", "record")
    )
