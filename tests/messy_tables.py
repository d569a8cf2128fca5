"""Synthetic input tables with far more data quality issues than production data.

Values have low cardinality and timestamps fall on or near the jobs' thresholds, so ties,
duplicates, nulls and boundary cases are common. The malformed JSON is intentional.
"""

import json
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from changeflow import schemas
from tests.builders import (
    make_arrow_table,
    make_message,
    make_feed_line,
    epoch_to_datetime,
    make_entity_record,
)

# 2024-11-02 00:00:00 UTC.
MIDNIGHT = 1_730_505_600
MAX_LONG = 2**63 - 1

SCHEMAS = {
    "change_history": schemas.HISTORY_SCHEMA,
    "change_messages": schemas.MESSAGE_SCHEMA,
    "feed_lines": schemas.FEED_LINE_SCHEMA,
    "entity_records": schemas.ENTITY_RECORD_SCHEMA,
    "entity_cache": schemas.ENTITY_CACHE_SCHEMA,
    "lookup_responses": schemas.LOOKUP_RESPONSE_SCHEMA,
    "stored_silver": schemas.STORED_SILVER_SCHEMA,
    "stored_gold": schemas.GOLD_SCHEMA,
}

# The last two sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_STRINGS = ["", "\N{FULLWIDTH LATIN SMALL LETTER Z}", "\N{GRINNING FACE}"]
_WIKIS = ["alpha"] * 24 + ["Alpha", "alpha ", *"bcdefgh", *_EDGE_CASE_STRINGS]
_USERS = ["Ann", "Bo", "Cy"] * 3 + ["ann", "Robot", "192.0.2.7", *_EDGE_CASE_STRINGS]
_IDS = [f"Q{number}" for number in range(1, 13)] + ["Q007", "Q" + "9" * 24]
_TITLES = (
    ["Q1"] * 16
    + _IDS
    + ["Talk:Q2", "Car_Q7", "FAQ3", "Q1/Q1", "Q4\n", "q5", "Plain", ""]
)
_OUTLIER_TIMESTAMPS = [
    0,
    119,
    -5,
    MIDNIGHT * 1000,
    4_102_444_799,
    4_102_444_800,
    MAX_LONG,
]
_MALFORMED_JSON = [
    "",
    " ",
    "null",
    "7",
    "[]",
    '[{"wiki":"alpha"}]',
    '{"wiki":"al',
    "{} x",
    "{}{}",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "change_history": _generate_history(rng),
        "change_messages": _generate_messages(rng),
        "feed_lines": _generate_feed_lines(rng),
        "entity_records": _generate_entity_records(rng),
        "entity_cache": _generate_entity_cache(rng),
        "lookup_responses": _generate_lookup_responses(rng),
        "stored_silver": (silver := _generate_history(rng)),
        "stored_gold": _generate_stored_gold(rng, silver),
    }


def write_tables(tables: dict[str, list[dict]], output_dir: Path) -> Path:
    """Write each table to Parquet in random row order. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        shuffled = random.Random(0).sample(rows, len(rows))
        pq.write_table(
            make_arrow_table(shuffled, schema), output_dir / f"{name}.parquet"
        )
    return output_dir


def _drop_random_fields(rng: random.Random, fields: dict) -> dict:
    return {
        name: _drop_random_fields(rng, value) if isinstance(value, dict) else value
        for name, value in fields.items()
        if rng.random() > 0.05
    }


def _generate_boundary_timestamp(rng: random.Random) -> int:
    step = rng.choice([0, 5, 60, 300, 1800, 3600, 86_400])
    return MIDNIGHT + step * rng.randint(-3, 3) + rng.choice([-1, 0, 0, 1])


def _generate_mentions(rng: random.Random) -> str:
    return " ".join(f"[[{qid}]]" for qid in rng.sample(_IDS, 2))


def _generate_event(rng: random.Random, num_ids: int) -> dict:
    title = rng.choice(_TITLES)
    user = rng.choice(_USERS)
    revision = rng.randint(1, 12) + rng.choice([0, 0, 2**22 - 6])
    offset = rng.choice([0, 2**22, -(2**44), 2**60]) + rng.randint(-20, 20)
    fields = {
        "wiki": rng.choice(_WIKIS),
        "type": rng.choice(
            ["edit"] * 6 + ["new", "log", "log", "categorize", "Edit", ""]
        ),
        "timestamp": (
            rng.choice(_OUTLIER_TIMESTAMPS)
            if rng.random() < 0.05
            else _generate_boundary_timestamp(rng)
        ),
        "user": user,
        "bot": user in ("Robot", "Cy") and rng.random() < 0.7,
        "minor": rng.random() < 0.5,
        "patrolled": rng.random() < 0.5,
        "title": title,
        "title_url": f"https://wiki.example/{title}",
        "namespace": rng.randint(0, 1),
        "comment": rng.choice(["", "a\nb", "C:\\new", _generate_mentions(rng)]),
        "length": {"old": rng.randint(1, 3), "new": rng.randint(1, 3)},
        "revision": {
            "old": revision - rng.choice([1, 1, 1, 2, 0, -1]),
            "new": revision,
        },
        "log_type": rng.choice(["delete", "delete", "block"]),
        "log_action": rng.choice(["delete", "delete", "restore"]),
        "log_params": {
            "filter": "7",
            "actions": rng.choice(["", "tag", " tag ,tag,,warn\t", ","]),
        },
        "server_name": rng.choice(["a.example", "A.example"]),
        "meta": {
            "id": rng.choice(["", "hot", *[str(rng.randrange(num_ids))] * 10]),
            "domain": rng.choice(["a.example", ""]),
            "topic": rng.choice(["east", "East"]),
            "partition": rng.randint(0, 1),
            "offset": offset,
        },
    }
    return _drop_random_fields(rng, fields)


def _generate_history(rng: random.Random) -> list[dict]:
    rows = [
        {**_generate_event(rng, 400), "message_key": rng.choice(["k1", "k2", None])}
        for _ in range(700)
    ]
    return rows + rng.sample(rows, 50) + [{}, {}, {"length": {}}]


def _generate_stored_gold(rng: random.Random, silver: list[dict]) -> list[dict]:
    """Generate counts, some split over two rows, with a corrupt, a missing and an extra date."""
    counts = Counter({(MIDNIGHT + 40 * 86_400, "alpha", False, "edit"): 1})
    for event in silver:
        if 0 <= (timestamp := event.get("timestamp", -1)) < 4_102_444_800:
            for start in range(timestamp - timestamp % 120, timestamp - 300, -120):
                counts[
                    start, event.get("wiki"), bool(event.get("bot")), event.get("type")
                ] += 1
    rows = []
    for (start, *group_key), count in counts.items():
        corrupt_counts = rng.choice([[], [count], [count + 1], [count, count]])
        valid_counts = rng.choice([[count], [count - 1, 1]])
        for event_count in {0: corrupt_counts, 2: []}.get(
            (start - MIDNIGHT) // 86_400, valid_counts
        ):
            rows.append(
                (
                    epoch_to_datetime(start),
                    epoch_to_datetime(start + 300),
                    *group_key,
                    event_count,
                )
            )
    return [dict(zip(schemas.GOLD_SCHEMA.names, row)) for row in rows]


def _payload(rng: random.Random) -> str:
    if rng.random() < 0.06:
        return rng.choice(_MALFORMED_JSON)
    event = _generate_event(rng, 500)
    if rng.random() < 0.1:
        event.update(wiki="flooded", bot=rng.random() < 0.82)
        event.update(timestamp=MIDNIGHT + rng.randrange(400))
    if rng.random() < 0.2:
        field_name = rng.choice([*event, "tags", "Wiki", "$schema"])
        event[field_name] = rng.choice(
            ["7", 7, 7.5, True, None, [], ["a", 1], {"k": "v"}]
        )
    return json.dumps(event, ensure_ascii=rng.random() < 0.5, separators=(",", ":"))


def _generate_messages(rng: random.Random) -> list[dict]:
    rows, arrival = [], MIDNIGHT - 7200
    for offset in rng.sample(range(2000), 900):
        arrival += rng.choices([0, 100, 300, 1800, 3600], [40, 45, 10, 3, 2])[0]
        payload = None if rng.random() < 0.01 else _payload(rng)
        row = make_message(
            payload, offset, arrival + rng.choice([0, 0, 0.001]), rng.randint(0, 2)
        )
        rows.append({**row, "key": rng.choice([b"k0", b"k3", None])})
    return sorted(
        rows,
        key=lambda row: (row["broker_time"], row["partition_no"], row["offset_no"]),
    )


def _generate_feed_lines(rng: random.Random) -> list[dict]:
    padding = "\N{NO-BREAK SPACE}\t\N{IDEOGRAPHIC SPACE}"
    static_lines = [
        " ",
        ":beat",
        "event: message",
        "event:",
        "event: Message",
        "id: 1",
        "id:",
        "data:",
    ]
    static_lines += [
        "DATA: x",
        " data: x",
        "data",
        f"data:{padding}a\\\\n\\n\\\\\\nb{padding}",
    ]
    rows = []
    for capture_id, num_lines in [(1, 300), (2, 200), (-3, 60), (4, 1), (5, 2)]:
        line_no = rng.choice([-20, 0, 2**14 - 9])
        elapsed_seconds = 0
        for _ in range(num_lines):
            text = rng.choice(["", f"data: {_payload(rng)}", rng.choice(static_lines)])
            received_at = elapsed_seconds + rng.choice([0, 0, 1e-6, -20])
            rows.append(make_feed_line(text, line_no, received_at, capture_id))
            line_no += rng.choices([1, 3, 2**14, 2**16], [80, 10, 7, 3])[0]
            elapsed_seconds += rng.choice([0, 0, 10])
    return rows


def _generate_record(rng: random.Random) -> dict:
    label = rng.choice(["One", "One", "Two", " ", "null", "", None])
    record = make_entity_record(
        label, rng.choice(["thing", "thing", None]), rng.choice(["en"] * 5 + ["en-gb"])
    )
    edge_cases = [
        {"missing": ""},
        {"labels": []},
        {"labels": {"de": 5, "en": {"value": "Three"}}},
    ]
    return record if rng.random() < 0.8 else rng.choice(edge_cases)


def _generate_entity_records(rng: random.Random) -> list[dict]:
    payloads = [json.dumps(_generate_record(rng)) for _ in range(9)] + [
        None,
        *rng.sample(_MALFORMED_JSON, 2),
    ]
    return [
        {"qid": qid, "record_json": payload}
        for qid, payload in zip(rng.sample(_IDS, 12), payloads)
    ]


def _generate_entity_cache(rng: random.Random) -> list[dict]:
    return [
        {
            "qid": qid,
            "label": rng.choice(["One", "Two", "", None]),
            "description": rng.choice(["thing", "", None]),
            "fetched_at": epoch_to_datetime(
                MIDNIGHT - 3600 * age_hours - rng.choice([0, 0, 1, 86_400])
            ),
        }
        for qid, age_hours in zip(
            ["", *rng.sample(_IDS, 9)], [0, 0, 1, 72, 72, 73, 73, 80, 80, 80]
        )
        for _ in range(rng.randint(1, 5))
    ]


def _generate_lookup_responses(rng: random.Random) -> list[dict]:
    rows = []
    for request_id in range(120):
        requested_ids = rng.choices([*_IDS, "", " Q1"], k=rng.randint(1, 5))
        returned_ids = [
            qid for qid in [*requested_ids, "Q99"] if qid and rng.random() < 0.7
        ]
        valid_body = json.dumps(
            {"entities": {qid: _generate_record(rng) for qid in returned_ids}}
        )
        invalid_body = rng.choice(
            [*_MALFORMED_JSON, None, valid_body[:-1], '{"entities":[]}', '{"error":{}}']
        )
        rows.append(
            {
                "request_id": request_id,
                "requested_at": epoch_to_datetime(_generate_boundary_timestamp(rng)),
                "ids": "|".join(requested_ids),
                "status_code": rng.choice([200] * 8 + [203, 429, 500, None]),
                "elapsed_ms": rng.choice([None, rng.randint(1, 40)]),
                "body": valid_body if rng.random() < 0.8 else invalid_body,
            }
        )
    return rows
