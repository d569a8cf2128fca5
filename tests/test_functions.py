"""Edge case tests for column functions."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.functions import clock, documents, entities, text
from tests.builders import epoch_to_datetime, table
from tests.comparison import to_tuples

SMALL_SCHEMA = "a bigint, b boolean, p struct<f: string, n: bigint>, w string"


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each dict key to its value."""

    def assert_cases(column_func, cases, data_type="string"):
        df = table(spark, [(given,) for given in cases], f"given {data_type}")
        results = [
            result for (result,) in to_tuples(df.select(column_func(F.col("given"))))
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def parse_small(given):
    return documents.parse_json_object(given, StructType.fromDDL(SMALL_SCHEMA))


def test_invalid_field_does_not_affect_other_fields(check):
    cases = {
        '{"a":1,"p":{"f":7,"u":1},"w":"x"}': (1, None, ("7", None), "x"),
        '{"p":{"n":"7","f":"kept"},"w":"x"}': (None, None, ("kept", None), "x"),
        '{"a":1,"p":[{"f":"y"}],"w":"x"}': (1, None, None, "x"),
        '{"a":"1","b":"true","w":{"k":1}}': (None, None, None, '{"k":1}'),
        '{"a":1.0,"b":1,"w":"x"}': (None, None, None, "x"),
        '{"a":9223372036854775808,"b":false}': (None, False, None, None),
        ' {"A":1, "w":" \\u00e9 "}\n': (None, None, None, " \xe9 "),
        "{}": (None, None, None, None),
    }
    check(parse_small, cases)


def test_malformed_or_non_object_json_parses_to_null(check):
    # Synthetic documents that are intentionally malformed.
    truncated = ['{"a":1', '{"a":"7","w":"x"', '{"p":{"f":"x"}']
    trailing_data = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}}',
        '{"a":1}]',
    ]
    non_standard = [
        "{'a':1}",
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
        '{"w":"a\nb"}',
        '{"w":"\\x"}',
    ]
    non_objects = [None, "", "null", "7", '"s"', "[]", '[{"a":1}]']
    check(
        parse_small,
        dict.fromkeys(truncated + trailing_data + non_standard + non_objects),
    )


def test_json_validation_matches_strict_parser_on_fuzzed_documents(check):
    # Intentionally corrupted copies of a synthetic document.
    valid_json = (
        '{"a":1,"b":true,"p":{"f":"x\\n","n":-2},"u":[{"k":null},1.5e3],"w":"y"}'
    )
    insertions = [
        *"{}[]\",:'\\\n\t 0e",
        "",
        "",
        '],"complete":true}',
        '}],"z":[1',
        "NaN",
    ]
    rng = random.Random(1)
    payloads = ['{"w":"cut\n}', '{"w":"x"}],"z":[1', '{}],"complete":true}']
    for _ in range(6000):
        mutated = valid_json
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(mutated))
            mutated = (
                mutated[:pos]
                + rng.choice(insertions)
                + mutated[pos + rng.choice([0, 1, 5]) :]
            )
        payloads.append(mutated)

    def is_json_object(given):
        try:
            return isinstance(json.loads(given, parse_constant=int), dict)
        except ValueError:
            return False

    check(
        lambda given: parse_small(given).isNotNull(),
        {payload: is_json_object(payload) for payload in payloads},
    )


def test_schema_is_inferred_from_example(check):
    cases = {
        '{"n":5,"tags":["b","a","b"],"other":1}': (5, ("b", "a", "b")),
        '{"n":"5","tags":[]}': (None, ()),
        '{"n":5,"tags":"a"}': (5, None),
    }
    check(
        lambda given: documents.parse_json_by_example(given, '{"tags":[""],"n":0}'),
        cases,
    )


def test_json_field_types_are_inferred_from_literal_syntax(check):
    literal_types = {
        '"7"': "string",
        '"{\\"x\\":\\\\"': "string",
        '""': "string",
        "-0": "integer",
        "1" + "0" * 50: "integer",
        "1.0": "float",
        "1e2": "float",
        "1e999": "float",
        "false": "boolean",
        "null": "null",
        '[":"]': "array",
        '{"inner": "\\":"}': "object",
    }
    cases = {
        f'{{"k\\u0021" : {value}}}': (("k!", json_type),)
        for value, json_type in literal_types.items()
    }
    cases['{"k":1,"k":2,"k":"3"}'] = (("k", "integer"), ("k", "string"))
    cases['{"k":"' + "\\n" * 30_000 + '"}'] = (("k", "string"),)
    cases[r'{"a\"b":1,"a\u0022 b":" 1"}'] = (('a"b', "integer"), ('a" b', "string"))
    cases['{"":""," ":" "}'] = (("", "string"), (" ", "string"))
    check(documents.json_field_types, cases)


def test_entity_id_extracts_first_match_at_any_position(check):
    cases = {
        "/Q42": "Q42",
        "/FAQ2024": "Q2024",
        "/Q1_Q2": "Q1",
        "/Q007": "Q007",
        "/q42": "",
    }
    check(entities.entity_id, {**cases, "/Q\N{FULLWIDTH DIGIT ONE}": "", None: None})


def test_is_entity_page_requires_page_name_to_equal_id(check):
    entity_pages = dict.fromkeys(["/Q7", "/Talk:Q7"], True)
    non_entity_pages = dict.fromkeys(
        ["/Car_Q7", "/FAQ2024", "/Q1/Q1", "Q7", "/Q7\n", "/Q7x"], False
    )
    check(entities.is_entity_page, entity_pages | non_entity_pages)


def test_scrub_newlines_preserves_escaped_backslashes(check):
    cases = {
        r"a\nb": "ab",
        r"C:\\new": r"C:\\new",
        r"\\\n": r"\\",
        "a\nb": "a\nb",
        None: None,
    }
    check(text.scrub_newlines, cases)


def test_strip_white_space_trims_only_unicode_whitespace(check):
    cases = {
        f"{text.WHITE_SPACE}a  b{text.WHITE_SPACE}": "a  b",
        " \N{NO-BREAK SPACE} \xe0\t": "\xe0",
        " a\N{IDEOGRAPHIC SPACE}": "a",
        "\N{ZERO WIDTH SPACE}a\x1f": "\N{ZERO WIDTH SPACE}a\x1f",
        " \t ": "",
        "": "",
    }
    check(text.strip_white_space, cases)


def test_event_time_returns_null_for_out_of_range_timestamps(check):
    max_ts = clock.LAST_SECOND_OF_2099
    cases = {
        0: 0,
        max_ts: max_ts,
        -1: None,
        max_ts + 1: None,
        2**63 - 1: None,
        None: None,
    }
    check(clock.event_time, cases, "bigint")


def test_iso_text_distinguishes_repeated_dst_hour(check):
    cases = {
        epoch_to_datetime(1_730_606_400): "2024-11-03T04:00:00.000000",
        epoch_to_datetime(1_730_610_000.25): "2024-11-03T05:00:00.250000",
        None: None,
    }
    check(clock.iso_text, cases, "timestamp")


def test_period_index_floors_positive_and_negative_values(check):
    cases = {-61: -2, -60: -1, -1: -1, 0: 0, 59: 0, 60: 1, 2**63 - 1: (2**63 - 1) // 60}
    check(lambda given: clock.period_index(given, 60), cases, "bigint")
