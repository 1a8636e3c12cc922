"""Test the parsing rules on synthetic input, much of it deliberately malformed."""

import re
from collections import Counter
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from tallymill.functions.clock import date_of_iso_time, parse_compact_date
from tallymill.functions.numbers import (
    looks_numeric,
    parse_count,
    parse_decimal,
    parse_integer,
)
from tallymill.functions.text import message_words, pair_number, text_words
from tallymill.functions.xml import decode_entities
from tallymill.sources.lines import read_numbered_lines
from tallymill.sources.streams import from_kafka_records, parse_kafka_options
from tallymill.sources.tables import TEXT_LINES_SCHEMA, USER_LINES_SCHEMA
from tallymill.sources.users import (
    validate_user_lines,
    extract_row_attributes,
    parse_user_records,
)
from tallymill.sources.videos import parse_video_records, with_guarded_measures
from tests.building import NOON, add_line_ids, make_user_line
from tests.comparing import assert_rows
from tests.generator import with_generated_value

EXAMPLES = {
    parse_integer: {
        "+007": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        " 1": None,
        "1\n": None,
    },
    parse_count: {
        "007": 7,
        "9" * 15: 10**15 - 1,
        "1" * 16: None,
        "+1": None,
        "": None,
        "\u0661": None,
    },
    parse_decimal: {
        " -1.20E+03 ": -1200.0,
        "5.": 5.0,
        ".5": None,
        "1e100": None,
        "NaN": None,
        "1d": None,
        "\t1": None,
    },
    looks_numeric: {
        "7": False,
        "00": True,
        "12xyz": True,
        "-15": False,
        "": False,
        "1\U0001f33f": True,
    },
    parse_compact_date: {
        "20240229": date(2024, 2, 29),
        "20250229": None,
        " 20250101": None,
        "2025011": None,
    },
    date_of_iso_time: {
        "2021-03-04T05:06:07.890": date(2021, 3, 4),
        "2021-03-04T05:06:60.000": None,
    },
    text_words: {
        " a,\tA\f\r\nb\vc\u00a0d ": ["a,", "A", "b\vc\u00a0d"],
        "": [],
        None: None,
    },
    message_words: {" a,1  b\tc ": ["a,1", "b\tc"], "": [], None: None},
    pair_number: {"a,-4,x": -4, ",4": None, "a,": None, "a;4": None, "a,4.0": None},
    decode_entities: {
        "&lt;&#233;&#x1F33F;": "<é\U0001f33f",
        "&amp;lt;&#38;gt;": "&lt;&gt;",
        "&#0;&x;&": "&#0;&x;&",
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_parsing_functions_return_expected_values(spark, function):
    df = spark.range(1).select(explode(lit(list(EXAMPLES[function]))).alias("text"))
    assert (
        dict(df.select("text", function(col("text"))).collect()) == EXAMPLES[function]
    )


@pytest.mark.parametrize(
    ("guard", "young", "typo"),
    [
        ("two_characters", (0.0, 0.0, None, None), (10.0, 0.0, 0.0, 2.5)),
        ("numeric", (7.0, 700.0, 100.0, 5.0), (0.0, 0.0, None, 2.5)),
    ],
)
def test_guards_validate_video_measures(spark, guard, young, typo):
    lines = [
        "young\tann\t7\tSongs\t60\t700\t5",
        "typo\tann\t10\tSongs\t60\t12abc\t2.5",
        "six\tann\t10\tSongs\t60\t50",
        "short",
    ]
    records_df = parse_video_records(
        spark.createDataFrame(add_line_ids(lines), "line_id long, value string")
    )
    measures_df = with_guarded_measures(records_df, guard).select(
        "video_id", "age", "views", "view_rate", "rating"
    )
    assert_rows(
        measures_df,
        [("young", *young), ("typo", *typo), ("six", 10.0, 50.0, 5.0, None)],
    )


_attributes = st.builds(
    '{}{}="{}"'.format,
    st.sampled_from([" ", " ", " ", "\t ", ""]),
    st.sampled_from(["Id", "Reputation", "Location", "AccountId", "id"]),
    st.sampled_from(["1", "-2", "30", "", " Id=", "/>", "$1\\", '"']),
)
_endings = st.sampled_from(["/>", " /> ", ""])
_rows = st.builds(
    "<row{}{}".format, st.lists(_attributes, max_size=6).map("".join), _endings
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(_rows, min_size=100, max_size=100))
def test_row_parsing_matches_reference_regex(spark, lines):
    parsed = {
        line_id: dict(re.findall(r'(\w+)="([^"]*)"', line))
        for line_id, line in add_line_ids(lines)
        if re.fullmatch(r'\s*<row(\s+\w+="[^"]*")*\s*/>\s*', line)
    }
    lines_df = spark.createDataFrame(add_line_ids(lines), USER_LINES_SCHEMA)
    assert_rows(
        extract_row_attributes(lines_df),
        [(n, *item) for n, attributes in parsed.items() for item in attributes.items()],
    )
    rows_df = validate_user_lines(lines_df, ["Location"]).filter(
        "reason IS DISTINCT FROM 'not_a_row'"
    )
    assert_rows(
        rows_df.select("line_id", "Location"),
        [(n, attributes.get("Location")) for n, attributes in parsed.items()],
    )


def test_line_with_many_attributes_does_not_cause_stack_overflow(spark):
    line = make_user_line(1, 2, **{f"a{n}": "x" for n in range(50_000)})
    assert_rows(
        parse_user_records(
            spark.createDataFrame([(1, line)], USER_LINES_SCHEMA)
        ).select("user_id"),
        [(1,)],
    )


def test_lines_are_numbered_consecutively_across_files_and_splits(spark, tmp_path):
    lines = [f"line {n}" if n % 7 else "" for n in range(400)]
    for directory, part in (("2025-03-10", lines[150:]), ("2025-03-03", lines[:150])):
        (tmp_path / directory).mkdir()
        (tmp_path / directory / "crawl.txt").write_text("\n".join(part) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines_df = read_numbered_lines(session, str(tmp_path), TEXT_LINES_SCHEMA).select(
        "line_id", "crawl_date", "value"
    )
    assert_rows(
        lines_df,
        [
            (n, date(2025, 3, 3 if n <= 150 else 10), line)
            for n, line in add_line_ids(lines)
        ],
    )


def test_generated_messages_are_uniform_and_deterministic(spark):
    def generate(num_partitions, seed):
        ids_df = spark.range(0, 67_600, numPartitions=num_partitions)
        return with_generated_value(ids_df, ["id"], seed).toArrow()["value"].to_pylist()

    counts = Counter(generate(1, 0))
    assert (
        len(counts) == 676 and 55 < min(counts.values()) and max(counts.values()) < 150
    )
    assert all(re.fullmatch(r"[a-z],(1?[0-9]|2[0-5])", message) for message in counts)
    assert generate(1, 0) == generate(5, 0) != generate(5, 1)


def test_parses_kafka_urls_and_records(spark):
    assert parse_kafka_options(
        "kafka://a.example:9092,b.example:9092/events?startingOffsets=earliest"
    ) == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "events",
        "startingOffsets": "earliest",
    }
    with pytest.raises(ValueError):
        parse_kafka_options("kafka://a.example:9092")
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    records_df = spark.createDataFrame(
        [(b"ignored", "é,3".encode(), 2, 40, NOON)], schema
    )
    assert_rows(
        from_kafka_records(records_df).select("shard_id", "msg_offset", "value"),
        [(2, 40, "é,3")],
    )
