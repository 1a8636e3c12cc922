"""Synthetic edge-case rows, including malformed ones, that cover every parsing and ordering rule."""

import random
from datetime import timedelta

from tests.building import (
    FIRST_CRAWL_DATE,
    NOON,
    make_message,
    add_line_ids,
    make_user_line,
    make_video_row,
)

MAX_BIGINT = 2**63 - 1
# The end of 2025-01-01 in epoch milliseconds.
MIDNIGHT_MS = 1_735_776_000_000

_TEXT = [
    ("a.txt", "the cat  The cat,\tthe\fend\r"),
    ("a.txt", "the cat  The cat,\tthe\fend\r"),
    (
        "a.txt",
        'vertical\vtab no\u00a0break wide\u3000space "quoted" back\\slash line\u2028separator',
    ),
    ("b.txt", "caf\u00e9 cafe\u0301 \U0001f33f \uff5e z Z 10 9 the"),
    ("blank.txt", ""),
    ("blank.txt", " \t "),
    ("", "x" * 20_000),
]

_EDGE_CASE_NUMBERS = [
    "7",
    "00",
    "12xyz",
    "1,204",
    "1.20E+03",
    "-15",
    "n/a",
    "NaN",
    " 12",
    "12 ",
    "5.",
    "12d",
    "",
    "1" * 16,
]
_RAW_VIDEO_LINES = [
    "",
    "idonly",
    "five\tann\t10\tSongs\t60",
    "padded\tann\t10\tSongs\t60\t\t\t",
    "six\tann\t10\tSongs\t60\t500",
    "tabs\tbob\t10\tSongs\t60\t500\t5\t\t3\t\tsix\t\t",
    'quotes\t"bob\t10\tall\t60"\t500\t4.x\tmany',
    "unrated\tcy\t\u0661\u0662\tQuiet\t60\t0\t3.5\t0",
    "\t\t\t\t\t10",
]
_VIDEOS = [
    *[(FIRST_CRAWL_DATE, line) for line in _RAW_VIDEO_LINES * 2],
    *[
        make_video_row(f"age{n}", "dee", age=text, category="Films & Shows")
        for n, text in enumerate(_EDGE_CASE_NUMBERS)
    ],
    *[
        make_video_row(f"views{n}", "eve", views=text, category=" Songs ")
        for n, text in enumerate(_EDGE_CASE_NUMBERS)
    ],
    make_video_row(
        "moves",
        "bob",
        views=900,
        category="Games",
        links=["six", "six", "moves", "", "unseen"],
        week=3,
    ),
    make_video_row("moves", "gone", views=1200, links=["tabs"], week=1),
    make_video_row("moves", "ann", views="n/a", week=1),
    make_video_row("moves", "ann", views=1000),
    make_video_row(
        "huge",
        "\U0001f33f",
        views=999_999_999_999_999,
        category="Games",
        links=["moves", "idonly"],
    ),
    make_video_row(
        "tied",
        "\uff5e",
        views=999_999_999_999_999,
        category="Games",
        links=["huge", "moves"],
    ),
    make_video_row("unknown", "fay", views="?", category="Unseen"),
]

_ENTITIES = "&amp;lt; &#38;amp; &#x1F33F; &#000065; &#X41; &#0; &#xD800; &#1114112; &#99999999999; &nbsp; & &; &#xFEFF;&lt"
_USERS = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<users>",
    "",
    "<row/>",
    '<row Id="1" Reputation="5"',
    '<row Id="1"Reputation="5" />',
    '<row Id="1" Reputation="5" /> trailing',
    '<row id="1" Reputation="5" />',
    '<row AccountId="1" Reputation="5" />',
    '\t<row\tReputation="+007" Id="-3"/> ',
    '<row Id="40" Reputation="1" Reputation="950" Id="41" Location="x" Location="" />',
    '<row Id="42" AboutMe="see Id=" Reputation="77" Note=" Reputation=" Other="9" />',
    *[
        make_user_line(50, reputation)
        for reputation in ("n/a", " 5", "5.0", "", MAX_BIGINT + 1, "5\n")
    ],
    make_user_line(
        MAX_BIGINT,
        2**40,
        DisplayName=_ENTITIES,
        AboutMe="a $1 \\ />",
        Views="+3",
        UpVotes="x",
        Age="",
    ),
    make_user_line(
        60, 900, DisplayName="", Location="Oslo", CreationDate="2024-02-29T23:59:59.999"
    ),
    make_user_line(61, 900, Location="Oslo", CreationDate="2023-02-29T00:00:00.000"),
    make_user_line(62, 900, Location=" Oslo", CreationDate="2023-01-01T24:00:00.000"),
    make_user_line(63, 5000, Location="A &amp; B", CreationDate="2023-01-01"),
    make_user_line(
        63, -2, Location="A &amp; B", CreationDate="0000-01-01T00:00:00.000"
    ),
    make_user_line(64, 8, CreationDate="1500-01-01T00:00:00.000"),
    *[make_user_line(100 + n, 100 + n // 2, Location="Oslo") for n in range(30)],
    "</users>",
]
_OLD_USERS = [
    make_user_line(7, 10**6),
    make_user_line(63, 9000),
    make_user_line(60, "+900", Location="Oslo"),
    make_user_line(61, "0900", Location="Oslo", Views="1"),
    *[make_user_line(100 + n, 100 + n // 2, Location="Oslo") for n in range(20)],
]

_CELLS = [
    ("20250101#s1#1", "cf", "sales", MIDNIGHT_MS - 1, "100"),
    ("20250101#s1#1", "cf", "sales", MIDNIGHT_MS, "120"),
    ("20250101#s1#1", "cf", "sales", MIDNIGHT_MS, "120"),
    ("20250101#s1#2", "cf", "sales", 1, "50"),
    ("20250101#s1#2", "cf", "sales", MIDNIGHT_MS + 5, None),
    ("20250101#s2#3#x", "cf", "sales", MIDNIGHT_MS + 5, "-30"),
    ("20250101#s2#4", "meta", "sales", 1, "500"),
    ("20250101#s2#5", "cf", "Sales", 1, "500"),
    ("20250101#s2#5", "cf", "note", 2, "long " * 500),
    ("20250101##6", "cf", "sales", -5, "+7"),
    ("20250102", "cf", "sales", 1, "3000000000"),
    ("20250103#s1#7", "cf", "sales", 1, "9"),
    ("20241231#s1#8", "cf", "sales", 1, "0"),
    ("20241231#s1#8", "cf", "units", 4, "2"),
    *[
        (f"20250104#s1#{n}", "cf", "sales", 1, text)
        for n, text in enumerate(["", " 4", "1.5", "1e3", "9" * 20])
    ],
    *[
        (key, "cf", "sales", 1, "5")
        for key in ("", "#s1#1", "20250230#s1#1", "2025-01-01#s1#1", "202501#s1#1")
    ],
    *[(f"20250201#s{n}#1", "cf", "sales", 1, str(n // 3)) for n in range(12)],
    *[
        (
            f"{FIRST_CRAWL_DATE + timedelta(n):%Y%m%d}#long#1",
            "cf",
            "sales",
            1,
            str(n * 7919 % 1000),
        )
        for n in range(1000)
    ],
]
_PUTS = [
    (1, "20250101#s1#1", "cf", "sales", MIDNIGHT_MS, "130"),
    (2, "20250101#s1#1", "cf", "sales", MIDNIGHT_MS, "125"),
    (2, "20250101#s1#1", "cf", "sales", MIDNIGHT_MS, "125"),
    (-3, "20241231#s1#8", "cf", "units", 4, "2"),
    (4, "20250102", "cf", "sales", 0, "1"),
    (5, "20250103#s1#7", "cf", "sales", 2, None),
    (6, "20990101#s1#1", "cf", "sales", 1, "11"),
    (7, "20990102#s1#1", "cf", "sales", 1, "void"),
    (8, "202501#s1#2", "cf", "sales", 1, "1"),
    (9, "#s1#1", "cf", "sales", 9, "1"),
]


def _build_messages() -> list[tuple]:
    """Build messages in arrival order. The recurring word spans enough batches to rescale the exponential average."""
    rng = random.Random(1)
    edge_cases = [
        make_message(7, -NOON.timestamp() - 0.001, "old,1 old,2", shard=3),
        make_message(8, -NOON.timestamp(), "old,1", shard=3),
        make_message(0, 0, "a,4 a,4  a,10 "),
        make_message(1, 0, "a,1 a,25", delay=30),
        make_message(1, 0, "a,1 a,25", delay=30),
        make_message(-70, 0, "a,3", shard=1, delay=30.000001),
        make_message(63, 1.999999, "a,4", delay=-30),
        make_message(
            64, 2, "a,4 a, ,4 a,x a,4,9 a;4 A,4 a,-4 a,+04 a,4\tb,1", delay=None
        ),
        make_message(66, 2.5, None),
        make_message(66, 2.5, None),
        make_message(200, 3, "", delay=-31),
        make_message(2**50, 3, "   ", shard=1),
        make_message(201, 4, f"big,{MAX_BIGINT} big,{MAX_BIGINT} big,{MAX_BIGINT + 1}"),
        *[make_message(210 + n, 6 + n / 10, "a,10") for n in range(9)],
        make_message(230, 62, "a,4"),
        make_message(231, 124, "a,4"),
    ]
    recurring = [
        make_message(
            n, 130 + 2 * n, f"s,{n % 2}" + " s,7" * rng.choice([1, 1, 2, 9]), shard=2
        )
        for n in range(1000)
    ]
    return edge_cases + recurring


EDGE_CASE_ROWS = {
    "text_lines": add_line_ids(_TEXT),
    "documents": add_line_ids(
        [None, "", "b a\nb\r\nc", "b a\nb\r\nc", "\U0001f33f \uff5e"]
    ),
    "video_lines": add_line_ids(_VIDEOS),
    "user_lines": add_line_ids(_USERS),
    "old_user_lines": add_line_ids(_OLD_USERS),
    "sales_cells": _CELLS,
    "sales_puts": _PUTS,
    "topic_messages": _build_messages(),
    "prior_day_cells": [
        ("20250101", "cf", "sum", 1),
        ("20250101", "plan", "sum", 2),
        ("20250104", "cf", "sum", None),
    ],
    "prior_top_cells": [
        (900, "info", "id", 1),
        (900, "info", "seen", None),
        (10**7, "info", "id", 2),
    ],
    "prior_averages": [("a,4", 99.0), ("gone", None), ("old", 2.5)],
}
