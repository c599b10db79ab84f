"""Edge-case test data. All rows are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import pyarrow.parquet as pq

from marquee.sources.inputs import INPUT_SCHEMAS, input_path
from tests.rows import (
    NOT_FOUND,
    QUOTA_EXCEEDED,
    answer,
    at,
    day,
    document,
    feed_row,
    payload,
    raw,
    run,
)

TITLES = [
    None,
    "",
    "  ",
    "HDTV Wars",
    "Fox & Kite, Again! 3D",
    "Two\nLines IMAX\nHD cut",
    "Trailing (note)\n",
    "Tab\tand\vtab",
    "(Whole)",
    "(Half) (way)",
    "🎈🎈 Été 2024",
    "霧の港",
    "No\xa0Break\xa0Space",
    "O'Hara's \"Big\" Day",
    "Old Mill 25 th  Year  Anniversary",
]
NUMBERS = [
    "1.005",
    "-1.005",
    " 12.7 ",
    "+1e3",
    ".5",
    "5.",
    "1,234",
    "$5",
    "",
    "NaN",
    "0",
    "-0.004",
]
NUMBERS += ["1e40", "2147483647.5", "\t7", "0x1F", "1_000", "٣", None]

EARLY = "2023-12-20 01:00"

RAW = [
    *(raw(f"t{n}", "2025-02-03", title=title) for n, title in enumerate(TITLES)),
    *(
        raw(f"n{n}", "2025-02-07", text, theaters=text)
        for n, text in enumerate(NUMBERS)
    ),
    # Null keys, an empty id, and dates on both sides of the calendar's start boundary.
    raw(None, "2025-02-03"),
    raw("keyless", None),
    raw("", "2025-02-03", distributor=""),
    *run("old", "1999-12-30", [5, 6, 7, 8], loaded=EARLY),
    # A hot key: exact duplicates, a conflict within a load, and a restatement under another title.
    *[raw("hot", "2024-12-06", "9", loaded="2024-12-07 12:00")] * 200,
    raw("hot", "2024-12-06", "10", loaded="2024-12-07 12:00"),
    raw(
        "hot",
        "2024-12-06",
        None,
        title="Twin Peak",
        distributor="north ",
        loaded="2025-03-02",
    ),
    *run(
        "moved", "2025-02-10", [50, 40, 30], title="Unknown Reel", loaded="2025-02-20"
    ),
    raw("moved", "2025-02-11", "41", title="Paper Kite", loaded="2025-03-01"),
    raw(
        "moved",
        "2025-02-09",
        "60",
        title="Unknown Reel",
        loaded="2025-03-05 12:00:00.000001",
    ),
    # Weeks spanning a year boundary, drops of exactly 50% and 20%, and theater counts summing to 0.
    *run("year", "2024-01-01", [10] * 3, title="Twin Peak", loaded="2024-01-05"),
    *run("year", "2024-12-28", [10] * 6, title="Twin Peak", loaded="2025-01-05"),
    *run(
        "edge",
        "2025-01-06",
        [200, *[...] * 6, 100, *[...] * 6, 80, *[...] * 6, 0],
        title="Edge",
    ),
    raw("edge2", "2025-01-27", "-5", title="Edge", theaters="-10"),
    # Short and long gaps, unparseable revenue, a spike, a dip, and reports 14 and 15 days apart.
    *run(
        "gap",
        "2025-01-03",
        [70, "N/A", ..., 10, *[...] * 6, 3, *[...] * 7, 1, "-"],
        title="Gap",
    ),
    *run("flat", "2025-01-03", [7] * 21, title="Flat 3D", distributor="NORTH"),
    *run(
        "jump", "2025-01-03", [7] * 7 + [29, 28, 1] + [7] * 11, title="Flat Re-release"
    ),
    *run(
        "pause",
        "2025-01-03",
        [1, *[...] * 13, 1, *[...] * 14, 1],
        title="Pause",
        theaters=None,
    ),
    # A distributor that enters and then leaves the major tier, and one with no parseable revenue.
    *run(
        "big",
        "2025-02-01",
        [10**8, 1, 10**9, -(10**9)],
        title="Big",
        distributor="Giant",
    ),
    raw("mute", "2025-02-01", "?", title="Mute", distributor="Silent"),
    # More releases tied on one Friday than there are chart positions.
    *(
        raw(f"tie{n}", date, "5e7")
        for n in range(12)
        for date in ("2025-02-13", "2025-02-14")
    ),
]

DOCUMENTS = [
    document(
        "k1",
        "Paper Kite",
        Released="6 Feb 2025",
        Director="Ann, Bo",
        Actors="Bo, Cy,, Cy",
    ),
    document(
        "w1", "Twin Peak", Released="2023-12-30", imdbRating="7.25", BoxOffice="$100"
    ),
    document(
        "w2", "Twin Peak", Released="03 Jan 2024", imdbRating="99.95", imdbVotes="1,234"
    ),
    document(
        "w3", "twin peak!", Released="31 Feb 2024", Runtime="1 h 45 min", Actors="N/A"
    ),
    document("e1", "Edge", Released="16 Dec 2024", BoxOffice="$0", Rated="N/A"),
    document("g1", "Gap", Released="Jan 2025", BoxOffice="80", Year=2025),
    document("m1", "Mute", Released="2025-02-20"),
    document("q1", "O'Hara's \"Big\" Day"),
    document("x1", None),
    document("x2", "!"),
    document("y1", "Pause", Year="2019–"),
    document("y2", "Pause", Year="2019\n"),
    ("b1", None, day("2025-03-01")),
    ("b2", f"[{payload('b2', 'Big')}]", day("2025-03-01")),
    ("b3", payload("b3", "Big") + " and more", day("2025-03-01")),
    ("b4", payload("b4", "Big").replace('"', "'"), day("2025-03-01")),
]

ANSWERS = [
    *[
        answer(
            -1, "2025-03-01", "paper kite", payload("k1", "Paper Kite", imdbVotes="5")
        )
    ]
    * 3,
    answer(-2, "2025-03-09 02:30", "paper kite", None, status=None),
    answer(-3, "2025-02-28", "twin peak", payload("w1", "Twin Peak", imdbRating="1.0")),
    answer(-5, "2025-03-04", "edge", payload("e1", "Gap")),
    answer(-4, "2025-03-04", "gap", payload("e1", "Edge", Year="N/A")),
    answer(-6, "2025-03-05", "unknown reel", payload("u1", "Unknown Reel")),
    answer(-7, "2025-03-05", None, payload("u2", "Flat")),
    answer(-8, "2025-03-05", "", NOT_FOUND),
    answer(-9, "2025-03-21", "pause", QUOTA_EXCEEDED),
    answer(-10, "2025-03-06", "big", payload("u3", "Big"), status=401),
    answer(-11, "2025-03-06", "mute", payload("u4", "Mute"), status=500),
    answer(-12, "2025-03-06", "mute", payload("u4", "Mute")[:-1]),
    answer(-13, "2025-03-06", "mute", payload("u4", "Mute") * 2),
    answer(-14, "2025-03-06", "mute", payload(None, "Mute")),
    answer(-15, "2025-03-06", "mute", payload("u4", "Mute", Response=True)),
    answer(-16, "2025-03-06", "mute", "null"),
    answer(-17, "2025-03-06", "mute", "{}"),
]

FEED = [
    *[feed_row(None, "2025-03-18")] * 2,
    *[feed_row("fresh", "2025-03-18", title="Edge")] * 2,
    feed_row("fresh", "2025-03-18", "101", title="Edge", source="other"),
    feed_row("fresh", None),
    feed_row("fresh", "2025-03-15", theaters=None),
    feed_row("ancient", "1900-01-01", source="other"),
    feed_row("big", "2025-02-02", "1.0", title="Big", distributor="Giant"),
    feed_row("big", "2025-02-02", "1", title="Big", distributor="Giant"),
]

_HEADER = "id,date,title,revenue,theaters,distributor"
_EDGE_CASE_LINES = [
    'f1,2025-01-03,"Say ""Hi"", Bo",5,"",North',
    'f1,2025-01-03,"""",4, 2 ,',
    'f2,2025-01-03,"Cut short,5,1,North',
    'f2,2025-01-03,"Closed"early,5,1,North',
    'f2,2025-01-03,Stray"quote,5,1,North',
    "f2,2025-01-03,Too,5,1,North,many",
    "f2,2025-02-30,Bad Day,5,1,North",
    ",2025-1-3,Bad Day First,5,1,North",
    '"",2025-01-03,No Id,5,1,North',
    " ",
    _HEADER,
    "f3,2025-01-03,Lone\rReturn,5,1,North\r",
]
FILES = [
    (
        "_a b*é%~.csv",
        at("2025-03-09 02:30"),
        "\r\n\n" + "\r\n".join([_HEADER, *_EDGE_CASE_LINES]),
    ),
    ("again.csv", at("2025-03-09 02:30"), '"DATE",Id,Currency\n2025-01-03,f1,USD\n'),
    (
        "early.csv",
        at("2023-06-30"),
        f"{_HEADER},chart_rank\nf1,2025-01-03,A,9,1,N,1\nf9,,,,,,\n",
    ),
    ("empty.csv", at("2025-03-01"), ""),
    ("header.csv", at("2025-03-01"), _HEADER),
    ("broken.csv", at("2025-03-01"), '"id,date\nf4,2025-01-03\n'),
]

EDGE_CASE_ROWS = {
    "raw_revenues": RAW,
    "movie_documents": DOCUMENTS,
    "lookup_responses": ANSWERS,
    "revenue_feed": FEED,
    "landing_files": FILES,
    "ingestion_log": [("main", at("2025-03-15 01:00"), 7)],
    "fetch_state": [
        ("twin peak", day("2025-03-13"), None),
        ("edge", day("2025-03-12"), day("2025-03-12")),
        ("flat", None, day("2025-03-13")),
    ],
}


def load_recent_sample_with_edge_cases(data_dir: str) -> dict[str, list[tuple]]:
    """Load the input tables, drop rows dated before December 2023, and append the edge cases."""

    def is_recent(row: dict) -> bool:
        return (
            str(row.get("revenue_date") or row.get("landed_at") or "9999") >= "2023-12"
        )

    tables = {
        name: pq.read_table(input_path(data_dir, name)).to_pylist()
        for name in INPUT_SCHEMAS
    }
    return {
        name: [tuple(row.values()) for row in rows if is_recent(row)]
        + EDGE_CASE_ROWS.get(name, [])
        for name, rows in tables.items()
    }
