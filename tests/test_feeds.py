"""Tests for line parsing and validation in each export format. The malformed lines are synthetic."""

import pytest

from tacitrec.sources import feeds
from tacitrec.sources.feeds import ACCEPTED, DROPPED, QUARANTINED
from tacitrec.sources.lines import LINES_SCHEMA
from tests.support import create_df

CASES = {
    "view counts": (
        feeds.VIEW_COUNTS,
        {
            "1\t10\t3\t120": (1, 10, 3, 120),
            "1\t10\t3\t120\t\t": (1, 10, 3, 120),
            "+1\t00000000000010\t-3\t-0": (1, 10, -3, 0),
            "-2147483648\t2147483647\t0\t0": (-(2**31), 2**31 - 1, 0, 0),
            "2147483648\t10\t3\t120": QUARANTINED,
            "1\t10\t2.5\t120": QUARANTINED,
            "1\t10\t3\tx": QUARANTINED,
            "1\t10\t3\t120 ": QUARANTINED,
            "1\t10\t3\t120\x7f": QUARANTINED,
            "1\t10\t3\t120 ": QUARANTINED,
            "1\t10\t３\t120": QUARANTINED,
            "1\t+\t3\t120": QUARANTINED,
            "1\t1-1\t3\t120": QUARANTINED,
            "1\t10\t3": QUARANTINED,
            "1\t10\t3\t120\t5": QUARANTINED,
            "9" * 100_000: QUARANTINED,
            "": QUARANTINED,
        },
    ),
    "view ratings": (
        feeds.VIEW_RATINGS,
        {
            "1\t10\t2.5\t120": (1, 10, 2.5),
            "1\t10\t 1e1\x01\tx": (1, 10, 10.0),
            "1\t10\t3\t": QUARANTINED,
            "1.0\t10\t3\t120": QUARANTINED,
            "1\t10\tInfinity\t120": QUARANTINED,
        },
    ),
    "watch time": (
        feeds.WATCH_TIME,
        {
            "1\t10\t0.25": (1, 10, 2.5),
            "1.9\t-10.9\t2": (1, -10, 20.0),
            "3.1E7\t5.\t.5": (31_000_000, 5, 5.0),
            "2147483647.9\t-2147483648.9\t-1": (2**31 - 1, -(2**31), -10.0),
            "2147483648\t10\t1": QUARANTINED,
            "1\t10\tNaN": QUARANTINED,
            "1\t10\t1e999": QUARANTINED,
            "1\t10\t1d": QUARANTINED,
            "1\t10\t0x1p3": QUARANTINED,
            "1\t10\t12,5": QUARANTINED,
            "1\t10\t.": QUARANTINED,
            "1\t10\t1e": QUARANTINED,
            "1\t10\t1 1": QUARANTINED,
            "1\t10\t3\t120": QUARANTINED,
        },
    ),
    "play counts": (
        feeds.PLAY_COUNTS,
        {
            "1 10 3": (1, 10, 3),
            "1 10 3  ": (1, 10, 3),
            " 1 10 3": QUARANTINED,
            "1  10 3": QUARANTINED,
            "1\t10\t3": QUARANTINED,
            "1 x 3": QUARANTINED,
        },
    ),
    "clip counts": (
        feeds.CLIP_COUNTS,
        {
            "+1,010,3,": (1, 10, 3),
            ",10,3": DROPPED,
            "1,,3": DROPPED,
            "1, 10,3": DROPPED,
            '"1",10,3': DROPPED,
            "user,clip,count": DROPPED,
            "1,10,": QUARANTINED,
            "1,10,3,4": QUARANTINED,
            ",,": QUARANTINED,
        },
    ),
    "video titles": (
        feeds.VIDEO_TITLES,
        {
            "7\t Alpha\x00": (7, "Alpha", True),
            "7\t 영화\t": (7, " 영화", True),
            "7\ta\tb": (7, "a", False),
            "7\t\tb": (7, "", False),
            "7\t ": (7, "", True),
            "7\t": DROPPED,
            " 7\ta": DROPPED,
            "\t": DROPPED,
        },
    ),
    "clip titles": (
        feeds.CLIP_TITLES,
        {"7\ta\t": (7, "a"), "7\ta\tb": DROPPED, "7": DROPPED},
    ),
    "artist names": (
        feeds.ARTIST_NAMES,
        {
            "7\ta\tb\t": (7, "a\tb"),
            "7\t\tb": (7, "b"),
            "7\t": (7, ""),
            "7": DROPPED,
            "\ta": DROPPED,
        },
    ),
    "aliases": (
        feeds.ARTIST_ALIASES,
        {
            "5\t6": (5, 6),
            "5\t6\tx": (5, 6),
            "\t6": DROPPED,
            "\t6\t7": DROPPED,
            "": DROPPED,
            "\t": DROPPED,
            "5\t": QUARANTINED,
            "x\t6": QUARANTINED,
        },
    ),
    "two-field aliases": (
        feeds.TWO_FIELD_ARTIST_ALIASES,
        {
            "5\t6\t": (5, 6),
            "\t6": DROPPED,
            "5\t6\t7": QUARANTINED,
            "\t6\t7": QUARANTINED,
            "": QUARANTINED,
        },
    ),
}


@pytest.mark.parametrize(("feed", "outcomes"), CASES.values(), ids=CASES)
def test_parses_and_classifies_each_line(spark, feed, outcomes):
    raw_lines = list(outcomes)
    lines_df = create_df(spark, LINES_SCHEMA, enumerate(raw_lines))

    actual = dict.fromkeys(raw_lines, DROPPED)
    actual |= {
        raw_lines[row.line_no]: row[1:] for row in feed.accepted(lines_df).collect()
    }
    actual |= dict(feed.kept(lines_df).select("line", "verdict").dropna().collect())

    assert actual == outcomes
    assert {row.line: row.verdict for row in feed.classify(lines_df).collect()} == {
        line: ACCEPTED if isinstance(outcome, tuple) else outcome
        for line, outcome in outcomes.items()
    }
