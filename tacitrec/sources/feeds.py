"""Text export formats and malformed record handling.

Each line is assigned one ``verdict``. *Accepted* lines are parsed into typed rows. *Dropped* lines
are known noise in the export, such as plays without a user. *Quarantined* lines indicate a corrupt
export: they are retained with their raw text and cause a strict load to fail.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacitrec.functions import text
from tacitrec.functions.evaluation_order import evaluate_once

ACCEPTED = "accepted"
DROPPED = "dropped"
QUARANTINED = "quarantined"

# Multiplier that converts minutes watched to feedback strength.
STRENGTH_PER_MINUTE = 10

Expression = Callable[[Column], Column]


@dataclass(frozen=True)
class Feed:
    """Parsing and validation rules for one export.

    Attributes:
        name: Name of the typed table.
        split: Splits a line into fields.
        columns: Name and parser for each leading field. Parsers return null for malformed text.
        has_shape: Predicate on the fields that checks the field count.
        is_noise: Predicate on the fields; matching malformed lines are dropped, not quarantined.
        derived: Additional columns computed from the full field array.
    """

    name: str
    split: Expression
    columns: Mapping[str, Expression]
    has_shape: Expression
    is_noise: Expression = lambda fields: F.lit(False)
    derived: Mapping[str, Expression] = field(default_factory=dict)

    def classify(self, lines: DataFrame) -> DataFrame:
        """Add typed columns and a ``verdict`` to batch or streaming ``(line_no, line)`` rows."""
        fields = F.col("fields")
        exprs = [
            parse(F.get(fields, position)).alias(name)
            for position, (name, parse) in enumerate(self.columns.items())
        ]
        exprs += [compute(fields).alias(name) for name, compute in self.derived.items()]
        exprs += [
            self.has_shape(fields).alias("shaped"),
            self.is_noise(fields).alias("noise"),
        ]
        tokenized = lines.withColumn("fields", self.split(F.col("line")))
        parsed = tokenized.select("line_no", "line", evaluate_once(*exprs))
        all_fields_parsed = reduce(
            and_, (F.col(name).isNotNull() for name in self.columns)
        )
        verdict = (
            F.when(F.col("shaped") & all_fields_parsed, ACCEPTED)
            .when(F.col("noise"), DROPPED)
            .otherwise(QUARANTINED)
        )
        return parsed.withColumn("verdict", verdict).drop("shaped", "noise")

    def accepted(self, lines: DataFrame) -> DataFrame:
        """Return the well-formed lines as ``line_no`` and the typed columns."""
        return select_accepted_rows(self.classify(lines))

    def kept(self, lines: DataFrame) -> DataFrame:
        """Return accepted and quarantined rows for storage; only quarantined rows keep raw text."""
        verdict = F.col("verdict")
        retained = self.classify(lines).filter(verdict != DROPPED)
        return retained.withColumn(
            "line", F.when(verdict == QUARANTINED, F.col("line"))
        )


def select_accepted_rows(classified: DataFrame) -> DataFrame:
    """Filter to accepted lines and return ``line_no`` and the typed columns."""
    return classified.filter(F.col("verdict") == ACCEPTED).drop("line", "verdict")


def _has_field_count(count: int) -> Expression:
    return lambda fields: F.size(fields) == count


def _has_min_fields(count: int) -> Expression:
    return lambda fields: F.size(fields) >= count


def _always_true(fields: Column) -> Column:
    return F.lit(True)


def _is_first_field_empty(fields: Column) -> Column:
    return F.get(fields, 0) == ""


_split_on_tabs = partial(text.split_fields, delimiter="\t")

VIEW_COUNTS = Feed(
    name="view_counts",
    split=_split_on_tabs,
    columns={
        "user_id": text.as_id,
        "video_id": text.as_id,
        "view_count": text.as_int,
        "watch_seconds": text.as_int,
    },
    has_shape=_has_field_count(4),
)

# Lenient view count format: any number is a valid strength, and the last field isn't validated.
VIEW_RATINGS = Feed(
    name="view_ratings",
    split=_split_on_tabs,
    columns={"user_id": text.as_id, "video_id": text.as_id, "strength": text.as_number},
    has_shape=_has_field_count(4),
)

WATCH_TIME = Feed(
    name="watch_time",
    split=_split_on_tabs,
    columns={
        "user_id": text.as_truncated_id,
        "video_id": text.as_truncated_id,
        "strength": lambda minutes: text.as_number(minutes) * STRENGTH_PER_MINUTE,
    },
    has_shape=_has_field_count(3),
)

CLIP_COUNTS = Feed(
    name="clip_counts",
    split=partial(text.split_fields, delimiter=","),
    columns={"user_id": text.as_id, "clip_id": text.as_id, "play_count": text.as_int},
    has_shape=_has_field_count(3),
    is_noise=_has_field_count(3),
)

PLAY_COUNTS = Feed(
    name="play_counts",
    split=partial(text.split_fields, delimiter=" "),
    columns={"user_id": text.as_id, "artist_id": text.as_id, "play_count": text.as_int},
    has_shape=_has_field_count(3),
)

VIDEO_TITLES = Feed(
    name="video_titles",
    split=_split_on_tabs,
    columns={"video_id": text.as_id, "title": text.trimmed},
    has_shape=_has_min_fields(2),
    is_noise=_always_true,
    derived={"exact_fields": _has_field_count(2)},
)

# Title format used by the clip service: lines with extra fields are dropped.
CLIP_TITLES = Feed(
    name="clip_titles",
    split=_split_on_tabs,
    columns={"clip_id": text.as_id, "title": text.trimmed},
    has_shape=_has_field_count(2),
    is_noise=_always_true,
)

ARTIST_NAMES = Feed(
    name="artist_names",
    split=partial(text.split_once, delimiter="\t"),
    columns={"artist_id": text.as_id, "name": text.trimmed},
    has_shape=_has_field_count(2),
    is_noise=_always_true,
)

ARTIST_ALIASES = Feed(
    name="artist_aliases",
    split=_split_on_tabs,
    columns={"alias_id": text.as_id, "canonical_id": text.as_id},
    has_shape=_has_min_fields(2),
    is_noise=_is_first_field_empty,
)

# Strict alias format: any line without exactly two fields is quarantined.
TWO_FIELD_ARTIST_ALIASES = replace(
    ARTIST_ALIASES,
    has_shape=_has_field_count(2),
    is_noise=lambda fields: _has_field_count(2)(fields) & _is_first_field_empty(fields),
)

FEEDS_BY_NAME = {
    feed.name: feed
    for feed in (
        VIEW_COUNTS,
        VIEW_RATINGS,
        WATCH_TIME,
        CLIP_COUNTS,
        PLAY_COUNTS,
        VIDEO_TITLES,
        CLIP_TITLES,
        ARTIST_NAMES,
        ARTIST_ALIASES,
    )
}
