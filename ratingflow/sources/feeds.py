"""File patterns, schemas and validation rules for the seven raw feeds.

``parse`` never fails or drops a line. It returns each line with an ``is_header`` flag, a rejection
``reason`` (null unless the line is bad) and a ``record`` struct with the declared fields.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ratingflow.functions.csv_fields import split_csv_fields, parse_strict_decimal
from ratingflow.functions.json_fields import all_have_type, has_type, parse_json_object
from ratingflow.functions.profile import COMPLIMENT_PREFIX
from ratingflow.sources.lines import mark_headers

CSV_SCHEMA = "user_id string, business_id string, stars double"


@dataclass(frozen=True, eq=False)
class CsvFeed:
    """A CSV feed with a header line and positional user id, business id and stars fields."""

    name: str
    pattern: str
    needs_label: bool
    schema = CSV_SCHEMA

    def parse(self, lines: DataFrame) -> DataFrame:
        fields = F.col("fields")
        stars = parse_strict_decimal(F.get(fields, 2))
        reason = F.when(
            F.size(fields) < (3 if self.needs_label else 2), "too_few_fields"
        )
        if self.needs_label:
            reason = reason.when(stars.isNull(), "bad_label")
        record = F.struct(F.get(fields, 0), F.get(fields, 1), stars)
        tokenized = mark_headers(lines).withColumn(
            "fields", split_csv_fields(F.col("line_text"), 3)
        )
        return _build_parsed_lines(
            self, tokenized, F.when(~F.col("is_header"), reason), record
        )


@dataclass(frozen=True, eq=False)
class JsonFeed:
    """A JSON Lines feed with one object per line.

    Each column is read from the JSON key of the same name, unless overridden in ``keys``. A map
    column in ``prefixes`` instead collects all top-level keys that start with the given prefix.
    """

    name: str
    pattern: str
    schema: str
    keys: Mapping[str, str] = field(default_factory=dict)
    prefixes: Mapping[str, str] = field(default_factory=dict)

    def parse(self, lines: DataFrame) -> DataFrame:
        columns = StructType.fromDDL(self.schema).fields
        json_fields = [
            StructField(self._key(column), column.dataType)
            for column in columns
            if column.name not in self.prefixes
        ]
        # Parse each line twice: as variants to check JSON types, and with the schema to get values,
        # which is far cheaper than casting variants. Wrapping the first parse in explode runs it
        # once per line, whereas a projection would be inlined into every filter on the reason.
        parsed = lines.select(
            "*",
            F.lit(False).alias("is_header"),
            F.explode(F.array(parse_json_object(F.col("line_text")))).alias("members"),
            F.from_json("line_text", StructType(json_fields)).alias("named"),
        )
        values, type_checks = zip(*map(self._read, columns))
        has_valid_types = reduce(and_, type_checks)
        reason = F.when(F.isnull("members"), "not_an_object").when(
            ~has_valid_types, "wrong_type"
        )
        return _build_parsed_lines(self, parsed, reason, F.struct(*values))

    def _key(self, column: StructField) -> str:
        return self.keys.get(column.name, column.name)

    def _read(self, column: StructField) -> tuple[Column, Column]:
        """Return the column's value and a check that its JSON type matches the schema."""
        if column.name not in self.prefixes:
            key = self._key(column)
            return F.col("named")[key], has_type(F.col("members")[key], column.dataType)
        prefix = self.prefixes[column.name]
        entries = F.map_filter("members", lambda key, _: key.startswith(prefix))
        return entries.try_cast(column.dataType), all_have_type(
            entries, column.dataType.valueType
        )


Feed = CsvFeed | JsonFeed

TRAIN_FEED = CsvFeed("train", "*train*.csv", needs_label=True)
PAIRS_FEED = CsvFeed("pairs", "pairs*.csv", needs_label=False)
BUSINESS_FEED = JsonFeed(
    "business",
    "business*.json",
    "business_id string, stars double, review_count bigint, is_open int, categories string, "
    "attributes map<string,string>",
)
USER_FEED = JsonFeed(
    "user",
    "user*.json",
    "user_id string, review_count bigint, average_stars double, fans bigint, useful bigint, "
    "funny bigint, cool bigint, friends string, counters map<string,bigint>",
    prefixes={"counters": COMPLIMENT_PREFIX},
)
PHOTO_FEED = JsonFeed("photo", "photo*.json", "business_id string")
TIP_FEED = JsonFeed("tip", "tip*.json", "business_id string, user_id string")
CHECKIN_FEED = JsonFeed(
    "checkin",
    "checkin*.json",
    "business_id string, time_slots map<string,bigint>",
    keys={"time_slots": "time"},
)

ACTIVITY_FEEDS = (PHOTO_FEED, TIP_FEED, CHECKIN_FEED)
PROFILE_FEEDS = (BUSINESS_FEED, USER_FEED, *ACTIVITY_FEEDS)
ALL_FEEDS = (TRAIN_FEED, PAIRS_FEED, *PROFILE_FEEDS)


def _build_parsed_lines(
    feed: Feed, lines: DataFrame, reason: Column, record: Column
) -> DataFrame:
    # Keep the raw text only for bad lines, so materializing the result doesn't copy the input.
    return lines.withColumn("reason", reason).select(
        F.lit(feed.name).alias("feed"),
        "file_name",
        "position",
        "is_header",
        "reason",
        F.when(is_bad(), F.col("line_text")).alias("line_text"),
        record.cast(StructType.fromDDL(feed.schema)).alias("record"),
    )


def is_bad() -> Column:
    return F.col("reason").isNotNull()


def is_accepted() -> Column:
    return ~F.col("is_header") & F.col("reason").isNull()


def accepted_records(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the typed records of accepted lines, along with any ``extra_cols``."""
    return parsed.where(is_accepted()).select("record.*", *extra_cols)


def line_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count header, accepted and bad lines."""
    return [
        F.count_if("is_header").alias("header_lines"),
        F.count_if(is_accepted()).alias("accepted_lines"),
        F.count_if(is_bad()).alias("bad_lines"),
    ]
