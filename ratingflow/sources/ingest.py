"""Ingest raw feeds: parse valid lines into typed rows and write bad lines to a quarantine table."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.filesystem import literal_pattern
from ratingflow.operators.joins import union_all
from ratingflow.sources.feed_files import BadInputError, FeedPath, resolve_files
from ratingflow.sources.feeds import (
    Feed,
    accepted_records,
    is_bad,
    line_count_aggregates,
)
from ratingflow.sources.lines import read_lines, with_line_numbers
from ratingflow.sources.outputs import replace_table
from ratingflow.workspace import run_concurrently, materialize

QUARANTINE_SCHEMA = (
    "feed string, line_id bigint, file_name string, reason string, line_text string"
)
_QUARANTINE_COLUMNS = ("feed", "line_id", "file_name", "reason", "line_text")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InputReport:
    """Validation results for the raw feeds. ``bad_lines`` is the written quarantine table."""

    bad_lines: DataFrame
    bad_line_count: int
    missing_feeds: tuple[str, ...]
    unusable_feeds: tuple[str, ...]

    def problems(self) -> list[str]:
        messages = [f"{self.bad_line_count} bad lines"] if self.bad_line_count else []
        messages += [f"feed {name} is missing" for name in self.missing_feeds]
        return messages + [
            f"feed {name} has no good line" for name in self.unusable_feeds
        ]


def load_feeds(
    spark: SparkSession,
    paths: Mapping[Feed, FeedPath],
    quarantine_path: str,
    strict: bool = False,
    outputs: Sequence[str] = (),
) -> dict[Feed, DataFrame]:
    """Parse each feed's files once and return its typed rows.

    Bad lines overwrite the table at ``quarantine_path``. If there are any, strict mode then raises
    ``BadInputError``, before the caller can write anything derived from the input.
    Paths in ``outputs`` are never read as input.
    """
    files = resolve_files(spark, paths, [quarantine_path, *outputs])
    for feed, path in paths.items():
        if not files[feed]:
            raise BadInputError(
                f"feed {feed.name} is missing: nothing of its own matches {path}"
            )
    parsed_feeds = parse_files(spark, files)
    if bad_line_count := replace_table(
        bad_lines_from_files(_union_line_statuses(parsed_feeds)), quarantine_path
    ).count():
        _warn_or_raise(f"{bad_line_count} bad lines; see {quarantine_path}", strict)
    return {feed: accepted_records(lines) for feed, lines in zip(paths, parsed_feeds)}


def ingest_feeds(
    spark: SparkSession,
    paths: Mapping[Feed, FeedPath],
    output: str,
    strict: bool = False,
) -> dict[Feed, DataFrame]:
    """Write typed feed tables and a quarantine table under ``output``; return the feed tables."""
    records = load_feeds(spark, paths, f"{output}/quarantine", strict)
    tables = run_concurrently(
        spark,
        lambda feed: replace_table(records[feed], f"{output}/{feed.name}"),
        records,
    )
    return dict(zip(records, tables))


def check_files(
    spark: SparkSession,
    paths: Mapping[Feed, FeedPath],
    quarantine_path: str,
    strict: bool = False,
) -> InputReport:
    """Validate the feeds' files and report every problem that would fail a strict run."""
    files = resolve_files(spark, paths, [quarantine_path])
    if not (
        available_files := {feed: matches for feed, matches in files.items() if matches}
    ):
        raise BadInputError(
            f"no feed has any file: {', '.join(map(str, paths.values()))}"
        )
    line_statuses = _union_line_statuses(parse_files(spark, available_files))
    return _build_input_report(
        line_statuses,
        bad_lines_from_files(line_statuses),
        list(paths),
        quarantine_path,
        strict,
    )


def check_lines(
    lines: Mapping[Feed, DataFrame], quarantine_path: str, strict: bool = False
) -> InputReport:
    """Like ``check_files``, but validate lines from a table, where ``position`` is the line id."""
    line_statuses = materialize(
        _union_line_statuses([feed.parse(df) for feed, df in lines.items()])
    )
    return _build_input_report(
        line_statuses,
        bad_lines_from_table(line_statuses),
        list(lines),
        quarantine_path,
        strict,
    )


def bad_lines_from_files(parsed: DataFrame) -> DataFrame:
    """Build quarantine rows from materialized parsed file lines; ``line_id`` is the line number."""
    return with_line_numbers(parsed.where(is_bad()), parsed).select(
        *_QUARANTINE_COLUMNS
    )


def bad_lines_from_table(parsed: DataFrame) -> DataFrame:
    """Build quarantine rows from a table's parsed lines, keeping their existing line ids."""
    bad_lines = parsed.where(is_bad()).withColumn("line_id", F.col("position"))
    return bad_lines.select(*_QUARANTINE_COLUMNS)


def parse_files(
    spark: SparkSession, files: Mapping[Feed, Sequence[str]]
) -> list[DataFrame]:
    """Parse and materialize the lines at each feed's explicit paths."""

    def parse_feed(feed: Feed) -> DataFrame:
        return materialize(
            feed.parse(read_lines(spark, list(map(literal_pattern, files[feed]))))
        )

    return run_concurrently(spark, parse_feed, files)


def _union_line_statuses(parsed_feeds: Sequence[DataFrame]) -> DataFrame:
    return union_all([lines.drop("record") for lines in parsed_feeds])


def _build_input_report(
    line_statuses: DataFrame,
    bad_lines: DataFrame,
    feeds: Sequence[Feed],
    quarantine_path: str,
    strict: bool,
) -> InputReport:
    counts = {
        row.feed: row
        for row in line_statuses.groupBy("feed").agg(*line_count_aggregates()).collect()
    }
    report = InputReport(
        bad_lines=replace_table(bad_lines, quarantine_path),
        bad_line_count=sum(row.bad_lines for row in counts.values()),
        missing_feeds=tuple(feed.name for feed in feeds if feed.name not in counts),
        unusable_feeds=tuple(
            sorted(row.feed for row in counts.values() if not row.accepted_lines)
        ),
    )
    if report.problems():
        _warn_or_raise(f"{'; '.join(report.problems())}; see {quarantine_path}", strict)
    return report


def _warn_or_raise(message: str, strict: bool) -> None:
    if strict:
        raise BadInputError(message)
    log.warning(message)
