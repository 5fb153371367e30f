"""Resolve each feed's input files, ensuring that no file belongs to more than one feed."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import SparkSession

from ratingflow.filesystem import HadoopPath, literal_pattern
from ratingflow.sources.feeds import ALL_FEEDS, PAIRS_FEED, Feed

# A feed's files are specified as a glob pattern or a list of explicit paths.
FeedPath = str | Sequence[str]


class BadInputError(ValueError):
    """The input to a run is missing or invalid."""


def feed_paths(
    data_folder: str,
    feeds: Sequence[Feed] = ALL_FEEDS,
    pairs_path: str | None = None,
    named: Mapping[Feed, Sequence[str]] | None = None,
) -> dict[Feed, FeedPath]:
    """Map each feed to its paths in ``named``, defaulting to its glob in the data folder."""
    paths = {feed: f"{data_folder.rstrip('/')}/{feed.pattern}" for feed in feeds}
    if pairs_path is not None:
        paths[PAIRS_FEED] = pairs_path
    return {feed: (named or {}).get(feed, path) for feed, path in paths.items()}


def resolve_files(
    spark: SparkSession, paths: Mapping[Feed, FeedPath], outputs: Sequence[str] = ()
) -> dict[Feed, list[str]]:
    """Return each feed's full file and folder paths, or an empty list if its glob has no matches.

    Globs exclude the pairs files, the job's ``outputs`` and all explicit paths, so held-out labels
    can't leak into the training feed through a matching file name. Raises ``BadInputError`` if an
    explicit path is missing or any paths still overlap.
    """
    owners = {str(HadoopPath(spark, output)): "the output" for output in outputs}
    files: dict[Feed, list[str]] = {}
    priority_feeds = [
        feed for feed in paths if feed is PAIRS_FEED or not isinstance(paths[feed], str)
    ]
    for group in (
        priority_feeds,
        [feed for feed in paths if feed not in priority_feeds],
    ):
        reserved = set() if group is priority_feeds else set(owners)
        for feed in group:
            files[feed] = [
                file
                for file in _resolve_explicit_paths(spark, paths[feed])
                if file not in reserved
            ]
            for file in files[feed]:
                if file in owners:
                    raise BadInputError(
                        f"{file} is both {owners[file]} and feed {feed.name}"
                    )
                owners[file] = f"feed {feed.name}"
    for file, owner in owners.items():
        for folder in _parent_folders(file):
            if owners.get(folder, "the output") != "the output":
                raise BadInputError(
                    f"{file} is {owner}, but lies within {owners[folder]}"
                )
    return {feed: files[feed] for feed in paths}


def _resolve_explicit_paths(spark: SparkSession, path: FeedPath) -> Iterator[str]:
    if isinstance(path, str):
        # Skip names starting with "." or "_", as Spark's readers do.
        matches = HadoopPath(spark, path).matches()
        yield from (
            file
            for file in matches
            if not file.rpartition("/")[2].startswith((".", "_"))
        )
        return
    for explicit_path in path:
        if not (matches := HadoopPath(spark, literal_pattern(explicit_path)).matches()):
            raise BadInputError(f"{explicit_path} is missing")
        yield from matches


def _parent_folders(path: str) -> Iterator[str]:
    while path := path.rpartition("/")[0]:
        yield path
