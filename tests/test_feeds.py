"""Test validation and parsing of raw feed lines."""

import pytest

from ratingflow.sources import feeds
from ratingflow.sources.feed_files import BadInputError, feed_paths
from ratingflow.sources.ingest import check_files, ingest_feeds
from tests.support import assert_same_rows, session_settings

# The malformed lines in this file are synthetic test data.
INVALID_JSON_OBJECT_LINES = [
    "",
    "null",
    "7",
    '"{}"',
    "[{}]",
    '{"stars": 4',
    '{"stars": 4} x',
    '{"stars": 4}{"stars": 5}',
    '{"stars": 4},{"stars": 5}',
    '{"stars": 4},0]]',
    '{"stars": 4}],[{}',
    '{"stars": 4}]',
    '{"stars": 4},',
    '{"stars": 4,}',
    '{"stars": NaN}',
    '{"stars": 04}',
    "{'stars': 4}",
    "{stars: 4}",
    '{"categories": "raw\ttab"}',
    '{"categories": "\\x"}',
]
WRONG_TYPE_LINES = [
    '{"business_id": 7}',
    '{"categories": ["a"]}',
    '{"stars": "4"}',
    '{"stars": true}',
    '{"review_count": 4.0}',
    '{"review_count": 4e0}',
    '{"review_count": "4"}',
    '{"review_count": 9223372036854775808}',
    '{"is_open": 2147483648}',
    '{"is_open": false}',
    '{"attributes": "{}"}',
    '{"attributes": []}',
]


def parse(spark, feed, texts):
    rows = [("file", position, text) for position, text in enumerate(texts)]
    lines_df = spark.createDataFrame(
        rows, "file_name string, position bigint, line_text string"
    )
    return feed.parse(lines_df).orderBy("position").collect()


def test_json_line_must_be_single_object_matching_schema(spark):
    texts = INVALID_JSON_OBJECT_LINES + WRONG_TYPE_LINES
    reasons = {
        line.line_text: line.reason for line in parse(spark, feeds.BUSINESS_FEED, texts)
    }
    assert reasons == {
        **dict.fromkeys(INVALID_JSON_OBJECT_LINES, "not_an_object"),
        **dict.fromkeys(WRONG_TYPE_LINES, "wrong_type"),
    }


def test_business_fields_are_parsed_exactly(spark):
    lines = parse(
        spark,
        feeds.BUSINESS_FEED,
        [
            ' \t{"Stars": "other key", "name": [1, {}]} ',
            '{"business_id": " \\u00e9\\n", "stars": 4, "review_count": -9223372036854775808}',
            '{"st\\u0061rs": 35e-1, "is_open": 2147483647, "categories": "", "attributes": null}',
            '{"attributes": {"a": null, "A": false, "parking": {"lot": true}, "wifi": "free"}}',
        ],
    )
    attributes = {"a": None, "A": "false", "parking": '{"lot":true}', "wifi": "free"}
    assert [line.reason for line in lines] == [None] * 4
    assert [tuple(line.record) for line in lines] == [
        (None,) * 6,
        (" é\n", 4.0, -(2**63), None, None, None),
        (None, 3.5, None, 2**31 - 1, "", None),
        (None, None, None, None, None, attributes),
    ]


def test_compliments_are_parsed_by_top_level_key_prefix(spark):
    valid, invalid = parse(
        spark,
        feeds.USER_FEED,
        [
            '{"compliment": 1, "compliment_new": null, "Compliment": "x", "x": {"compliment": 5}}',
            '{"compliment_hot": "3"}',
        ],
    )
    assert (valid.reason, valid.record.counters) == (
        None,
        {"compliment": 1, "compliment_new": None},
    )
    assert invalid.reason == "wrong_type"


def test_headers_and_line_numbers_are_handled_across_input_splits(spark, tmp_path):
    lines_a = [
        "h1,h2,h3",
        *(f"u{n},b,{n}" if n % 50 else "h1,h2,h3" for n in range(1, 400)),
    ]
    lines_a[333] = "cut"
    # This file's header looks like a valid rating, and the other file's header is invalid here.
    lines_b = ["u7,b,7", "u7,b,7", "u8,b,8", "", "h1,h2,h3"]
    (tmp_path / "a_train.csv").write_text("\r\n".join(lines_a))
    (tmp_path / "train_b.csv").write_text("\n".join(lines_b) + "\n")
    paths = feed_paths(str(tmp_path), [feeds.TRAIN_FEED])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        ratings_df = ingest_feeds(spark, paths, f"{tmp_path}/out")[feeds.TRAIN_FEED]

    expected_ids = [n for n in range(1, 400) if n % 50 and n != 333] + [8]
    assert_same_rows(ratings_df, [(f"u{n}", "b", float(n)) for n in expected_ids])
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    bad_lines = [
        (q.file_name.split("/")[-1], q.line_id, q.reason, q.line_text)
        for q in quarantine
    ]
    assert sorted(bad_lines) == [
        ("a_train.csv", 334, "too_few_fields", "cut"),
        ("train_b.csv", 4, "too_few_fields", ""),
        ("train_b.csv", 5, "bad_label", "h1,h2,h3"),
    ]


def test_bad_lines_block_table_overwrite_only_in_strict_mode(spark, tmp_path):
    paths = feed_paths(str(tmp_path), [feeds.TRAIN_FEED])
    output = f"{tmp_path}/out"
    (tmp_path / "train.csv").write_text("header\nu,b,4\n")
    ingest_feeds(spark, paths, output, strict=True)

    (tmp_path / "train.csv").write_text("header\nv,b,5\nw,b,many\n")
    with pytest.raises(BadInputError, match="1 bad lines"):
        ingest_feeds(spark, paths, output, strict=True)
    assert_same_rows(spark.read.parquet(f"{output}/train"), [("u", "b", 4.0)])

    ingest_feeds(spark, paths, output)
    assert_same_rows(spark.read.parquet(f"{output}/train"), [("v", "b", 5.0)])


def test_check_files_reports_missing_and_unusable_feeds(spark, tmp_path):
    (tmp_path / "train.csv").write_text("header\nu,b,4\n")
    (tmp_path / "pairs.csv").write_text("header\n")
    (tmp_path / "business.json").write_text("cut\n")
    (tmp_path / "user.json").write_text("")
    (tmp_path / "tip.json").write_text("{}\n")
    paths = feed_paths(str(tmp_path))

    report = check_files(spark, paths, f"{tmp_path}/quarantine")
    assert report.missing_feeds == ("user", "photo", "checkin")
    assert report.unusable_feeds == ("business", "pairs")
    assert report.bad_line_count == report.bad_lines.count() == 1
    with pytest.raises(BadInputError, match="feed photo is missing"):
        check_files(spark, paths, f"{tmp_path}/quarantine", strict=True)
