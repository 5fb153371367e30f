"""Test the predictions CSV format and the writers' overwrite protection."""

import math

import pytest

from ratingflow.sources.outputs import replace_table
from ratingflow.sources.predictions_csv import read_predictions, write_predictions
from tests.support import assert_same_rows

SCHEMA = "user_id string, business_id string, prediction double"
HEADER = "user_id, business_id, prediction"
EDGE_CASE_IDS = [
    "plain",
    "",
    " padded ",
    '"quoted"',
    'in"side',
    "#hash",
    "back\\",
    "\0nul",
    "tab\t",
    "é😀",
]


def read_output_lines(file):
    text = file.read_bytes().decode()
    assert text.endswith("\n")
    header, *lines = text[:-1].split("\n")
    assert header == HEADER
    return lines


def test_part_files_have_header_and_verbatim_ids(spark, tmp_path):
    rows = [(id_, id_, -0.123456789012345) for id_ in EDGE_CASE_IDS]
    invalid_rows = [
        ("a,b", "c", 1.0),
        ("a", "b\n", 1.0),
        ("\r", "b", 1.0),
        ("a", "b", math.nan),
    ]
    predictions_df = spark.createDataFrame(rows + invalid_rows, SCHEMA).repartition(3)
    for _ in range(2):
        write_predictions(predictions_df, str(tmp_path))

    lines = [
        line for file in tmp_path.glob("part-*") for line in read_output_lines(file)
    ]
    assert sorted(lines) == sorted(
        f"{id_},{id_},-0.123456789012345" for id_ in EDGE_CASE_IDS
    )
    assert_same_rows(read_predictions(spark, str(tmp_path)), rows)


def test_scores_round_trip_without_precision_loss(spark, tmp_path):
    scores = [1 / 3, 5e-324, 1.7976931348623157e308, -7.25, 1e-7]
    write_predictions(
        spark.createDataFrame([("u", "b", s) for s in scores], SCHEMA), str(tmp_path)
    )
    actual = read_predictions(spark, str(tmp_path)).collect()
    assert sorted(row.prediction for row in actual) == sorted(scores)


def test_single_file_write_overwrites_target_and_leaves_no_temp_files(spark, tmp_path):
    target = tmp_path / "new" / "predictions.csv"
    for rows, lines in [([("u", "b", 1.5)] * 9, ["u,b,1.5"] * 9), ([], [])]:
        write_predictions(
            spark.createDataFrame(rows, SCHEMA), str(target), single_file=True
        )
        assert read_output_lines(target) == lines
        assert_same_rows(read_predictions(spark, str(target)), rows)
    assert [file for file in target.parent.iterdir() if file.suffix != ".crc"] == [
        target
    ]


def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "business.json"
    unrelated_file.write_text("{}")
    df = spark.createDataFrame([("u", "b", 1.0)], SCHEMA)
    for write in (write_predictions, replace_table):
        for path in (tmp_path, unrelated_file):
            with pytest.raises(FileExistsError):
                write(df, str(path))
    with pytest.raises(IsADirectoryError):
        write_predictions(df, str(tmp_path), single_file=True)
    assert unrelated_file.read_text() == "{}"
