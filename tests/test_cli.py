"""CLI tests on a dataset small enough to compute the expected results by hand."""

import json
import math

import pytest

from ratingflow.cli import main
from ratingflow.models.boosted_trees import RatingModel
from tests.support import assert_same_rows

VOTES = {"useful": 5, "funny": 2, "cool": 1}
FEEDS = {
    "business.json": [
        {
            "business_id": "b1",
            "stars": 4.5,
            "review_count": 10,
            "is_open": 1,
            "attributes": {
                "wifi": "free",
                "parking": {"lot": True, "kerb": False},
                "noise": None,
            },
            "categories": "Pizza, Bars,",
        },
        {
            "business_id": "b2",
            "stars": 2.5,
            "review_count": 4,
            "is_open": 0,
            "categories": None,
        },
    ],
    "user.json": [
        {"user_id": "u1", "review_count": 20, "average_stars": 4.0, "fans": 3, **VOTES}
        | {
            "compliment_hot": 2,
            "compliments": 4,
            "x_compliment": 9,
            "friends": "u2, u3,u4",
        },
        {
            "user_id": "u2",
            "review_count": 2,
            "average_stars": 2.5,
            "fans": 0,
            "friends": "None",
        },
    ],
    "photo.json": [{"business_id": "b1"}, {"business_id": "b1"}, {"business_id": "b9"}],
    "tip.json": [
        *[{"business_id": "b1", "user_id": "u1"}] * 2,
        {"business_id": "b2", "user_id": "u1"},
        {"business_id": "b9", "user_id": "u9"},
    ],
    "checkin.json": [
        {"business_id": "b1", "time": {"Mon-9": 2, "Fri-20": 3}},
        {"business_id": "b1", "time": {"Sat-12": 4}},
        {"business_id": "b2", "time": {}},
    ],
}
EXPECTED_FEATURES = {
    "b1": (4.5, 10, 1, 3, 3, 2, 9, 2),
    "b2": (2.5, 4, 0, 0, 0, 0, 0, 1),
    "b9": (3.5, 0, *[None] * 6),
    "u1": (20, 4.0, 3, 8, 6, 2, 3),
    "u2": (2, 2.5, 0, None, 0, 1, 0),
    "u9": (0, 3.25, *[None] * 5),
}
RATINGS = [("u1", "b1", 5.0), ("u1", "b2", 1.0), ("u2", "b9", 4.0), ("u9", "b1", 2.0)]
PAIRS = [("u2", "b2", 1.0), ("u2", "b2", 3.5), ("u9", "b9", None)]
# Four ratings are too few to split on, so without subsampling the model predicts their mean of 3.
TINY_MODEL_ARGS = ["--set", "tree_count=2", "--set", "row_fraction=1"]


@pytest.fixture
def data(spark, tmp_path):
    """Write the input files and return the paths of the data directory and the pairs file."""
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    for name, records in FEEDS.items():
        (data_dir / name).write_text(
            "".join(json.dumps(record) + "\n" for record in records)
        )
    for file, rows in (
        (data_dir / "site_train.csv", RATINGS),
        (tmp_path / "asked.txt", PAIRS),
    ):
        lines = [",".join(str(field) for field in row if field) for row in rows]
        file.write_text("\n".join(["user_id,business_id,stars", *lines]))
    return [str(data_dir), str(tmp_path / "asked.txt")]


def test_features(spark, data, tmp_path):
    assert main(["features", *data, f"{tmp_path}/out", "--strict"]) == 0
    for table, rows in (("training", RATINGS), ("scoring", PAIRS)):
        expected = [
            (*row, *EXPECTED_FEATURES[row[1]], *EXPECTED_FEATURES[row[0]])
            for row in rows
        ]
        assert_same_rows(spark.read.parquet(f"{tmp_path}/out/{table}"), expected)


def test_pairs_file_is_excluded_from_training_regardless_of_name(spark, data, tmp_path):
    pairs_path = tmp_path / "data" / "train_holdout.csv"
    header = "\N{BYTE ORDER MARK}user_id,business_id,stars"
    pairs_path.write_text(f"{header}\nu2,b2,1\n{header}\nu2,b1,2\n", encoding="utf-8")
    assert (
        main(["features", data[0], str(pairs_path), f"{tmp_path}/out", "--strict"]) == 0
    )
    for table, rows in (
        ("training", RATINGS),
        ("scoring", [("u2", "b2", 1.0), ("u2", "b1", 2.0)]),
    ):
        actual_df = spark.read.parquet(f"{tmp_path}/out/{table}")
        assert_same_rows(actual_df.select("user_id", "business_id", "stars"), rows)


def test_explicit_feed_path_ignores_sibling_files(spark, data, tmp_path):
    data_dir = tmp_path / "data"
    (data_dir / "user[1].json").write_text((data_dir / "user.json").read_text())
    assert (
        main(
            [
                "ingest",
                *data,
                f"{tmp_path}/out",
                "--feed",
                f"user={data_dir}/user[1].json",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out/user").count() == 2


@pytest.mark.parametrize(
    "training, complaint",
    [("asked.txt", "is both"), ("", "lies within"), ("absent", "is missing")],
)
def test_feed_paths_must_exist_and_not_overlap(
    data, tmp_path, capsys, training, complaint
):
    assert (
        main(
            [
                "features",
                *data,
                f"{tmp_path}/out",
                f"--feed=train={tmp_path / training}",
            ]
        )
        == 1
    )
    assert complaint in capsys.readouterr().err


def test_audit(spark, data, tmp_path):
    feed_paths = {name.removesuffix(".json"): f"{data[0]}/{name}" for name in FEEDS}
    feed_paths |= {"train": f"{data[0]}/site_train.csv", "pairs": data[1]}
    options = [f"--feed={feed}={path}" for feed, path in feed_paths.items()]
    assert main(["audit", f"{tmp_path}/out", *options]) == 0
    counts = {
        row.feed: row[2:] for row in spark.read.parquet(f"{tmp_path}/out").collect()
    }
    assert len(counts) == 7
    assert counts["train"] == (4, 0, 2, 0, 4) and counts["tip"] == (4, 0, 1, 0, 0)


def test_ingest(spark, data, tmp_path):
    assert main(["ingest", *data, f"{tmp_path}/out"]) == 0
    counts = {
        path.name: spark.read.parquet(str(path)).count()
        for path in tmp_path.glob("out/*")
    }
    assert counts.pop("quarantine") == 0
    assert counts == dict(
        train=4, pairs=3, business=2, user=2, photo=3, tip=4, checkin=3
    )


def test_predict(data, tmp_path, capsys):
    output = tmp_path / "predictions.csv"
    assert main(["predict", *data, str(output), "--single-file", *TINY_MODEL_ARGS]) == 0
    header, *lines = output.read_text().splitlines()
    assert header == "user_id, business_id, prediction"
    assert sorted(lines) == ["u2,b2,3.0", "u2,b2,3.0", "u9,b9,3.0"]
    report = capsys.readouterr().out
    assert "tree_count=2, max_depth=20" in report and "Elapsed" in report


def test_train_then_score(spark, data, tmp_path):
    model_dir = f"{tmp_path}/model"
    output = tmp_path / "predictions.csv"
    assert (
        main(
            [
                "train",
                data[0],
                model_dir,
                "--preset",
                "quick",
                "--set",
                "min_leaf_rows=1",
            ]
        )
        == 0
    )
    assert RatingModel.load(spark, model_dir).settings.min_leaf_rows == 1
    assert main(["score", model_dir, *data, str(output), "--single-file"]) == 0
    scores = [float(line.split(",")[2]) for line in output.read_text().splitlines()[1:]]
    assert len(scores) == len(PAIRS) and all(map(math.isfinite, scores))


def test_validate(data, tmp_path, capsys):
    assert main(["validate", *data, f"{tmp_path}/bad", *TINY_MODEL_ARGS]) == 0
    table = [
        line.split("|")[2:-1]
        for line in capsys.readouterr().out.splitlines()
        if ">=" in line
    ]
    rmse = math.sqrt((2**2 + 0.5**2) / 2)
    expected = [[count, 2, rmse, rmse] for count in (1, 0, 1, 0, 0)]
    assert [list(map(float, cells)) for cells in table] == expected


def test_malformed_line_fails_only_in_strict_mode(data, tmp_path, capsys):
    (tmp_path / "data" / "photo-2.json").write_text("made-up broken line\n")
    assert main(["check", *data, f"{tmp_path}/bad"]) == 0
    assert "1 bad lines" in capsys.readouterr().out
    assert main(["check", *data, f"{tmp_path}/bad", "--strict"]) == 1
    assert main(["predict", *data, f"{tmp_path}/out", "--strict"]) == 1
    assert not (tmp_path / "out").exists()


def test_missing_feed_fails_even_without_strict_mode(data, tmp_path, capsys):
    assert main(["predict", data[0], f"{tmp_path}/absent.csv", f"{tmp_path}/out"]) == 1
    assert "feed pairs is missing" in capsys.readouterr().err


def test_run_and_jobs(spark, small_tables, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "error_distribution: How many" in capsys.readouterr().out
    assert main(["run", "error_distribution", small_tables, str(tmp_path)]) == 0
    assert spark.read.parquet(str(tmp_path)).count() == 5


@pytest.mark.parametrize(
    "job, options",
    [
        ("no_such_job", []),
        ("error_distribution", ["--preset", "quick"]),
    ],
)
def test_run_rejects_invalid_arguments(spark, small_tables, tmp_path, job, options):
    assert main(["run", job, small_tables, str(tmp_path), *options]) == 2
