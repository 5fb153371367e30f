"""Helpers for building small test corpora. All text in this directory is synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratingflow.llm.corpus import WORD_PATTERN
from ratingflow.workspace import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
ITEMS_SCHEMA = "item_id long, text string"
SYLLABLES = "ba de fi go ku ma ne po ra su ta vé wo zu".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size shard slot score held_out doc_key document node row_key label hash window kept words "
    "_range weight target count"
).split()


def prose(seed, num_words=60):
    """Generate sentences of random pseudo-words. Different seeds share no long n-grams."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[i : i + 7]).capitalize() + "." for i in range(0, num_words, 7)
    )
    return " ".join(sentences)


def document_row(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def edge_case_rows():
    """Return rows with nulls in each column, blank and very long text, and duplicate rows/IDs."""
    return [
        document_row(9001, None, None, None),
        document_row(9002, ""),
        document_row(9003, " \t\n\x0b\x0c\r "),
        document_row(9004, "One"),
        document_row(
            9005,
            "Ünï côdé 😀 ΣΑΣ İ\N{NO-BREAK SPACE}joined \x00 nul\n\nline\nline\n line",
        ),
        document_row(9006, prose("long", 230_000), source=None),
        *[document_row(9007, prose("repeated"))] * 3,
        document_row(9008, prose("reused once")),
        document_row(9008, prose("reused twice"), lang=None),
        document_row(None, prose("no id")),
        document_row(-(2**63), prose("least id")),
    ]


def table(spark, rows, schema_ddl):
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, values, strict=True)) for values in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark, rows, num_partitions=3):
    """Build a documents DataFrame with extra columns that collide with internal column names."""
    df = materialize(table(spark, rows, DOCUMENTS_SCHEMA).coalesce(num_partitions))
    return df.selectExpr("*", *(f"'x' AS {name}" for name in CONFLICTING_COLUMNS))


def tokenize(text):
    return re.findall(WORD_PATTERN, text or "")


def assert_one_result_per_row(results, rows):
    assert Counter(result.doc_id for result in results) == Counter(
        row[0] for row in rows
    )
