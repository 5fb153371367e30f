"""Tests for toxicity scoring. The insults and their obfuscations are synthetic test data."""

import random

import pytest

from ratingflow.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    normalise_texts,
    score_toxicity,
)
from tests.llm.support import (
    LABELS_SCHEMA,
    assert_one_result_per_row,
    documents,
    edge_case_rows,
    prose,
    document_row,
    table,
)

EXPECTED_MATCH_COUNTS = {
    "You idiot.": 1,
    "idiot idiot,idiot": 3,
    "What a 1D10T, such $cum": 2,
    "shut\n  up": 1,
    "The idiotproof scumbled oxymoron": 0,
    "An idiot-proof trash can": 0,
    "Trash can or not, you are trash": 1,
    "pond scum scum": 1,
}


@pytest.mark.parametrize(
    "disguised, plain",
    [
        ("m\N{CYRILLIC SMALL LETTER O}r\N{GREEK SMALL LETTER OMICRON}n", "moron"),
        ("ＳＴＵＰＩＤ", "stupid"),
        ("p47h371c 1053r", "pathetic loser"),
        ("id!ot tr@$h", "idiot trash"),
        ("stu\N{ZERO WIDTH SPACE}pid", "stupid"),
        ("“idiot$$$” — fool!!", "idiot fool"),
    ],
)
def test_obfuscated_text_normalises_like_plain_text(disguised, plain):
    assert normalise_texts([disguised]) == normalise_texts([plain])


def test_matches_whole_words_unless_allowlisted(spark):
    rows = [
        *(
            document_row(doc_id, text)
            for doc_id, text in enumerate(EXPECTED_MATCH_COUNTS)
        ),
        *edge_case_rows(),
    ]
    scored = score_toxicity(documents(spark, rows)).collect()
    assert_one_result_per_row(scored, rows)
    expected = dict(enumerate(EXPECTED_MATCH_COUNTS.values()))
    assert all(row.n_matches == expected.get(row.doc_id, 0) for row in scored)
    assert all(0 < row.score < 0.05 for row in scored if not row.n_matches)


def test_density_is_normalised_by_document_length(spark):
    rows = [
        document_row(word_count, f"{prose(1, word_count)} stupid moron")
        for word_count in (8, 20_000)
    ]
    short, long = sorted(score_toxicity(documents(spark, rows)).collect())
    assert (short.density, long.density) == pytest.approx((1.6 / 40, 1.6 / 20_032))
    assert (
        short.terms == long.terms == ["moron", "stupid"]
        and long.score < 0.1 < 0.9 < short.score
    )


def test_terms_learned_from_labels_are_detected_in_held_out_documents(spark):
    rng = random.Random(0)
    insults = ["grobnak", "snürfel", "quazzock", "blenth"]

    def make_text(doc_id):
        toxic_terms = rng.choices(insults, k=3 if doc_id % 7 == 0 else 0)
        return " ".join([prose(doc_id, 50 + doc_id % 100), *toxic_terms])

    rows = [
        *(document_row(doc_id, make_text(doc_id)) for doc_id in range(450)),
        document_row(500, "gr0bn4k"),
        *edge_case_rows(),
    ]
    labels = [
        (doc_id, None, int(doc_id % 7 == 0))
        for doc_id in (*range(300), 9001, 9002, 9007)
    ]
    docs_df = documents(spark, rows)
    model = fit_toxicity_model(
        docs_df, table(spark, [*labels, (None, 1, 1), (1, 1, None)], LABELS_SCHEMA)
    )
    flagged_ids = {
        row.doc_id
        for row in score_toxicity(docs_df, model).collect()
        if row.score >= 0.7
    }
    assert flagged_ids == {*range(0, 450, 7), 500}


def test_stem_matches_any_suffix_but_exact_terms_and_allowlist_take_precedence(spark):
    model = ToxicityModel(
        {"scum*": 0.5, "scumbag": 1.0, "*": 1.0}, ["pond scum", "scumbl*"]
    )
    rows = [
        document_row(1, "5cummy scumbag, scum"),
        document_row(2, "pond scum on a scumbled discumber"),
    ]
    toxic, benign = sorted(score_toxicity(documents(spark, rows), model).collect())
    assert toxic.terms == ["scum", "scumbag", "scummy"]
    assert (toxic.density, benign.density) == pytest.approx((2 / 33, 0))


def test_learned_stem_matches_unseen_word_forms(spark):
    suffixes = "a en er ig o ung ste um".split()
    rows = [
        document_row(doc_id, f"{prose(doc_id)} grobnak{suffix}")
        for doc_id, suffix in enumerate(suffixes)
    ]
    rows += [
        document_row(doc_id, prose(doc_id)) for doc_id in range(len(suffixes), 100)
    ]
    labels = [(doc_id, None, int(doc_id < len(suffixes))) for doc_id in range(100)]
    model = fit_toxicity_model(
        documents(spark, rows), table(spark, labels, LABELS_SCHEMA)
    )
    test_rows = [
        document_row(1, f"{prose('new', 30)} grobnakheit"),
        document_row(2, f"{prose('new', 30)} grobe"),
    ]
    toxic, benign = sorted(score_toxicity(documents(spark, test_rows), model).collect())
    assert benign.score < 0.1 and toxic.score >= 0.7


def test_empty_input_falls_back_to_default_lexicon(spark):
    empty_df = documents(spark, [])
    default_model = ToxicityModel()
    model = fit_toxicity_model(empty_df, table(spark, [], LABELS_SCHEMA))
    assert (model.intercept, model.slope) == pytest.approx(
        (default_model.intercept, default_model.slope)
    )
    assert (
        len(model.weights) == len(default_model.weights)
        and score_toxicity(empty_df, model).isEmpty()
    )
