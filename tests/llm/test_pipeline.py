"""The stages of the corpus pipeline on made-up documents whose ids are missing or repeated."""

import pytest

import corpus_pipeline

PLAIN, OTHER, THIRD = (" ".join(f"{w}{i}" for i in range(200)) for w in ("word", "other", "third"))


def _kept(spark, stage, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long").repartition(3)
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    return sorted(map(tuple, found.collect()), key=str)


def test_quality_rules_judge_each_row(spark):
    rows = [(None, PLAIN, 1), (None, "short", 2), (1, PLAIN, 3), (1, "short", 4), (2, None, 5), (3, OTHER, 6), (3, OTHER, 6)]
    assert _kept(spark, corpus_pipeline.quality_rules, rows) == sorted([rows[0], rows[2], rows[5], rows[6]], key=str)


@pytest.mark.parametrize("stage", [corpus_pipeline.exact_copies, corpus_pipeline.near_copies])
def test_one_copy_stays_whatever_its_id(spark, stage):
    # A row repeated whole, a text with and without an id, one id with two texts, and a text without any id.
    rows = [(5, PLAIN, 1), (5, PLAIN, 1), (None, OTHER, 2), (7, OTHER, 3), (9, OTHER, 4), (5, THIRD, 5), (None, THIRD + " " + PLAIN, 6), (None, THIRD + " " + PLAIN, 6)]
    assert _kept(spark, stage, rows) == sorted([rows[0], rows[3], rows[5], rows[6]], key=str)


def test_near_copies_without_ids_are_found(spark):
    rows = [(None, PLAIN, 1), (4, PLAIN + " more", 2), (4, OTHER, 3), (4, OTHER + " more", 3)]
    kept = _kept(spark, corpus_pipeline.near_copies, rows)
    assert len(kept) == 2 and rows[1] in kept


def test_personal_data_is_replaced_whatever_the_columns_are_called(spark):
    # A made-up address; the other columns have names that the stages use inside.
    rows = [(1, "mail me@example.com now", 23, "s", "t", "k"), (None, None, None, None, None, None), (1, "", 0, "s", "t", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string, _text string, key string")
    found = corpus_pipeline.personal_data(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, "mail <EMAIL> now", 16, "s", "t", "k"), *rows[1:]], key=str)
    assert sorted(map(tuple, corpus_pipeline.exact_copies(spark, docs, "").collect()), key=str) == sorted([rows[0], rows[2]], key=str)
