"""Stages of the corpus pipeline on rows with null and repeated ids.  All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline


def made_up_text(seed):
    pick = random.Random(seed)
    return " ".join(pick.choice("bdfgklmnprst") + pick.choice("aeiou") + str(pick.randrange(1000)) for _ in range(80))


@pytest.fixture(scope="module")
def rows():
    a, b, c, d, e = map(made_up_text, range(5))
    return [(1, a), (1, a), (None, b), (None, b), (None, c), (7, c + " end"), (5, c), (3, d), (3, e), (2, d), (None, "")]


def test_one_row_of_each_group_stays(spark, rows):
    a, b, c, d, e = map(made_up_text, range(5))
    docs = spark.createDataFrame([(*x, "en") for x in rows], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    expected = {(1, a), (None, b), (5, c), (2, d), (3, e), (None, "")}
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_the_pipeline_keeps_texts_of_repeated_rows_and_null_ids(spark, rows, scratch):
    docs = spark.createDataFrame([(*x, "en", "web", len(x[1])) for x in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
    assert {r.text for r in docs.collect()} == set(map(made_up_text, range(5)))
    assert corpus_pipeline.run(spark, scratch).count() > 0
