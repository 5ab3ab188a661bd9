"""Grades from labels with gaps, and documents whose own columns are named like the results. Texts are made up."""

from eventflow.llm.quality_classifier import select_good, usefulness


def test_a_missing_rating_gives_no_grade(spark):
    labels = spark.createDataFrame([(q, t) for q in (0, 1, None) for t in (0, 1, None)], "quality int, toxic int")
    grades = {(r.quality, r.toxic): r.grade for r in labels.withColumn("grade", usefulness()).collect()}
    assert grades == {(0, 0): 0, (0, 1): 0, (0, None): 0, (1, 0): 2, (1, 1): 1, (1, None): None,
                      (None, 0): None, (None, 1): None, (None, None): None}


def test_own_columns_are_kept(spark):
    texts = [("the river walks over green hills", 1), ("xx !! zz ## qq", 0)] * 30
    docs = spark.createDataFrame([(i, f"{t} {i}", f"mine {i}", i) for i, (t, _) in enumerate(texts)],
                                 "doc_id long, text string, selected string, reaches long")
    labels = spark.createDataFrame([(i, q, 0) for i, (_, q) in enumerate(texts)], "doc_id long, quality int, toxic int")
    kept = select_good(docs, labels)
    assert kept.dtypes == docs.dtypes
    rows = kept.collect()
    assert {r.doc_id for r in rows} == set(range(0, 60, 2))
    assert all(r.selected == f"mine {r.doc_id}" and r.reaches == r.doc_id for r in rows)
