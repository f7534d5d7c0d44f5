"""Corpus operators on many equal rows, made up here."""

import pytest

from propgraph.llm.repeats import remove_repeats, repeated_spans


@pytest.mark.parametrize("doc_id", [None, 7])
def test_equal_rows_give_spans_in_proportion(spark, doc_id):
    text = " ".join(f"word{i}" for i in range(90))
    rows = [(doc_id, text)] * 400 + [(1, "alone " + text[::-1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert repeated_spans(docs).count() <= 2 * len(text)
    got = remove_repeats(docs).select("repeats.removed").collect()
    assert sorted(r.removed for r in got) == [0] + [len(text)] * 400
