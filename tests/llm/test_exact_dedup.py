"""Groups of equal texts against a plain dictionary, and against the same groups in SQL."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from rollfeat.llm import exact_dedup


def _plain(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    keep = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    return sorted(((i, keep[t or ""], len(groups[t or ""]), i == keep[t or ""]) for i, t in rows), key=str)


def _found(df, **kwargs):
    rows = exact_dedup.equal_text_groups(df, **kwargs).collect()
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows), key=str)


def _odd_rows():
    """Made-up texts: a large group of copies, near misses, empty, null and very long ones, repeated rows."""
    rows = [(i, "the same notice") for i in range(400)] + [(400 + i, f"text {i % 150}") for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, " "), (1003, "a" * 3_000_000), (1004, "a" * 3_000_000), (1005, "a" * 2_999_999 + "b"),
             (1006, "The same notice"), (1007, "the same notice "), (1008, "é"), (1009, "é"), (1010, "once"), (1010, "once"),
             (None, "no id"), (None, "no id"), (None, "the same notice")]
    return rows


def test_groups_equal_a_dictionary(spark):
    rows = _odd_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    extra = docs.withColumns({"digest": F.lit(1), "salt": F.lit(2), "keep_id": F.lit(3), "hot": F.lit(True)})
    assert _found(extra) == _plain(rows)


def test_texts_that_share_a_digest_stay_apart(spark):
    def weak(text, attempt):
        return exact_dedup.text_digest(text, attempt) if attempt else F.encode(F.length(text).cast("string"), "UTF-8")
    rows = [(i, w) for i, w in enumerate(["abc", "abd", "abc", "xyz", "", "long text"] * 50)]
    assert _found(spark.createDataFrame(rows, "doc_id long, text string"), digest=weak) == _plain(rows)


def test_no_rows(spark):
    assert _found(spark.createDataFrame([], "doc_id long, text string")) == []


def test_documents_table(spark, mid_dir):
    found = {tuple(r) for r in exact_dedup.equal_text_groups_job(spark, mid_dir).collect()}
    documents = duckdb.connect()
    documents.execute(f"CREATE VIEW documents AS SELECT * FROM '{mid_dir}/documents.parquet'")
    assert found == set(documents.execute(exact_dedup.EQUAL_TEXT_GROUPS_SQL).fetchall())
