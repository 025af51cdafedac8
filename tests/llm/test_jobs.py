"""The corpus jobs over small tables on disk, against plain Python."""

from __future__ import annotations

import hashlib

from lakeload.llm import jobs


def test_fingerprinted_edits_equal_plain_python(spark, tmp_path):
    texts = {3: "short", 5: None, 8: "", 9: "naïve 🙂 text " * 40, 12: "a longer text than the next " * 90, 20: "naïve 🙂 text " * 40}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.fingerprint_documents(spark, str(tmp_path)).collect()}
    assert sorted(rows) == sorted(texts)
    order = sorted(texts)
    for place, key in enumerate(order):
        own, following = texts[key] or "", texts[order[(place + 1) % len(order)]] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + following[:half]
        assert rows[key].n_chars == len(own)
        assert rows[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[9].fingerprint == rows[20].fingerprint and rows[20].duplicate_of == 9
    assert rows[5].near_next == 1.0 and rows[5].fingerprint == rows[8].fingerprint


def test_fingerprints_of_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.fingerprint_documents(spark, str(tmp_path)).count() == 0
