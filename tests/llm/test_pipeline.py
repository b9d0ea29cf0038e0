from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents, words


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    good = ["\n".join(" ".join(words(100 * i + k, 12)) for k in range(8)) for i in range(60)]
    bad = [" ".join([words(i, 1)[0]] * 80) for i in range(60)]
    docs = documents(spark, [*good, *bad, *ODD_TEXTS, good[0], good[1].replace("\n", " ") + " more"], ["a"] * 80 + ["b"] * (51))
    labels = [(i, int(i < 60), 0) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        found[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert not found["quality"] & set(range(60, 120)) and set(range(60)) <= found["quality"]
    assert 129 not in found["line dedup"] and 130 not in found["near duplicates"]
    assert set(range(60)) <= found["near duplicates"]
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "piece_ids" in result.columns and result.count() > 0
