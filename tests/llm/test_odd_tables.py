"""Every operator gives the same rows whatever other columns a table has, and takes empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scorelens.llm import exact_dedup, fingerprints, html_text, line_dedup, mixing, ngram_join, quality, repeats, toxicity
from scorelens.llm.jobs import quality_scores, toxicity_scores
from scorelens.llm.labels import fold
from tests.llm.rows import ODD_TEXTS, documents, words

CLASHING = (
    "n_chunks n_removed copy copies mix_id mix_size size taken target shard start end words n first_id set_id part mark removed "
    "score predicted held_out quality toxic label recipe keep_id anchor block runs spans component node a b html_text n_chars2"
).split()

OPERATORS = {
    "equal texts": exact_dedup.equal_texts,
    "fingerprints": fingerprints.fingerprint_edits,
    "line dedup": line_dedup.remove_repeated_passages,
    "mix": mixing.mix_sources,
    "mixed documents": mixing.mixed_documents,
    "near duplicates": ngram_join.near_duplicate_groups,
    "one of each group": ngram_join.keep_one_of_each_group,
    "repeats": repeats.remove_repeats,
}


def _texts():
    long = "\n".join(" ".join(words(i, 12)) for i in range(12))
    return [*ODD_TEXTS, long, long, long + "\nmore words here", *[" ".join(words(i, 40)) for i in range(12)]]


def _rows(df, columns):
    return sorted(map(repr, df.select(columns).collect()))


@pytest.mark.parametrize("name", OPERATORS)
def test_other_columns_change_nothing(spark, name):
    docs = documents(spark, _texts())
    plain = OPERATORS[name](docs)
    clashing = OPERATORS[name](docs.withColumns({c: F.lit("x") for c in CLASHING}))
    assert _rows(clashing, plain.columns) == _rows(plain, plain.columns)
    empty = OPERATORS[name](docs.limit(0))
    assert empty.columns == plain.columns and empty.collect() == []


def _labelled(spark):
    good = [" ".join(words(i, 60)) for i in range(30)]
    bad = [" ".join([words(i, 1)[0]] * 60) for i in range(30)]
    docs = documents(spark, [*good, *bad])
    return docs, spark.createDataFrame([(i, int(i < 30), int(i >= 30)) for i in range(60)], "doc_id long, quality int, toxic int")


def test_scores_of_clashing_and_empty_tables(spark):
    docs, labels = _labelled(spark)
    extra = docs.withColumns({c: F.lit("x") for c in CLASHING if c not in ("score", "predicted")})
    for fit, score in ((quality.fit_quality, quality.score_quality), (toxicity.fit_toxicity, toxicity.score_toxicity)):
        model = fit(docs, labels)
        columns = ["doc_id", "score", "predicted"]
        assert _rows(score(extra, fit(extra, labels)), columns) == _rows(score(docs, model), columns)
        assert score(docs.limit(0), model).collect() == []
        assert score(docs, fit(docs, labels.limit(0))).count() == 60


def test_held_out_labels_change_no_score(spark, tmp_path):
    docs, labels = _labelled(spark)
    for job, folds, held_out, label in ((quality_scores, 5, 0, "quality"), (toxicity_scores, 4, 2, "toxic")):
        rows = []
        for turned in (False, True):
            folder = f"{tmp_path}/{label}-{turned}"
            flipped = F.when(fold(F.col("doc_id"), folds) == held_out, 1 - F.col(label)).otherwise(F.col(label)) if turned else F.col(label)
            docs.write.parquet(f"{folder}/documents.parquet")
            labels.withColumn(label, flipped.cast("int")).write.parquet(f"{folder}/labels.parquet")
            rows.append(sorted(map(tuple, job(spark, folder).collect())))
        assert rows[0] == rows[1] and {r[1] for r in rows[0]} == {True, False}
        assert all(r[3] == int(r[2] >= 0.3) for r in rows[0])


def test_pages_and_pipeline_take_empty_tables(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.extract_main_text(pages).collect() == []
    docs, labels = _labelled(spark)
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_stages_keep_clashing_columns(spark, tmp_path):
    docs, labels = _labelled(spark)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = docs.withColumns({c: F.lit("x") for c in ("n_chunks", "n_removed", "copy", "copies", "mix_id", "mix_size", "score", "predicted")})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns
        assert {tuple(r)[5:] for r in left.collect()} <= {("x",) * 8}
        docs = left
