"""Stages of the corpus pipeline on unusual tables."""

import pytest

from corpus_pipeline import STAGES, drop_benchmark_leaks, drop_exact_copies, drop_near_copies, identify_language, run

DOCS = "doc_id long, text string, lang string, _chosen string"
PROSE = " ".join(f"word{k} of" for k in range(60))
ITEM = "which of these seven planets is the largest one"


@pytest.fixture
def stored(spark, tmp_path):
    """Write rows as the documents of a folder of tables, and return the folder."""

    def write(rows):
        spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write


def test_texts_stay_where_no_row_names_a_language(spark):
    rows = [(k, f"text number {k}", None) for k in range(20)] + [(20, None, None), (21, "", None), (22, "12 + 3", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(20))


def test_one_row_of_each_group_stays(spark, stored):
    rows = [(1, "same", "en", "x")] * 3 + [(None, "Same", "en", "x"), (None, "other", None, None), (None, "other", "fr", "y"), (1, "third", "en", "x")]
    rows += [(5, None, None, None), (6, "", None, None)]
    docs = spark.read.parquet(f"{stored(rows)}/documents.parquet")
    kept = drop_exact_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text or "").lower() for r in kept.collect()) == ["", "other", "same", "third"]


def test_one_near_copy_stays(spark, stored):
    rows = [(i, PROSE + tail, "en", "x") for i, tail in [(1, ""), (1, " end"), (None, " tail"), (None, "")]] + [(None, "something else entirely here", "en", "x")]
    docs = spark.read.parquet(f"{stored(rows)}/documents.parquet")
    kept = [r.text for r in drop_near_copies(spark, docs, "").collect()]
    assert len(kept) == 2 and "something else entirely here" in kept


def test_all_stages(spark, stored):
    rows = [(i, f"{PROSE[i * 9:]} number{i} {' '.join(str(k * i) for k in range(40))} end", "en", "x") for i in range(8)]
    rows += [rows[3], (20, f"Quoted: {ITEM}.", "en", "x"), (21, None, "en", "x"), (None, "!!", "en", "x")]
    folder = stored(rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = drop_benchmark_leaks(spark, docs, folder)
    assert clean.columns == docs.columns and clean.count() == len(rows) - 1
    tokens = run(spark, folder).collect()
    assert sorted(r.doc_id for r in tokens) == list(range(8)) and all(r.exact for r in tokens)


def test_no_documents(spark, stored):
    folder = stored([])
    assert run(spark, folder).collect() == [] and len(STAGES) == 5
