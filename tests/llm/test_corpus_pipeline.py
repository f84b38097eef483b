"""The whole pipeline on documents made up for the test, with odd texts and columns named like what operators add."""

import os
import random

import pytest

import corpus_pipeline

NAMES = ["id", "_id", "_key", "_copy", "_text_key", "text_key", "good_enough", "open", "kept", "row", "a.b", "label", "n_chars"]


def _text(seed, n=120):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefghijklmnop", k=rnd.randint(2, 8))) for _ in range(n))


def _tables(spark, folder, rows):
    schema = "doc_id long, text string, " + ", ".join(f"`{n}` {'long' if n == 'n_chars' else 'string'}" for n in NAMES)
    values = [(i, t, *(len(t or "") if n == "n_chars" else n for n in NAMES)) for i, t in rows]
    spark.createDataFrame(values, schema).write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(i, int(not (t or "").isupper()), 0) for i, t in rows if i is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    benchmark = spark.createDataFrame([(1, _text(7000, 30))], "item_id long, text string")
    benchmark.write.parquet(os.path.join(folder, "benchmark.parquet"))


@pytest.fixture
def folder(tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return str(tmp_path)


def test_stages_keep_every_column_and_drop_what_they_should(spark, folder):
    rows = [(i, _text(i)) for i in range(40)] + [(100 + i, "!! ".join(_text(100 + i).split()).upper()) for i in range(40)]
    rows += [(50, _text(3) + " end"), (51, _text(5000) + " " + _text(7000, 30)), (60, None), (61, ""), (None, _text(61)), (3, _text(3))]
    _tables(spark, folder, rows)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        path = os.path.join(folder, name)
        out.write.parquet(path)
        docs = spark.read.parquet(path)
    kept = docs.collect()
    assert all(r[n] == n for r in kept for n in NAMES if n != "n_chars")
    assert all(r.n_chars == len(r.text) for r in kept)
    ids = [r.doc_id for r in kept]
    assert sorted(i for i in ids if i is not None and i < 60) == list(range(40)) and not any(i and i >= 100 for i in ids)


def test_no_documents_give_no_tokens(spark, folder):
    _tables(spark, folder, [])
    assert corpus_pipeline.run(spark, folder).count() == 0
