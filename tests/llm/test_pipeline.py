"""The corpus pipeline, stage by stage and whole. All texts but the delivered ones are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"


def text(seed, n=80):
    return " ".join(f"word{random.Random(seed * 1000 + i).randrange(5000)}" for i in range(n))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # Id 7 is repeated by two different texts, one of which has a copy; two rows are equal; two have no id.
    texts = [(7, text(1)), (7, text(2)), (3, text(2)), (5, text(3)), (5, text(3)), (None, text(4)), (None, text(4)), (None, text(5))]
    texts += [(8, None), (9, ""), (1, text(2) + " end")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), "extra") for i, t in texts], DOCS)
    got = corpus_pipeline.near_duplicate_stage(spark, docs, "")
    assert got.columns == corpus_pipeline.COLUMNS
    want = [(7, text(1)), (1, text(2) + " end"), (5, text(3)), (None, text(4)), (None, text(5)), (8, None), (9, "")]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.text)) for r in got.collect())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer folder")
def test_the_whole_pipeline_packs_kept_documents_without_gaps(spark, data_root):
    folder = f"{data_root}/sf0.001"
    places = [r.asDict() for r in corpus_pipeline.run(spark, folder).collect()]
    delivered = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    kept = {p["doc_id"] for p in places}
    assert kept <= delivered and len(kept) > len(delivered) / 2
    ends, lengths = {}, {}
    for p in sorted(places, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(ends.values()) <= 4096
    for p in sorted(places, key=lambda p: (p["doc_id"], p["piece"])):
        assert p["start"] == lengths.get(p["doc_id"], 0)
        lengths[p["doc_id"]] = p["start"] + p["length"]
