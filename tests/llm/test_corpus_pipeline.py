"""The whole way from documents to packed sequences, on texts made up for the test."""

import random

import corpus_pipeline


def test_documents_are_packed_once_cleaned(spark, tmp_path):
    draw = random.Random(5)
    names = [f"word{i}" for i in range(3000)]
    texts = [" ".join(draw.choices(names, k=120)) for _ in range(20)]
    rows = [(i, t, "ab"[i % 2], "own") for i, t in enumerate(texts)]
    # A copy, a text that only repeats itself, and rows without text or id.
    rows += [(50, texts[0], "a", "own"), (51, "again and " * 100, "b", "own"), (52, None, None, "own"), (None, "", "a", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {r["doc_id"] for r in packed}
    assert found <= set(range(20)) and len(found) > 10
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in packed)
    for before, after in zip(places, places[1:], strict=False):
        assert after[1] == (before[1] + before[2] if before[0] == after[0] else 0)
