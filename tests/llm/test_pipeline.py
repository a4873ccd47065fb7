"""The pipeline on made-up documents: each stage drops what it should, and all that is left is packed."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(1)
    line = lambda: " ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrst')}" for _ in range(15)).capitalize() + "."
    good = ["\n".join(line() for _ in range(6)) for _ in range(60)]
    # Made up to look like noise.
    bad = ["\n".join(line().replace(" ", "### ").upper() for _ in range(6)) for _ in range(40)]
    texts = good + bad + [good[0], good[1] + " end", "too short", None, ""]
    rows = [(i, t, "en", f"s{i % 5}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(100)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        sizes.append(docs.count())
    assert sizes == [102, 62, 60]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(60))
