"""All stages of the training corpus on a small one made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from blotter.llm.byte_tokens import encoding, rank_file

#: Invented insults.
HARSH = ["grobnik", "sluffer", "vermuk"]


def test_each_stage_does_its_part(spark, tmp_path):
    draw = random.Random(9)
    words = [f"{a}{b}" for a in ("stone", "river", "lamp", "field", "cloud", "bread") for b in range(50)]
    texts = {i: " ".join(draw.choices(words, k=60)) for i in range(400)}
    toxic = set(range(0, 400, 5))
    for i in toxic:
        texts[i] += " " + " ".join(draw.sample(HARSH, 2))
    copies = {1000: texts[1], 1001: texts[1], 1002: texts[2]}
    near = {2000 + i: texts[i] + " once more" for i in (3, 4)}
    odd = {3000: None, 3001: "", 3002: "one"}
    rows = [(i, t, "small" if i % 10 == 1 else "big", i) for i, t in (texts | copies | near | odd).items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i in toxic)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    kept, ids = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        ids.append(sorted(r["doc_id"] for r in kept.select("doc_id").collect()))
    clean = set(texts | copies | near | odd) - toxic
    assert ids[0] == sorted(clean)
    # Of equal texts the largest id stays, of near copies the least.
    clean -= {1, 1000, 2, 3000}
    assert ids[1] == sorted(clean)
    clean -= {2003, 2004}
    assert ids[2] == sorted(clean)
    assert set(ids[3]) == clean and max(map(ids[3].count, clean)) == 2

    coder = encoding(rank_file())
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        text = dict((r[0], r[1]) for r in rows)[row["doc_id"]] or ""
        assert row["token_ids"] == coder.encode(text) and row["n_tokens"] == len(row["token_ids"])


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.count() == 0
