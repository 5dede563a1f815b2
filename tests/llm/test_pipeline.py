"""The corpus pipeline on a small table of made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus_words import words


def test_stages_drop_what_they_should(spark, corpus, scratch):
    rng = random.Random(12)
    question = words(rng, 30)
    rows = [(i, words(rng, 60), "s", "en") for i in range(40)]
    rows += [(100 + i, words(rng, 60).replace(" ", "%%% "), "s", "en") for i in range(40)]
    rows += [(200, rows[0][1] + " more", "s", "en"), (201, f"{words(rng, 30)} {question} {words(rng, 30)}", "s", "en"), (202, rows[1][1], "s", "en")]
    docs = corpus(rows)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i, *_ in rows[:80]], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch)
    assert got.columns == [*docs.columns, "token_ids"]
    assert sorted(r.doc_id for r in got.collect()) == list(range(40))
