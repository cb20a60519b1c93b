"""The stages in order over a small corpus with one case for each stage."""

import random

import corpus_pipeline


def test_near_copies_without_distinct_ids(spark, scratch):
    """Repeated rows and near copies without an id leave one row each."""
    texts = [" ".join(f"{name}{i}" for i in range(80)) for name in "ab"]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1] + " end")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r.doc_id or 0 for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, scratch).collect()) == [0, 1]


def test_each_stage_takes_effect(spark, scratch):
    pick = random.Random(1)
    prose = lambda: "\n".join(" ".join(f"word{pick.randrange(3000)}" for _ in range(12)) for _ in range(12))
    passage = " ".join(f"item{i}" for i in range(20))
    texts = [prose() for _ in range(6)]
    near = texts[0].replace("\n", " ") + " end"
    rows = [*texts, near, "too short", texts[1], f"{prose()}\n{passage}\n{prose()}", None]
    docs = spark.createDataFrame([(i, t, "en", "host", len(t or "")) for i, t in enumerate(rows)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(scratch + "/benchmark.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id for r in docs.collect()})
    assert left == [{0, 1, 2, 3, 4, 5, 6, 8, 9}, {0, 1, 2, 3, 4, 5, 6, 9}, {0, 1, 2, 3, 4, 5, 9}, {0, 1, 2, 3, 4, 5, 9}]
    assert docs.where("text like '%item%' or n_chars != length(text)").count() == 0
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).where("n_tokens > 100").collect()} == left[-1]
