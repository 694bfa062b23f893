"""The corpus pipeline on rows whose ids are missing or shared, and with columns of any name.

All texts are made up for the test.
"""

from __future__ import annotations

import random

import corpus_pipeline


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(5)
    one, two, three = (" ".join(f"w{rng.randrange(900)}" for _ in range(80)) for _ in range(3))
    rows = [(1, one), (1, one), (None, two), (None, two), (None, two + " more"), (4, three), (4, one + " more"),
            (5, ""), (5, ""), (None, None), (None, None), (6, "")]
    kept = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    kept = [tuple(r) for r in kept.collect()]
    assert kept.count((1, one)) == kept.count((4, three)) == 1
    assert sum((text or "").startswith(two) for _, text in kept) == 1
    assert sorted(repr(r) for r in kept if not r[1]) == ["(5, '')", "(6, '')", "(None, None)"]
    assert len(kept) == 6


def test_leaks_without_an_id_go(spark, tmp_path):
    item = " ".join(f"q{i}" for i in range(12))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"see {item}"), (None, "clean text"), (7, item), (7, "clean too")]
    kept = corpus_pipeline.benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == ["clean text", "clean too"]


def test_columns_of_any_name_come_through_every_stage(spark, tmp_path):
    rng = random.Random(9)
    item = " ".join(f"q{i}" for i in range(12))

    def prose(size=90):
        return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(size)) + "."

    good = [prose() for _ in range(12)]
    passage = prose(60)
    texts = good + [good[0], f"{prose()} {item} {prose()}", f"{prose()} {passage}", f"{prose()} {passage}", "short", None]
    names = ("leak", "other", "first", "_row", "n_words", "id")
    rows = [(k, text, "en", "web", len(text or ""), *[f"{name} {k}" for name in names]) for k, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names)
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(12)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    kept = docs
    for _, step in corpus_pipeline.STAGES[:-1]:
        kept = step(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    kept = {r.doc_id: r for r in kept.collect()}
    assert set(kept) == set(range(12)) | {14, 15}
    assert all(r[name] == f"{name} {k}" for k, r in kept.items() for name in names)
    assert passage in kept[14].text and passage not in kept[15].text and kept[15].n_chars == len(kept[15].text)
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in encoded.collect()} == set(kept)
