"""The stages that turn documents into training sequences."""

from __future__ import annotations

import corpus_pipeline


def test_near_copies_when_the_table_is_split_anew(spark, scratch, monkeypatch):
    monkeypatch.setitem(spark.sparkContext.environment, "PYTHONPATH", corpus_pipeline.__file__.rpartition("/")[0])
    rows = [(i, " ".join(f"w{(i % 40) * 100 + k}" for k in range(30))) for i in range(80)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(8).write.parquet(f"{scratch}/docs")
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        kept = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(f"{scratch}/docs"), scratch)
        spark.conf.set(size, "1k")
        assert sorted(r.doc_id for r in kept.collect()) == list(range(40))
    finally:
        spark.conf.set(size, before)


def test_stages(spark, scratch):
    """All stages in turn on made-up documents: clean ones stay, with their other columns."""
    words = lambda n, k: " ".join(f"word{n}x{i}" for i in range(k))
    clean = {i: words(i, 80) for i in range(1, 9)}
    passage = "\n".join(words(50 + i, 6) for i in range(3))
    item = words(99, 12)
    texts = clean | {
        10: None, 11: "", 12: "too short", 13: "spam " * 90,  # rejected by the rules
        20: f"{words(20, 60)}\n{passage}", 21: f"{passage}\n{words(21, 60)}",  # the second loses the passage
        30: clean[3] + " end", 31: f"{words(31, 60)} {item}", 32: words(32, 20_000)}
    rows = [(i, t, "en", "web", len(t or ""), {"k": str(i)}, i) for i, t in texts.items()] + [(1, clean[1], "en", "web", 9, {"k": "1"}, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, tags map<string,string>, row int").repartition(
        4).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        kept = stage(spark, docs, scratch)
        assert kept.schema.simpleString() == docs.schema.simpleString(), name
        assert stage(spark, docs.limit(0), scratch).count() == 0
        kept.write.parquet(f"{scratch}/{k}")
        docs = spark.read.parquet(f"{scratch}/{k}")
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left[0] == sorted([1, *clean, 20, 21, 30, 31, 32])
    assert left[1] == [*clean, 20, 21, 30, 31, 32]
    assert left[2] == [*clean, 20, 21, 31, 32]
    assert left[3] == [*clean, 20, 21, 32]
    by_id = {r.doc_id: r for r in docs.collect()}
    assert by_id[21].text == words(21, 60) and by_id[21].n_chars == len(words(21, 60)) and by_id[21].tags == {"k": "21"}
    assert all(by_id[i].text == texts[i] and by_id[i].row == i for i in (*clean, 20, 32))
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, scratch).collect()
    assert {p.doc_id for p in pieces} == {*by_id} and corpus_pipeline.run(spark, scratch).count() == len(pieces)
