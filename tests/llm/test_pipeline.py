"""The pipeline's filters on rows without an id and on different texts that share one."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.rows import prose


def insulting(seed: int) -> str:
    """Prose with made-up insults at changing places."""
    pick, words = random.Random(seed), prose(seed, 150).split()
    for k in range(0, len(words), 15):
        words[k] = pick.choice(["vilewort", "vileword", "grubling", "grublings"])
    return " ".join(words)


def test_filters_decide_by_row(spark, tmp_path):
    toxic = [insulting(i) for i in range(60)]
    clean = [prose(1000 + i, 60) for i in range(240)]
    item = prose(5000, 30)
    rows = [*enumerate(toxic + clean), (None, prose(6000, 80)), (None, prose(6001, 80)), (7000, prose(6002, 80)), (7000, prose(6003, 80)),
            (None, prose(6000, 80)), (None, insulting(6004)), (None, f"{prose(6005, 80)} {item}")]
    docs = spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(i, int(i < 60)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def kept(stage):
        return sorted(r["text"] for r in stage(spark, docs, str(tmp_path)).collect() if r["doc_id"] is None or r["doc_id"] >= 300)

    # The same rows as a file with clashing columns, and an empty table.
    docs.selectExpr("*", "1 as row_key", "'x' as file", "cast(null as long) as place").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    odd = [text for _, text in rows[300:]]
    assert kept(corpus_pipeline.without_toxic) == sorted(odd[:5] + odd[6:])
    assert kept(corpus_pipeline.without_near_duplicates) == sorted(set(odd))
    assert kept(corpus_pipeline.without_benchmark) == sorted(odd[:6])


def test_stages_from_files_to_sequences(spark, tmp_path):
    """Every document of a small corpus ends up in the sequences, but for a toxic one, a copy and a leaked benchmark item."""
    item, long = prose(5000, 30), prose(7, 30_000)
    texts = [*map(insulting, range(60)), *(prose(1000 + i, 60) for i in range(100)), f"{prose(1, 80)} {item}", prose(1000, 60), "Write to a@b.cd", "", None, long]
    docs = spark.createDataFrame([(i, text, "en", None, len(text or "")) for i, text in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(i, int(i < 60)) for i in range(160)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokens = {r["doc_id"]: r["doc_tokens"] for r in rows}
    assert set(tokens) == {*range(60, 160), 162, 163, 165} and sum(r["length"] for r in rows) == sum(tokens.values())
    assert all(stage(spark, docs.limit(0), str(tmp_path)).count() == 0 for _, stage in corpus_pipeline.STAGES)
