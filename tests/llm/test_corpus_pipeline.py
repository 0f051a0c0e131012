"""The corpus pipeline from documents to mix, on made-up rows without or with repeated doc_ids."""

import collections

import corpus_pipeline
from whorl.llm.mixing import mix_sources


def test_mix_keeps_rows_without_or_with_repeated_ids(spark):
    ids = [None if k % 4 == 0 else k // 2 for k in range(200)]
    rows = [(i, f"row{k} " + "w " * (k * 37 % 90), "en", f"s{k % 3}") for k, i in enumerate(ids)] + [(None, None, "en", None), (None, "", "en", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == [*docs.columns, "copies"]
    got = mixed.collect()
    taken = collections.Counter()
    for r in got:
        taken[r.source] += r.copies * len((r.text or "").split())
    assert len({(r.doc_id, r.text, r.source) for r in got}) == len(got) and {(None, None), (None, "")} <= {(r.doc_id, r.text) for r in got}
    targets = {r.source: (r.target, r.source_size) for r in mix_sources(docs).collect()}
    assert all(abs(taken[s] - target) <= 0.02 * size for s, (target, size) in targets.items())


def test_all_stages_keep_rows_without_ids(spark, tmp_path):
    line = lambda k: " ".join(f"word{(k * 7919 + j * 104729) % 5003}" for j in range(60))
    rows = [(None if k % 2 else k, line(k), "en", "s") for k in range(80)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "not in any document")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # One source with a target of 1.5 times its words takes every row of equal size once or twice.
    assert {r.text for r in got if r.doc_id is None} == {t for i, t, *_ in rows if i is None}
