"""The corpus pipeline on a small made-up table: what each stage removes, and that all the rest is packed."""

import corpus_pipeline


def test_every_kept_document_is_packed_once(spark, scratch):
    words = {"en": "the cat sat on that old mat with three other cats".split(), "fr": "le chat dort sur une vieille table avec deux amis".split()}
    texts = {i: (" ".join(words[lang][(i * k + k * k) % 10] for k in range(40 + i)), lang)
             for i in range(40) for lang in [("en", "fr")[i % 2]]}
    passage = " ".join(f"word{k}" for k in range(60))
    rows = [(i, t, lang) for i, (t, lang) in texts.items()]
    rows += [(50, texts[0][0], "en"), (50, texts[0][0], "en"), (51, None, None), (52, "12 34 !", None)]
    rows += [(60, f"{texts[2][0]} first one\n{passage}", "en"), (61, f"{texts[8][0]} then another text\n{passage}", "en")]
    table = spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t, lang in rows],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    table.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    docs, kept = table, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == table.columns
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert not {51, 52} & set(kept["language"]) and {0, 50, 60, 61} <= set(kept["language"])
    assert passage in kept["line_dedup"][60] and passage not in kept["line_dedup"][61]
    assert 50 not in kept["near_dedup"] and docs.count() == len(kept["near_dedup"])
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in packed} == set(kept["near_dedup"]) and len(packed) == len(kept["near_dedup"])
    ends = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048
