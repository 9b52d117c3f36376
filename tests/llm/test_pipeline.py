"""The corpus pipeline on a small made-up corpus, stage by stage."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch):
    rng = random.Random(1)
    words = {"aa": "kato milu sareno tiko palume".split(), "bb": "strugh welcht brandt fjorm klentz".split()}  # made-up languages
    text = lambda lang, n=40: " ".join("".join(rng.choices(words[lang], k=2)) for _ in range(n))
    item = "a train leaves at 9 with 120 people and 9 dogs on board , how many remain"
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    rows += [(100, rows[3][1], None), (101, "12 34 !", "aa"), (102, None, None), (103, text("aa") + " " + item, "aa")]
    long = text("bb", 3000)
    rows += [(104, long, None), (105, long + " strugh", "bb")]
    docs = spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept, sizes = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
        sizes.append({r.doc_id for r in kept.select("doc_id").collect()})
    everything = {i for i, *_ in rows}
    assert sizes == [everything - {101, 102}, everything - {100, 101, 102}, everything - {100, 101, 102, 105}, everything - {100, 101, 102, 103, 105}]
    found = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in found} == sizes[-1]
    assert all(r.decoded == r.text and r.n_tokens == len(r.token_ids) and r.lang in ("aa", "bb") for r in found)
