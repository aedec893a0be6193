"""The corpus pipeline, stage by stage, on made-up documents with one case for each decision."""

from __future__ import annotations

import random

import corpus_pipeline

EN = "the house and the garden were quiet while people walked along river street with their friends in evening light".split()
DE = "das haus und der garten waren still und die leute gingen mit ihren freunden am fluss entlang durch abendliche stille".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_decides(spark, scratch):
    rng = random.Random(3)
    text = lambda words, n=80: " ".join(rng.choice(words) for _ in range(n))
    item = text(EN, 40)
    docs = [(i, text(EN if i % 2 else DE), "en" if i % 2 else "de", f"s{i % 2}") for i in range(40)]
    docs += [(100, text(DE), None, "s0"), (101, "12 34 ?!", "en", "s0"), (102, None, "en", "s0"), (103, docs[5][1], "en", "s1"),
             (104, f"{text(EN)} {item} {text(EN)}", "en", "s1"),
             (105, f"{text(EN)} password: made0up1secret2 {text(EN)}", "en", "s1")]      # not a real password
    rows = [(i, t, lang, source, len(t or "")) for i, t, lang, source in docs]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    left, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        left = corpus_pipeline.stored(stage(spark, left, scratch), name.replace(" ", "-"))
        kept.append({r.doc_id: r for r in left.collect()})
        if len(kept) < 5:
            assert left.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    language, near, clean, redacted, mixed = kept
    every = {i for i, *_ in docs}
    assert set(language) == every - {101, 102} and language[100].lang == "de"
    assert set(near) == set(language) - {103}
    assert set(clean) == set(near) - {104}
    assert set(redacted) == set(clean)
    assert "made0up1secret2" not in redacted[105].text and redacted[105].n_chars == len(redacted[105].text)
    assert all(redacted[i].text == clean[i].text for i in clean if i != 105)
    assert mixed and set(mixed) <= set(redacted)
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == set(mixed)
