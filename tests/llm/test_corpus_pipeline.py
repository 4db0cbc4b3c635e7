"""The whole pipeline over documents made up for the test, with repeated and missing ids."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from loanlens.sources.tables import table_path


def _prose(draw: random.Random, words: int) -> str:
    return " ".join(draw.choice("aeiou") + draw.choice(["st", "nd", "r", "ll", "m"]) + draw.choice(["ing", "a", "er", "o", "ely"]) + draw.choice(["", "n", "s"]) for _ in range(words))


def test_every_stage_keeps_one_row_per_text(spark, tmp_path):
    draw = random.Random(11)
    texts = {name: _prose(draw, 150) for name in ("twin", "unique", "same", "near", "other", "late")}
    changed = texts["near"].split()
    changed[70] = "changed"
    rows = [
        (1, texts["twin"]), (2, texts["twin"]), (1, texts["unique"]), (5, texts["same"]), (5, texts["same"]), (None, texts["twin"]),
        (6, texts["near"]), (6, " ".join(changed)), (None, texts["other"]), (7, texts["late"]), (8, "too short"), (9, None), (9, ""),
    ]
    frame = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    frame.repartition(3).write.parquet(table_path(str(tmp_path), "documents"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(table_path(str(tmp_path), "labels"))
    docs, kept = spark.read.parquet(table_path(str(tmp_path), "documents")), {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = docs
        assert name == "token ids" or docs.columns == before
    count = lambda name: Counter(r.text for r in kept[name].collect())
    assert count("quality rules") == Counter(t for _, t in rows if t and len(t) > 20)
    assert count("exact duplicates") == Counter({t for _, t in rows if t and len(t) > 20})
    near = count("near duplicates")
    assert set(near.values()) == {1} and len(near) == 6 and set(texts.values()) - {texts["near"]} < set(near)
    assert {r.doc_id for r in kept["exact duplicates"].where("text like '%" + texts["twin"][:60] + "%'").collect()} == {2}
    mixed = count("source mix")
    assert set(mixed) <= set(near) and max(mixed.values()) <= 2 and sum(mixed.values()) >= 8
    assert kept["token ids"].count() == sum(mixed.values())
