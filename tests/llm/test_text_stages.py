"""Quality statistics, source mixing and byte-pair encoding against plain versions, over made-up texts."""

from __future__ import annotations

import base64
import os
import random
import re
import struct

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanlens.llm.byte_pair_encoding import encoded
from loanlens.llm.quality_rules import good_documents, prose_limits, quality_statistics, text_statistics
from loanlens.llm.queries import run_source_mix
from loanlens.llm.source_mixing import deal_blocks, mixed_documents, mixing_plan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_words(words: list[str]) -> int:
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    return len({j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 8)})


def test_quality_statistics_match_the_rules(spark):
    draw = random.Random(3)
    plain = [" ".join(draw.choices([f"wörd{i}" for i in range(900)], k=n)) for n in (5, 19, 20, 300)]
    noise = " ".join(draw.randbytes(40).hex() for _ in range(200))
    texts = [None, "", *plain, plain[3] + "\n" + plain[3], "a b c d e f g h\n\n \na b c d e f g h i # $ %", "x " * 90, noise, "漢\x85字\xa0é " * 9]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    got = {r.doc_id: r for r in quality_statistics(docs).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        repeats = repeated_words(words)
        failed = len(words) < 20 or 100 * repeats > 30 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeats, failed)
        assert tuple(got[i])[1:7] == want
        assert not (failed and got[i].kept)
    assert got[5].kept and not got[6].kept and not got[texts.index(noise)].kept
    kept = good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}
    assert quality_statistics(docs.limit(0)).count() == good_documents(docs.limit(0)).count() == 0


def test_compression_bands_reject_what_the_base_rules_miss(spark):
    # Made up: runs never repeat eight words, yet the text is one phrase with a counter.
    counted = " ".join(f"value of item number {i}" for i in range(4000))
    row = quality_statistics(spark.createDataFrame([(1, counted)], "doc_id long, text string")).first()
    assert not row.base_failed and row.compression > 6 and not row.kept


def test_prose_limits_follow_all_good_documents(spark):
    draw = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(draw.choices(words[: draw.choice((60, 400))], k=draw.randint(25, 200))) for _ in range(7000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(7000)] + [(1, 1), (None, 1)], "doc_id long, quality int")
    good = [text for i, text in enumerate(texts) if i % 10 and not text_statistics(text)[5]]
    lengths, ratios = np.log2([len(text) for text in good]), np.array([round(text_statistics(text)[6], 4) for text in good])
    groups = [rows for n in range(20) if len(rows := np.flatnonzero(np.floor(lengths) == n)) >= 15]
    at, middle = (np.array([np.median(values[rows]) for rows in groups]) for values in (lengths, ratios))
    inside = (lengths >= at[0]) & (lengths <= at[-1])
    slack = np.quantile(np.round(ratios - np.interp(lengths, at, middle), 4)[inside], 0.995)
    limits = prose_limits(docs, labels)
    assert limits.lengths == pytest.approx(at, abs=1e-12) and limits.ratios == pytest.approx(middle + slack, abs=1e-9)
    assert prose_limits(docs, labels.limit(100)) is None


def test_encoded_noise_goes_and_prose_of_its_length_stays(spark):
    draw = random.Random(7)
    # Made up: random bytes as base64 and hexadecimal text, cut into words.
    coded = {"base64": base64.b64encode(draw.randbytes(40_000)).decode(), "hex": draw.randbytes(40_000).hex()}
    noise = {kind: " ".join(text[i : i + 12] for i in range(0, len(text), 12)) for kind, text in coded.items()}
    # The introduction of the GNU General Public License, as ordinary prose.
    prose = (
        "The licenses for most software and other practical works are designed to take away your freedom to share and change the works. "
        "By contrast, the General Public License is intended to guarantee your freedom to share and change all versions of a program, "
        "to make sure it remains free software for all its users. When we speak of free software, we are referring to freedom, not price. "
        "Our licenses are designed to make sure that you have the freedom to distribute copies of free software (and charge for them if "
        "you wish), that you receive source code or can get it if you want it, that you can change the software or use pieces of it in new "
        "free programs, and that you know you can do these things. To protect your rights, we need to prevent others from denying you these "
        "rights or asking you to surrender the rights. Therefore, you have certain responsibilities if you distribute copies of the software, "
        "or if you modify it: responsibilities to respect the freedom of others."
    )
    lengths = (300, 500, 866, 1024, 2166, 4096, 5000, 40_000)
    rows = [(f"{kind} {n}", text[:n], False) for kind, text in noise.items() for n in lengths]
    rows += [(f"prose {n}", prose[:n], True) for n in (150, 300, 500, 866)]
    got = quality_statistics(spark.createDataFrame(rows, "doc_id string, text string, wanted boolean")).collect()
    assert {r.doc_id: r.kept for r in got} == {name: wanted for name, _, wanted in rows}


def test_clean_texts_stay_whatever_is_left_for_their_last_chunk(spark):
    draw = random.Random(5)
    prose = " ".join(draw.choices([a + b for a in ("re", "un", "inter", "over") for b in ("stand", "view", "act", "look", "turn", "call")], k=3000))
    lengths = [4096 * n + rest for n in (1, 2, 3) for rest in (-1, 0, 1, 7, 20, 21, 300, 1023, 1024, 1025)]
    docs = spark.createDataFrame([(n, prose[:n]) for n in lengths], "doc_id long, text string")
    assert {r.doc_id for r in quality_statistics(docs).collect() if r.kept} == set(lengths)


def targets_by_resharing(sizes: list[int]) -> list[float]:
    weights = [(3, 1, 2)[i % 3] for i in range(len(sizes))]
    fixed: dict[int, float] = {}
    while True:
        left = 1.5 * sum(sizes) - sum(fixed.values())
        free = [i for i in range(len(sizes)) if i not in fixed]
        share = {i: left * weights[i] / sum(weights[j] for j in free) for i in free}
        above = [i for i in free if share[i] > 2 * sizes[i]]
        if not above:
            return [fixed.get(i, share.get(i, 0.0)) for i in range(len(sizes))]
        fixed |= {i: 2.0 * sizes[i] for i in above}


def test_mix_meets_its_targets_and_repeats_itself(spark):
    draw = random.Random(9)
    names = ["a", "B", "", "é", "z", None]
    rows = [(i, " ".join(["w"] * draw.choice([0, 1, 5, 40])), names[min(5, int(draw.expovariate(0.6)))], 1) for i in range(3000)]
    rows += [(3000, None, "a", 1), (3001, "w", "only one word", 1), (3002, None, "nothing", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int")
    plan = mixing_plan(docs).toPandas()
    sizes = plan.groupby("place")["size"].sum()
    order = sorted({r[2] for r in rows if r[2] is not None}) + [None]
    assert [plan.source[plan.place == p].iloc[0] for p in range(len(order) - 1)] == order[:-1]
    np.testing.assert_allclose(plan.groupby("place").target.first(), targets_by_resharing(list(sizes)), rtol=1e-9)
    taken = (plan["size"] * plan.draws).groupby(plan.place).sum()
    assert (abs(taken - plan.groupby("place").target.first()) <= 21).all()
    assert plan.draws.between(0, 2).all() and len(plan) == len(rows)
    again = mixing_plan(docs.repartition(7)).toPandas()
    assert dict(zip(again.doc_id, again.draws, strict=True)) == (draws := dict(zip(plan.doc_id, plan.draws, strict=True)))
    mixed = mixed_documents(docs).toPandas()
    assert list(mixed.columns) == docs.columns
    assert mixed.doc_id.value_counts().to_dict() == {i: n for i, n in draws.items() if n}
    assert mixing_plan(docs.limit(0)).count() == mixed_documents(docs.limit(0)).count() == 0


def test_mix_takes_rows_without_an_id_and_rows_that_share_one(spark, tmp_path):
    rows = [(None if i % 3 == 0 else i % 3, f"text{i} " * (1 + i % 5), "abc"[i % 7 % 3]) for i in range(600)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    plan = mixing_plan(docs).toPandas()
    mixed = mixed_documents(docs).toPandas()
    assert len(mixed) == plan.draws.sum() and mixed.doc_id.isna().sum() == plan.draws[plan.doc_id.isna()].sum() > 0
    assert mixed.text.nunique() == (plan.draws > 0).sum()
    assert len(mixed_documents(docs, stored=True).toPandas()) == len(mixed)
    report = run_source_mix(spark, str(tmp_path)).toPandas()
    assert len(report) == len(rows) and report.taken.sum() == mixed.text.str.split().str.len().sum()


def test_shards_share_every_source_and_all_blocks_once():
    quota = (500, 30, 0, 270)
    places = np.repeat(np.arange(4), quota)
    blocks = np.concatenate([np.arange(n) for n in quota])
    shards = deal_blocks(places, blocks, quota, 8, 1)
    assert set(np.bincount(shards, minlength=8)) == {100}
    assert (np.bincount(shards[places == 0], minlength=8) > 40).all()
    mixed = np.random.default_rng(0).permutation(len(places))
    assert (deal_blocks(places[mixed], blocks[mixed], quota, 8, 1) == shards[mixed]).all()


def test_encoding_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    draw = random.Random(4)
    letters = "aabeest ' \n\t\x1c\x85\xa0 '9éß漢😀͸꟎\U00010940.THE"
    texts = ["".join(draw.choices(letters, k=draw.randrange(80))) for _ in range(1500)]
    texts += ["a" * n for n in range(40)] + ["It's  we'll\n\n  end ", "x<|endoftext|> y<|endoftext|><|endoftext|>", "", "ab " * 40_000, "y" * 30_000]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "n_tokens long, text string")
    got = encoded(docs.withColumnRenamed("n_tokens", "id"), path).collect()
    for row in got:
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{row.n_tokens}I", row.token_ids)) == want
        assert row.decoded_text == library.decode(want, skip_special_tokens=False) == (row.text or "")
    assert len(got) == len(texts) + 1
    assert encoded(docs.limit(0), path).columns == ["text", "token_ids", "n_tokens", "decoded_text"]
