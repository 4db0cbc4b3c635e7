"""Exact and near duplicates against plain Python over made-up texts."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import pytest

from loanlens.functions.components import connected_components
from loanlens.llm import near_duplicates as near
from loanlens.llm.exact_duplicates import exact_duplicates
from loanlens.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, n_shingles string, kept string, work string"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \n\t", "one", "ONE", "one two three", "One two  three", "É", "é", "x" * 50_000]
    for size in (30, 60, 200, 900):
        base = draw.choices(words, k=size)
        for changes in (0, 0, 1, 1, 2, 3, 5, size // 30, size // 25, size // 20, size // 10):
            copy = list(base)
            for _ in range(changes):
                copy[draw.randrange(size)] = draw.choice(words)
            texts.append(" ".join(copy))
    texts.append(texts[12].upper())
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    return [*rows, (None, "one"), (None, None), (7, "é")]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in rows], SCHEMA).repartition(3)


def shingles(text: str | None) -> frozenset:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def smallest_reachable(links: list[tuple[int, int]], ids: list[int]) -> dict[int, int]:
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_exact_duplicates_match_grouping_by_text(spark):
    rows = made_up_texts()
    lowered = [(i, "".join(c.lower() if c.isascii() else c for c in t or "")) for i, t in rows]
    want = []
    for i, text in lowered:
        ids = [j for j, other in lowered if other == text]
        keep = max((j for j in ids if j is not None), default=None)
        want.append((i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()))
    got = [tuple(r) for r in exact_duplicates(frame(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("block_rows", [256, 3])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near, "BLOCK_ROWS", block_rows)
    rows = made_up_texts()
    sets = {i: shingles(t) for i, t in rows if i is not None}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = smallest_reachable(links, list(sets))
    got = near_duplicates(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        (i, len(s), group[i], group[i] == i) for i, s in sets.items()
    }


def test_empty_table_gives_empty_results(spark):
    docs = frame(spark, [(1, "a")]).limit(0)
    assert near_duplicates(docs).collect() == exact_duplicates(docs).collect() == []


def test_components_of_chains_stars_and_cycles(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(300, i) for i in range(200, 240)]
    links = [*chain, *star, (1, 2), (2, 3), (3, 1), (9, 9)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 100 for i in range(100, 161)} | {i: 200 for i in [*range(200, 240), 300]} | {1: 1, 2: 1, 3: 1}
    assert got == want
