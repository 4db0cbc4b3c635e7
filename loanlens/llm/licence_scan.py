"""Licence notices in texts, found by comparing runs of words with licence templates.

A run and a template are alike by the Dice coefficient of their word bigrams. Runs may begin and end anywhere, so
line ends, comment marks and the rest of a sentence don't hide a notice. The best ones begin and end with a bigram
of the template, and only those are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.arrays import bound, part

MIN_DICE = 0.75
# Smaller over larger number of bigrams below which the coefficient can't reach the limit.
NARROWEST = MIN_DICE / (2 - MIN_DICE)
# Wording of licence notices and licence texts, as their authors publish them.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License"),
    ("MIT", "This project is licensed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    (
        "GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("LGPL", "This library is licensed under the GNU Lesser General Public License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
# A word with what stands between it and the next one.
WORD = "[A-Za-z0-9]+[^A-Za-z0-9]*"
RUNS = "array<struct<dice: double, first: int, last: int>>"
NOTICES = "array<struct<dice: double, licence: string, passage: string>>"


def _pairs(text: str) -> list[str]:
    words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def needed_words(templates: tuple[tuple[str, str], ...]) -> list[str]:
    """Words of which every passage that resembles a template has at least one.

    A passage shares at least ``NARROWEST`` of a template's bigrams. For each template, long words that many
    templates have are taken first, until more bigrams hold one of them than such a passage can lack.
    """
    every = [_pairs(text) for _, text in templates]
    spread = Counter(w for pairs in every for w in {w for p in pairs for w in p.split()})
    needed: set[str] = set()
    for pairs in every:
        words = sorted({w for p in pairs for w in p.split()}, key=lambda w: (w in needed, spread[w] if len(w) > 4 else 0, len(w), w), reverse=True)
        for n in range(1, len(words) + 1):
            if sum(not set(words[:n]).isdisjoint(p.split()) for p in pairs) > (1 - NARROWEST) * len(pairs):
                needed.update(words[:n])
                break
    return sorted(w for w in needed if not any(other != w and other in w for other in needed))


def _template(name: str, text: str) -> Column:
    pairs = _pairs(text)
    return F.struct(F.lit(name).alias("licence"), F.array(*map(F.lit, pairs)).alias("pairs"), F.lit(len(pairs)).alias("size"))


def _has_any(text: Column, words: list[str]) -> Column:
    """Whether the lower-cased text contains any of the words."""
    return bound(F.lower(text), lambda lowered: reduce(Column.__or__, (lowered.contains(w) for w in words), F.lit(False)))


def _runs(hits: Column, template: Column) -> Column:
    """Runs that resemble the template, as an array of ``RUNS``; of overlapping ones only the best.

    ``hits`` are the text's bigrams that the template has, in order, with their places in the text.
    """
    size = template["size"]
    least = F.ceil(size * NARROWEST).cast("int")

    def from_hit(first: Column, index: Column) -> Column:
        def to_hit(last: Column, more: Column) -> Column:
            both = size + last["at"] - first["at"] + 1
            shared = lambda: F.size(F.array_distinct(part(hits, index, least + more)["pair"]))
            dice = F.when(2 * (least + more) >= MIN_DICE * both, 2 * shared() / both)
            return F.struct(dice.alias("dice"), first["at"].alias("first"), last["at"].alias("last"))

        # More hits than this lie in no run that is short enough.
        lasts = part(hits, index + least - 1, F.ceil(size / NARROWEST).cast("int") - least + 1)
        return F.array_max(F.filter(F.transform(lasts, to_hit), lambda run: run["dice"] >= MIN_DICE))

    def add(chosen: Column, run: Column) -> Column:
        apart = F.forall(chosen, lambda other: (other["last"] < run["first"]) | (run["last"] < other["first"]))
        return F.when(apart, F.concat(chosen, F.array(run))).otherwise(chosen)

    found = F.sort_array(F.filter(F.transform(hits, from_hit), lambda run: run.isNotNull()).cast(RUNS), asc=False)
    return F.when(F.size(hits) >= least, F.aggregate(found, F.array().cast(RUNS), add)).otherwise(F.array().cast(RUNS))


def _notices(text: Column, templates: tuple[tuple[str, str], ...]) -> Column:
    """Templates that runs of the text's words resemble, as an array of ``NOTICES``."""
    table = F.array(*(_template(*t) for t in templates))
    every_pair = sorted({pair for _, template in templates for pair in _pairs(template)})

    def passage(parts: Column, run: Column) -> Column:
        # A bigram's last word is one further on; marks after the last word go, save those that touch it.
        return F.regexp_replace(F.array_join(F.slice(parts, run["first"] + 1, run["last"] - run["first"] + 2), ""), r"\s[^A-Za-z0-9]*$", "")

    def compared(parts: Column, hits: Column) -> Column:
        def of_template(t: Column) -> Column:
            own = F.filter(hits, lambda hit: F.array_contains(t["pairs"], hit["pair"]))
            notice = lambda run: F.struct(run["dice"].alias("dice"), t["licence"].alias("licence"), passage(parts, run).alias("passage"))
            return F.transform(bound(own, lambda own: _runs(own, t)), notice)

        return F.flatten(F.transform(table, of_template))

    def hits(parts: Column) -> Column:
        words = F.transform(parts, lambda part: F.lower(F.regexp_replace(part, "[^A-Za-z0-9]+", "")))
        pairs = bound(words, lambda w: F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b)))
        return F.filter(F.transform(pairs, lambda pair, at: F.struct(pair.alias("pair"), at.alias("at"))), lambda hit: hit["pair"].isin(every_pair))

    parts = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return bound(parts, lambda parts: bound(hits(parts), lambda found: compared(parts, found)))


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """``(doc_id, licence, dice, notices)`` for every row, in one pass without a shuffle.

    ``notices`` lists every template that some run of words resembles by 0.75 or more, with that passage, best first; ``licence`` and ``dice`` are those of the best one, null where there is none. Ties go to the
    later name. A search for a few long words spares most texts the comparison and loses none. Null counts as empty. Other columns of ``docs`` play no part.
    """
    needed = needed_words(templates)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    notices = F.when(_has_any(F.col("text"), needed), F.sort_array(_notices(F.col("text"), templates), asc=False)).otherwise(F.array().cast(NOTICES))
    found = rows.select("doc_id", notices.alias("notices"))
    best = F.get("notices", F.lit(0))
    return found.select("doc_id", best["licence"].alias("licence"), best["dice"].alias("dice"), "notices")
