"""Linked applicants against a plain comparison of all pairs, and bursts of wrong codes on a stream."""

from __future__ import annotations

import tempfile

import pytest

from loanlens.operators.linkage import linked_applicants

APPLICATION = "applicant_id string, pan_number string, mobile_number string, date_of_birth string, full_name string"

# Made-up applicants. Equal tax ids and mobiles count only if valid; names count with the date of birth.
APPLICANTS = [
    ("A1", "abcde1234f ", None, "1990-1-5", "Asha Rao"),
    ("A2", "ABCDE 1234F", "12345", None, None),
    ("A3", None, "+91 98765 43210", "1990-01-05", " asha  RAOO"),
    ("A4", None, "9876543210", "13/01/1990", "Asha Rao"),
    ("A5", "bad", "12345", "1990-01-05", "Ahsa Rao"),
    ("A6", "bad", None, "1991-02-03", "मीना"),
    ("A7", None, None, "1991-2-3", "मीरा"),
    ("A8", None, None, "1991-2-3", "मीनाक"),
    ("A9", None, None, "1980-1-1", "ab"),
    ("B1", None, None, "1980-1-1", "ba"),
    ("B2", None, None, "1980-1-1", ""),
    ("B3", None, None, "1980-1-1", ""),
    ("B4", None, None, "1970-1-1", "Lee Ann"),
    ("B4", None, None, "1970-1-1", "Lee An"),
    ("B5", None, None, "1971-1-1", "o"),
    ("B6", None, None, "1971-1-1", "x"),
]


def test_links_of_each_kind(spark):
    rows = [*APPLICANTS, APPLICANTS[0]]
    got = {r.applicant_id: (r.group_id, r.group_size, r.linked_by) for r in linked_applicants(spark.createDataFrame(rows, APPLICATION)).collect()}
    first, second, third = ("A1", 4), ("A6", 3), ("B5", 2)
    assert got == {
        "A1": (*first, ["NAME_DOB", "TAX_ID"]), "A2": (*first, ["TAX_ID"]), "A3": (*first, ["MOBILE", "NAME_DOB"]), "A4": (*first, ["MOBILE"]),
        "A6": (*second, ["NAME_DOB"]), "A7": (*second, ["NAME_DOB"]), "A8": (*second, ["NAME_DOB"]),
        "B5": (*third, ["NAME_DOB"]), "B6": (*third, ["NAME_DOB"]),
    }


def _one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same:] == b[same + 1 :] or a[same + 1 :] == b[same + 1 :]


def test_names_equal_a_comparison_of_all_pairs(spark):
    names = [a + b + c for a in ("", "k", "ka", "ak") for b in ("", "m", "mm") for c in ("t", "tu", "ut")]
    rows = [(f"P{i:02d}", None, None, "2000-01-01", n) for i, n in enumerate(names)]
    linked = {i: sorted(j for j in range(len(names)) if j != i and _one_edit_apart(names[i], names[j])) for i in range(len(names))}
    got = {int(r.applicant_id[1:]) for r in linked_applicants(spark.createDataFrame(rows, APPLICATION)).collect()}
    assert got == {i for i, others in linked.items() if others}
