"""Licence and secret scans, and vector search against all products."""

import random
import re
import string

import numpy as np
import pytest

from tickweave.llm import licenses, secret_scan, vector_search
from tickweave.llm.license_texts import LICENSES, published


def test_licences_are_known_in_any_layout(spark, documents):
    mit = LICENSES[0][1]
    shouted = "Copyright (c) 2031 Nobody\n\n" + re.sub(r"\s+", "\n", mit.upper().replace('"', "''"))
    rows = [(1, shouted), (2, mit + " And more."), (3, "intro\n  released under the MIT licence\nALL RIGHTS RESERVED"),
            (4, None), (5, ""), (None, "Released under the MIT License."), (6, "Copyright 2020 X"), (3, "nothing")]
    got = {r["doc_id"]: (r["license_id"], r["notices"])
           for r in licenses.license_scan(documents(rows), licenses.known_digests(spark)).collect()}
    assert got == {1: ("MIT", []), 2: (None, []), 3: (None, ["ARR", "MIT"]), 4: (None, []), 5: (None, []),
                   None: ("MIT", ["MIT"]), 6: (None, [])}
    more = licenses.known_digests(spark, {"Own": "nothing"})
    assert {tuple(r) for r in licenses.license_matches(documents(rows), more).collect()} >= {(3, "Own", None), (3, "Own", 0)}
    assert licenses.license_scan(documents([]), more).count() == 0


def test_notices_name_a_licence_in_any_usual_sentence(spark, documents):
    names = {
        "CC-BY-NC-4.0": ["CC BY-NC 4.0", "CC-BY-NC-4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License",
                         "CC BY-NC 4.0. To view a copy of this license, visit https://creativecommons.org/licenses/by-nc/4.0/"],
        "CC-BY-NC-SA-3.0": ["CC BY-NC-SA 3.0", "the Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License"],
        "CC-BY-ND-4.0": ["CC BY-ND 4.0"], "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0 license"], "CC-BY-4.0": ["CC BY 4.0"],
        "CC-BY-SA": ["CC BY-SA"], "CC0-1.0": ["CC0 1.0 Universal", "CC0-1.0"], "MIT": ["MIT", "the MIT License (MIT)"],
        "GPL-3.0": ["the GNU General Public License, version 3", "GPLv3", "GPL-3.0-only", "the GNU GPL v3.0 or later"],
        "LGPL-2.1": ["LGPL v2.1", "the terms of the GNU Lesser General Public License version 2.1"],
        "Apache-2.0": ["Apache-2.0", 'the Apache License, Version 2.0 (the "License");', "the Apache 2.0 license"],
        "MPL-2.0": ["the Mozilla Public License, v. 2.0"], "BSD-3-Clause": ["the 3-clause BSD license", "BSD-3-Clause"],
    }
    starts = ["Licensed under", "Released under", "This work is licensed under", "# SPDX-License-Identifier:",
              "This project is made available under"]
    cases = [(f"{start} {x}.", name) for name, spellings in names.items() for x in spellings for start in starts]
    cases += [(x, None) for x in ("This work is not licensed under the MIT License.", "Licensed under a licence of our own.",
                                  "MIT", "Licensed under", "CC BY 4.0 and more")]
    rows = [(i, f"text\n{line}\ntext") for i, (line, _) in enumerate(cases)]
    got = {r["doc_id"]: r["notices"]
           for r in licenses.license_scan(documents(rows), licenses.known_digests(spark)).collect()}
    assert [(line, got[i]) for i, (line, _) in enumerate(cases)] == [(line, [x] if x else []) for line, x in cases]


def test_long_licences_are_known_whole_and_without_title_or_appendix(spark, documents):
    texts = dict(published())
    assert {"Apache-2.0", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0",
            "CC0-1.0", "GFDL-1.3"} <= set(texts)
    apache, gpl = texts["Apache-2.0"], texts["GPL-2.0"]
    street = "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
    assert gpl.count(street) == 2
    cases = [*texts.items(),
             ("Apache-2.0", apache[apache.index("TERMS AND"):apache.index("APPENDIX:")]),
             ("Apache-2.0", apache[apache.index("1. Definitions"):apache.index("END OF TERMS")]),
             ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2031 Nobody")),
             ("GPL-2.0", gpl[gpl.index("Preamble"):gpl.index("How to Apply")]),
             ("GPL-2.0", gpl.replace(street, "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")),
             ("MPL-2.0", texts["MPL-2.0"][:texts["MPL-2.0"].index("Exhibit A - Source")]),
             ("BSD-3-Clause", "Copyright (c) 2031, Nobody\nAll rights reserved.\n\n" +
              next(x for name, x in LICENSES if name == "BSD-3-Clause")),
             (None, gpl[:len(gpl) // 2]), (None, apache + "\nAnd more.")]
    got = {r["doc_id"]: r["license_id"] for r in licenses.license_scan(
        documents([(i, x) for i, (_, x) in enumerate(cases)]), licenses.known_digests(spark)).collect()}
    assert [got[i] for i in range(len(cases))] == [name for name, _ in cases]


def spans(text):
    """The known forms as they are defined, one pattern at a time over the whole text."""
    found = []
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for kind, pattern, group, least in ((0, assign, 2, 6), (1, "AKIA[A-Z0-9]+", 0, 20), (2, "[0-9a-f]+", 0, 24)):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found)


def test_secrets_of_known_form_and_random_tokens(documents):
    draw = random.Random(6)
    # Credentials made up for this test.
    token = "".join(draw.choices(string.ascii_letters + string.digits, k=40))
    texts = ["é🙂 password = 'abcdef' token:abc secret=\"x/y.z==\"", "api_key: " + "0f" * 20, "AKIA" + "Q7" * 9 + " AKIAX",
             "see " + token + " here", "the_quick_brown_fox_jumps_over_the_lazy_dog internationalisierungen", "1234567890" * 4,
             "", None, "APIKEY=AKIA" + "B2" * 8 + "deadbeef" * 4, "TOKEN= =secret:=aaaaaa", "abcdefghijklmnopqrstuvwxyz0123456789"]
    rows = secret_scan.secret_spans(documents(list(enumerate(texts)) + [(3, texts[3])])).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert sorted((s["start"], s["kind"], s["end"]) for s in r["known"]) == spans(texts[r["doc_id"]] or "")
        assert [(s["start"], s["end"]) for s in r["random"]] == ([(4, 44)] if r["doc_id"] == 3 else []), r
    assert secret_scan.secret_spans(documents([])).count() == 0


def test_spans_are_joined_by_start_then_kind(spark):
    known = [(9, 2, 40), (9, 1, 30), (100, 0, 120)]
    df = spark.createDataFrame([(known,), ([],)], "known array<struct<start:int,kind:int,end:int>>")
    assert [r[0] for r in df.select(secret_scan.joined(df["known"])).collect()] == \
        ["access:9:30,hex:9:40,assign:100:120", ""]


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_search_equals_all_products(spark, monkeypatch, spread):
    draw = np.random.default_rng(2)
    v = draw.standard_normal((400, 6)) * np.exp(spread * draw.standard_normal(400))[:, None] * 40
    v[::7] = v[3]
    rows = [(i, [int(x) for x in row]) for i, row in enumerate(v)]
    rows += [(401, None), (None, [1] * 6), (402, [5, 5]), (403, [7, 1]), (5, rows[5][1]), (404, [0] * 6), (405, [])]
    monkeypatch.setattr(vector_search, "CANDIDATES", 50)
    monkeypatch.setattr(vector_search, "QUERIES", 30)
    monkeypatch.setattr(vector_search, "SEEDS", 40)
    table = spark.createDataFrame([(i, x, "s") for i, x in rows], "vec_id long, vector array<long>, score string")
    got = vector_search.largest_products(table.filter("vec_id % 4 = 2"), table, 5).collect()
    distinct = {i: x for i, x in rows if i is not None and x is not None}
    expected = []
    for q in (i for i in distinct if i % 4 == 2):
        scores = sorted((-int(np.dot(distinct[q], x)), i) for i, x in distinct.items()
                        if i != q and len(x) == len(distinct[q]))[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(tuple(r) for r in got) == sorted(expected)
    assert vector_search.largest_products(table.filter("false"), table, 5).count() == 0
    assert vector_search.largest_products(table.filter("false"), table.filter("false"), 5).count() == 0
