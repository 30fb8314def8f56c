"""Embedding links, licence digests and URL verdicts against plain Python on small rows and tables."""

from __future__ import annotations

from pathlib import Path

import numpy as np

from tabforge.llm import licences, similar_vectors, url_filter


def test_links_between_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 16))
    points = centres[rng.integers(0, 40, 900)] + 0.12 * rng.standard_normal((900, 16))
    points[100:160] = points[100]  # copies
    labels = rng.integers(0, 2, 900)
    labels[100:160] = 1
    rows = [(i, p.tolist(), int(c), 0.5) for i, (p, c) in enumerate(zip(points, labels))]
    odd = [(900, None, 1, 0.5), (901, [0.0] * 16, 1, 0.5), (902, [float("nan")] * 16, 1, 0.5), (903, [None] * 16, 1, 0.5),
           (904, points[100].tolist(), None, 0.5), (905, [], 1, 0.5), (906, [1e200, 1e200], 1, 0.5), (907, [1e-200, 1e-200], 1, 0.5)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, scale double")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in similar_vectors.similar_vectors(vectors).collect()}
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    component = np.arange(900)
    for _ in range(900):
        component = np.minimum(component, np.where(linked, component, 900).min(1))
    assert linked.sum() > 5000
    assert [got[i] for i in range(900)] == [(n, c, c == i) for i, (n, c) in enumerate(zip(linked.sum(1), component))]
    assert [got[i] for i in range(900, 908)] == [*((0, i, True) for i in range(900, 906)), (1, 906, True), (1, 906, False)]
    assert similar_vectors.similar_vectors(vectors.limit(0)).count() == 0


def test_licences(spark):
    mit = next(text for name, text in licences.KNOWN if name == "MIT" and len(text) > 200)
    rows = [(1, "Copyright (c) 2020 Jo Doe\n\n" + mit.upper().replace("\n\n", "\n")), (2, "Some text\nLICENCED under the Apache licence, v2.0\nmore"),
            (3, None), (4, ""), (5, "Released under the MIT License. Or not."), (None, "released under the mit licence"),
            (6, "word " * 50_000 + "\nLicensed under CC BY-NC 4.0."), (6, "x")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, licence string")
    got = sorted(map(tuple, licences.scan_licences(docs, licences.known_licences(spark)).collect()), key=str)
    assert got == sorted([(1, "MIT", ["MIT"]), (2, None, ["Apache-2.0"]), (3, None, []), (4, None, []), (5, None, []),
                          (None, "MIT", ["MIT"]), (6, None, ["CC-BY-NC-4.0"]), (6, None, ["CC-BY-NC-4.0"])], key=str)
    assert licences.scan_licences(docs.limit(0), licences.known_licences(spark)).count() == 0


def test_licence_digests_are_computed_once(spark, capsys):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    licences.scan_licences(docs, spark.createDataFrame([("MIT", "Licensed under the MIT License.")], "licence string, text string")).explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.count("sha2(") == 3  # once for the texts, twice for the few known licences


def test_full_licence_texts_and_notices_beside_copyright(spark):
    folder = Path(licences.__file__).parent / "licence_texts"
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Unlicense"]
    texts = [(folder / f"{name}.txt").read_text() for name in names]
    texts[0] = texts[0].replace("[yyyy] [name of copyright owner]", "2020 Jo Doe")
    unwrapped = ["\n\n".join(" ".join(part.split()) for part in text.split("\n\n")) for text in texts]
    lines = ["Copyright 2020 X. Licensed under the MIT License.", "Licensed under the MIT License. Copyright (c) 2020 X."]
    docs = spark.createDataFrame(list(enumerate(texts + unwrapped + lines)), "doc_id long, text string")
    got = {r["doc_id"]: r["licence"] for r in licences.scan_licences(docs, licences.known_licences(spark)).collect()}
    assert [got[i] for i in range(len(got))] == names * 2 + ["MIT"] * 2


def test_licences_with_other_addresses_and_holders(spark):
    folder = Path(licences.__file__).parent / "licence_texts"
    gnu, bsd = ((folder / f"{name}.txt").read_text("utf-8") for name in ("GPL-2.0", "BSD-3-Clause"))
    here = "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
    rows = [(1, gnu.replace(here, "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")),
            (2, gnu.replace(here, "675 Mass Ave, Cambridge, MA 02139, USA")), (3, gnu.replace(here, "<https://fsf.org/>")),
            (4, bsd.replace("the copyright holder nor", "Example Widgets, Ltd nor")),  # a made-up company
            (5, bsd.replace("THE COPYRIGHT HOLDERS AND", "THE REGENTS AND").replace("THE COPYRIGHT HOLDER OR", "THE REGENTS OR")),
            (6, bsd.replace("Neither the name", "Either the name"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["licence"] for r in licences.scan_licences(docs, licences.known_licences(spark)).collect()}
    assert got == {1: "GPL-2.0", 2: "GPL-2.0", 3: "GPL-2.0", 4: "BSD-3-Clause", 5: "BSD-3-Clause", 6: None}


def test_url_rules_and_models(spark):
    urls = [f"http://{h}.site.{end}/{path}/{i}" for i in range(60) for h in ("a", "www.b")
            for end, path in (("org", "fr"), ("com", "fr"), ("com", "de"), ("xx", "de"), ("xx", "fr"))]
    odd = [None, "", "no scheme", "HTTP://ORG", "x://Org/", "x://borg/", "ftp://example.org/en/12?q", "a://www.example.org/es/#x", "y://example.org/es",
           "http://h.com/de/" + "x" * 60_000]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls + odd)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in url_filter.filter_urls(pages).collect()}
    tail = [(got[len(urls) + i]["host"], got[len(urls) + i]["path"][:8], got[len(urls) + i]["rule"]) for i in range(len(odd))]
    assert tail == [("", "", None), ("", "", None), ("", "", None), ("org", "", None), ("org", "/", "org/"), ("borg", "/", None),
                    ("example.org", "/en/12", "example.org/en/1"), ("www.example.org", "/es/", "example.org/es/"),
                    ("example.org", "/es", "org/"), ("h.com", "/de/xxxx", "com/de/")]
    for i, url in enumerate(urls):
        good = ".org/" in url or "/fr/" in url
        assert got[i]["verdict"] == ("allow" if good else "block"), url
    assert url_filter.filter_urls(pages.limit(0)).count() == 0
    assert url_filter.filter_urls(pages.limit(9), {}).count() == 9


def test_unseen_characters_weigh_nothing_beside_many_known_sequences(spark):
    rng = np.random.default_rng(2)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz0123456789"))
    known = [f"http://x.com/{'fr' if i % 2 else 'de'}/{''.join(rng.choice(letters, 40))}" for i in range(3000)]
    unseen = [chr(0x4E00 + 50 * i) * 3 + chr(0x4E01 + 50 * i) for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(known + unseen)), "page_id long, url string")
    scores = {r["score"] for r in url_filter.filter_urls(pages).filter("page_id >= 3000").collect()}
    assert len(scores) == 1


def test_creative_commons_text_without_the_remarks_around_it(spark):
    text = (Path(licences.__file__).parent / "licence_texts" / "CC-BY-SA-4.0.txt").read_text("utf-8")
    inner = text[text.index("Creative Commons Attribution-ShareAlike 4.0 International Public"):text.rindex("\n=====")]
    docs = spark.createDataFrame([(1, text), (2, inner), (3, inner[:-400])], "doc_id long, text string")
    got = licences.scan_licences(docs, licences.known_licences(spark)).select("doc_id", "licence").collect()
    assert sorted(map(tuple, got)) == [(1, "CC-BY-SA-4.0"), (2, "CC-BY-SA-4.0"), (3, None)]
