"""Packing, repeated passages, near duplicates and toxicity against plain Python on small rows and tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabforge.llm import near_duplicates, packing, repeats, toxicity

# Invented texts: blanks of all kinds, marks inside words, special tokens as text, other scripts.
ODD = ["", None, " \n\t", "a", "Don't stop <|endoftext|>now x,y.z!!", "it's 's 're\x0b\x1c a\x85b", "日本 \U0001f600 ß ẞ 12.5%",
       "long " * 40_000, "same words " * 40, "same words " * 40]


def odd_docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(None, "no id here", "x"), (3, "a", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(3)


def words(text, lower=False):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def texts(spark, folder):
    return [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def check_packed(rows, docs):
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    pieces = {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
    for i, text in docs:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], np.uint32)
        at = 0
        for r in sorted(pieces.pop(i), key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids)) and r["length"] in {1 << n for n in range(12)}
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    assert not pieces and len({r["sequence_id"] for r in rows}) == len(rows)


def test_special_tokens_are_told_by_case(spark):
    rows = [(1, "One <|endoftext|> TWO <|ENDOFTEXT|> a<|EndOfText|>B"), (2, "<|startoftext|>X<|STARTOFTEXT|>"), (3, "< A <B> C")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    check_packed(packing.with_checksums(packing.pack(docs, packing.tokenizer_path())).collect(), rows)


def test_buckets_hold_equal_lengths(spark, small, tmp_path):
    packed = packing.pack(spark.read.parquet(f"{small}/documents.parquet"), packing.tokenizer_path())
    filed = packing.in_buckets(packed, str(tmp_path / "packed"))
    assert filed.count() == packed.count() and filed.columns == packed.columns
    assert {p.name for p in (tmp_path / "packed").glob("length=*")} == {
        f"length={r['length']}" for r in packed.select("length").distinct().collect()}
    assert filed.filter("octet_length(ids) <> 4 * length").count() == 0


def test_packing(spark, small):
    check_packed(packing.packed_documents(spark, small).collect(), texts(spark, small))
    docs = odd_docs(spark).filter("id is not null")
    packed = packing.with_checksums(packing.pack(docs.dropDuplicates(["doc_id"]), packing.tokenizer_path()))
    check_packed(packed.collect(), [*enumerate(ODD), (None, "no id here")])
    assert packing.pack(docs.limit(0), packing.tokenizer_path()).count() == 0
    with pytest.raises(ValueError):
        packing.pack(docs, packing.tokenizer_path(), longest=1000)


def without_earlier_windows(docs, size=50):
    first = {}
    split = {i: words(t) for i, t in docs}
    for i in sorted(split):
        for at in range(len(split[i]) - size + 1):
            first.setdefault(tuple(split[i][at:at + size]), i)
    out = {}
    for i, w in split.items():
        gone = np.zeros(len(w), bool)
        for at in range(len(w) - size + 1):
            if first[tuple(w[at:at + size])] < i:
                gone[at:at + size] = True
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        out[i] = (len(w), int(gone.sum()), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_repeated_passages(spark, medium):
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in repeats.document_repeats(spark, medium).collect()}
    assert got == without_earlier_windows(texts(spark, medium))
    assert sum(n for _, n, _ in got.values()) > 0


def test_repeats_in_odd_rows_and_whole_documents(spark):
    docs = odd_docs(spark)
    got = {(r["doc_id"], r["n_words"]): r["n_removed"] for r in repeats.remove_repeats(docs).collect()}
    assert got[8, 80] == 0 and got[9, 80] == 80 and got[7, 40_000] == 0 and got[None, 3] == 0
    left = repeats.without_repeats(docs)
    assert left.columns == docs.columns and left.count() == docs.count() - 1 and left.filter("doc_id = 9").count() == 0
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def linked_sets(docs):
    sets = {}
    for i, t in docs:
        w = words(t, lower=True)
        sets[i] = {tuple(w[a:a + 5]) for a in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    component = {i: i for i in sets}
    ids = sorted(sets)
    changed = True
    links = [(a, b) for n, a in enumerate(ids) for b in ids[n + 1:]
             if sets[a] and 0.75 <= len(sets[b]) / len(sets[a]) <= 1 / 0.75 and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def test_near_duplicates(spark, medium):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.document_groups(spark, medium).collect()}
    assert got == linked_sets(texts(spark, medium))
    assert not all(kept for _, _, kept in got.values())


def test_near_duplicates_of_odd_rows(spark):
    rows = near_duplicates.near_duplicates(odd_docs(spark)).collect()
    assert len(rows) == len(ODD) + 2
    got = {r["doc_id"]: (r["component_id"], r["kept"]) for r in rows}
    assert got[None] == (None, True) and got[9] == (8, False) and got[0] == (0, True) and got[2] == (2, True)
    assert near_duplicates.near_duplicates(odd_docs(spark).limit(0)).count() == 0


def test_one_row_of_each_text_is_left_whatever_the_ids(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    docs = spark.createDataFrame([(1, a), (1, a), (None, b), (None, b), (5, a + " more"), (5, c), (None, d), (7, d), (8, ""), (8, "")],
                                 "doc_id long, text string").repartition(3)
    left = [tuple(r) for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert sorted(left, key=str) == sorted([(1, a), (None, b), (5, c), (7, d), (8, ""), (8, "")], key=str)


def test_toxicity_on_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = toxicity.document_toxicity(spark, folder)
    rows = scored.filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert rows and all(zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2 for r in rows)
    assert np.mean([r["predicted"] == r["toxic"] for r in rows]) > 0.95
    found = [r["predicted"] for r in rows if r["toxic"] == 1]
    assert found and np.mean(found) > 0.85


def test_toxicity_of_odd_rows(spark):
    docs = odd_docs(spark)
    labels = spark.createDataFrame([(1, None), (8, 0), (99, 1), (None, 1)], "doc_id long, toxic int")
    rows = toxicity.toxicity(docs, labels).collect()
    assert len(rows) == len(ODD) + 2 and all(0 <= r["score"] <= 1 and r["predicted"] == 0 for r in rows)
    assert toxicity.toxicity(docs.limit(0), labels.limit(0)).count() == 0
    # Made-up insults: the second hides its letters behind digits and look-alikes.
    assert [x.split() for x in toxicity.fold(["You ZORGLE!", "yоu z0rg|e"])] == [["you", "zorgle"]] * 2


def test_toxic_rows_go_and_clean_ones_stay_whatever_the_ids(spark):
    # Made-up insults and small talk.
    bad, good = "you zorgle blimpet, what a zorgle", "what a fine day for a walk in town"
    known = [(i, f"{bad if i % 2 else good} {i}") for i in range(200)]
    docs = spark.createDataFrame([*known, (None, bad), (None, good), (500, bad), (500, good)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    left = [tuple(r) for r in toxicity.drop_toxic(docs, labels).collect()]
    assert sorted(left, key=str) == sorted([*known[::2], (None, good), (500, good)], key=str)


def test_owners_of_passages_hold_few_copies_of_the_hashes():
    import tracemalloc

    import pyarrow as pa

    hashes = np.arange(1_000_000, dtype=np.uint64).reshape(10, -1)
    rows = pa.table({"chunk": range(10), "range": [0] * 10,
                     "hashes": [repeats.pack(np.diff(h, prepend=np.uint64(0))) for h in hashes], "facts": [repeats.pack(h) for h in hashes]})
    tracemalloc.start()
    answered = repeats._answer(rows, repeats.WINDOWS)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(answered["n"].to_pylist()) == hashes.size and not any(b"".join(answered["bits"].to_pylist()))
    assert peak < 8 * hashes.nbytes
