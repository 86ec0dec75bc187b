"""Exact and near de-duplication against plain Python versions."""

import hashlib
import re

import numpy as np
import pytest

from rivulet.llm import exact_dedup, simhash
from rivulet.llm.components import connected_components

DOCS = "doc_id long, text string, digest string, bits string"
SONG = "one two three four five six seven eight nine ten eleven twelve"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies that differ in white space, ties, nulls, repeated rows, a frequent text."""
    rows = [
        (1, "a b c", "x", "y"),
        (2, "a  b\tc", "x", "y"),
        (3, "ab\nc ", None, None),
        (4, None, "x", None),
        (5, "", "x", None),
        (6, " \n", "x", None),
        (7, SONG, "", ""),
        (7, SONG, "", ""),
        (None, SONG, "", ""),
        (8, SONG.upper(), "", ""),
        (None, "only once", "", ""),
        (9, "ß é", "", ""),
        (10, "ßé", "", ""),
        (11, "word " * 5000, "", ""),
    ]
    rows += [(100 + i, "the licence" + " " * (i % 3), "", "") for i in range(40)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def expected_copies(rows):
    groups = {}
    for row in rows:
        text = row.text or ""
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), row.doc_id is None, row.doc_id))
    return groups


@pytest.mark.parametrize("share", [0.001, 0.2])
def test_exact_copies(docs, share):
    found = exact_dedup.mark_copies(docs, share).collect()
    groups = expected_copies(docs.collect())
    assert len(found) == docs.count()
    by_digest = {hashlib.sha256(text.encode()).hexdigest(): members for text, members in groups.items()}
    kept = {}
    for row in found:
        members = by_digest[row.text_sha256]
        best = min(members, key=lambda m: (m[0], m[1], m[2] or 0))
        assert (row.keep_id, row.group_size) == (best[2], len(members))
        kept.setdefault(row.text_sha256, []).append(row.doc_id) if row.kept else None
        assert not row.kept or row.doc_id == best[2]
    assert sorted(map(len, kept.values())) == [1] * len(groups)


@pytest.mark.parametrize("share", [0.001, 0.2])
def test_dropping_copies_keeps_columns(docs, share):
    left = exact_dedup.drop_copies(docs, share)
    assert left.columns == docs.columns
    rows = left.collect()
    groups = expected_copies(docs.collect())
    best = [min(m, key=lambda m: (m[0], m[1], m[2] or 0)) for m in groups.values()]
    assert sorted((-len(r.text or ""), r.doc_id is None, r.doc_id or 0) for r in rows) == sorted(
        (a, b, c or 0) for a, b, c in best
    )


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert exact_dedup.mark_copies(empty).count() == 0
    assert exact_dedup.drop_copies(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.drop_near_duplicates(empty).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_close_pairs(radius):
    rng = np.random.default_rng(radius)
    bits = rng.integers(0, 2**63, 40, dtype=np.uint64)[rng.integers(0, 40, 300)]
    for _ in range(4):
        bits[::2] ^= rng.integers(0, 2, 150).astype(np.uint64) << rng.integers(0, 64, 150).astype(np.uint64)
    bucket = np.sort(rng.integers(0, 7, 300))
    near = {
        (i, j)
        for i in range(300)
        for j in range(i + 1, 300)
        if bucket[i] == bucket[j] and (int(bits[i]) ^ int(bits[j])).bit_count() <= radius
    }
    assert near
    assert set(zip(*(x.tolist() for x in simhash.close_pairs(bits, bucket, radius)))) == near


def plain_fingerprint(text):
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_near_duplicates(spark, docs):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    base = [str(w) for w in rng.choice(words, 900)]
    rows = []
    for i in range(60):
        text = list(base)
        for place in rng.integers(0, 900, i % 12):
            text[place] = str(rng.choice(words))
        rows.append((1000 + i, " ".join(text), "", ""))
    docs = docs.unionByName(spark.createDataFrame(rows, DOCS))
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    prints = sorted((plain_fingerprint(r.text), r.doc_id) for r in docs.collect() if r.doc_id is not None)
    assert sorted((int(r.fingerprint, 16), r.doc_id) for r in found if r.doc_id is not None) == prints
    bits = sorted({p for p, _ in prints} | {int(r.fingerprint, 16) for r in found})
    roots = components(bits, [(a, b) for a in bits for b in bits if a < b and (a ^ b).bit_count() <= 3])
    lowest = {}
    for p, i in prints:
        lowest[roots[p]] = min(i, lowest.get(roots[p], i))
    assert all(r.component_id == lowest.get(roots[int(r.fingerprint, 16)]) for r in found)
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert left.count() == len(set(roots.values()))


def test_large_buckets_are_split(spark):
    rng = np.random.default_rng(4)
    bits = sorted({int(b) for b in 7 ^ (1 << rng.integers(0, 20, 300)) ^ (1 << rng.integers(0, 20, 300))})
    prints = spark.createDataFrame([(b,) for b in bits], "bits long")
    want = components(bits, [(a, b) for a in bits for b in bits if a < b and (a ^ b).bit_count() <= 3])
    links = simhash.close_links(prints, bucket_rows=16)
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert {b: got.get(b, b) for b in bits} == want


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(0, 200)] + [(500, 501), (501, 500), (7, 7), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}
