"""Groups of texts that share most of their shingles, against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.cases import documents, odd
from zonepulse.llm import shingle_join as J


def shingle_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(texts, percent=80):
    """Size and smallest connected text of each, by comparing every pair."""
    sets = [shingle_set(t) for t in texts]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((root[i], root[j]))
                root = [x if r == y else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def edited_texts(seed, families=12, long=400):
    """Texts of many lengths with copies edited more and more, some sharing a passage."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = draw.choices(words, k=60)
    texts = [None, "", " \n", "One", "one", "ONE two", "one two", "a b c d e", "a b c d e f", "É É É É É é"]
    for _ in range(families):
        text = draw.choices(words, k=draw.choice([6, 9, 15, 30, 80, long]))
        if draw.random() < 0.5:
            text += passage
        for _ in range(draw.randint(1, 9)):
            texts.append(" ".join(text))
            for _ in range(draw.randint(0, 1 + len(text) // 40)):
                place = draw.randrange(len(text))
                text = text[:place] + draw.choices(words, k=draw.randint(0, 2)) + text[place + 1 :]
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "seed,limits", [(1, {}), (2, {"bucket_bytes": 2000}), (3, {"family_shingles": 300}), (4, {"family_shingles": 0, "bucket_bytes": 500})]
)
def test_equals_comparing_all_pairs(spark, seed, limits, monkeypatch):
    monkeypatch.setattr(J, "PIVOTS", 40)
    texts = edited_texts(seed)
    rows = J.group(documents(spark, texts), **limits).collect()
    assert {r["doc"]: (r["n_shingles"], r["component"]) for r in rows} == all_pairs(texts)
    assert len(rows) == len(texts)


def test_linked_sets_share_a_signature():
    """Sets at the very limit share a signature wherever their differences fall."""
    draw = np.random.default_rng(7)
    for _ in range(3000):
        size = int(draw.integers(1, 200))
        most = int(draw.integers(size, size * 100 // 80 + 1))
        # |a and b| as small as the limit allows
        both = min(size, -(-80 * (size + most) // 180))
        pool = np.unique(draw.integers(0, 1 << 64, size + most, np.uint64))
        draw.shuffle(pool)
        a, b = np.sort(pool[:size]), np.sort(np.r_[pool[:both], pool[size : size + most - both]])
        assert 100 * both >= 80 * (size + most - both)
        bands = J.Bands(2 * most, 80)
        shared = set(bands.of(size)) & set(bands.of(most))
        assert any(
            set(J.signatures(a, bands.partitions(i), J.PARTS).tolist()) & set(J.signatures(b, bands.partitions(i), J.PARTS).tolist())
            for i in shared
        )


def limit_pair(draw, size):
    """Two sets that differ as much as linked sets of these sizes can."""
    most = int(draw.integers(size, size * 100 // 80 + 1))
    both = min(size, -(-80 * (size + most) // 180))
    pool = np.unique(draw.integers(0, 1 << 64, size + most, np.uint64))
    draw.shuffle(pool)
    return np.sort(pool[:size]), np.sort(np.r_[pool[:both], pool[size : size + most - both]])


def telling_signatures(hashes, bands, band):
    parts = J.PARTS if bands.differ[band] else 1
    found = J.signatures(hashes, bands.partitions(band), parts)
    return found[J.telling(found, parts, bands.spare(band))]


def test_linked_sets_share_a_telling_signature():
    draw = np.random.default_rng(8)
    for _ in range(3000):
        a, b = limit_pair(draw, int(draw.integers(1, 300)))
        bands = J.Bands(2 * len(b), 80)
        assert any(
            np.isin(telling_signatures(a, bands, i), telling_signatures(b, bands, i)).any()
            for i in set(bands.of(len(a))) & set(bands.of(len(b)))
        )


def test_unrelated_sets_hardly_share_signatures():
    """Else the sets compared with one another grow with the square of their number."""
    draw = np.random.default_rng(9)
    bands = J.Bands(400, 80)
    band = bands.of(300)[0]
    found = np.concatenate([telling_signatures(np.unique(draw.integers(0, 1 << 64, 300, np.uint64)), bands, band) for _ in range(1000)])
    shared = np.unique(found, return_counts=True)[1]
    assert (shared * (shared - 1) // 2).sum() < 100


def test_sharing_a_signature_costs_nothing_for_other_sets(monkeypatch):
    """Pairs of unrelated sets with one signature in common: the work follows their number, not its square."""
    places = []
    roots = J.roots
    monkeypatch.setattr(J, "roots", lambda n, links: places.append(n) or roots(n, links))
    sets = 400
    bucket = pa.record_batch({
        "bucket": np.zeros(sets, np.int64), "id": np.arange(sets), "size": np.full(sets, 10),
        "sketch": [bytes(8), b"\xff" * 8] * (sets // 2),
        "signatures": [np.uint64(i // 2).tobytes() for i in range(sets)],
    })
    assert sum(links.num_rows for links in J._near_sets(80)(iter([bucket]))) == 0
    assert sum(places) < 10 * sets


def test_odd_rows(spark):
    docs = odd(spark)
    rows = J.group(docs).collect()
    assert len(rows) == docs.count()
    sizes = {r["doc"]: r["n_shingles"] for r in rows}
    assert [sizes[i] for i in range(9)] == [0, 0, 0, 997, 1, 1, 1, 1, 8]
    component = {r["doc"]: r["component"] for r in rows}
    assert component[5] == 4 and component[0] == 0 and component[1] == 1
    assert J.group(docs.limit(0)).count() == 0
