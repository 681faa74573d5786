"""Operators that compare documents, against brute-force versions and bounds."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.cases import documents, odd
from zonepulse.llm import class_lm, line_quality, simhash, source_mix


def repeated(words: list[str]) -> int:
    """Words in five-word windows that occur twice or more."""
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)})


def test_repeated_windows():
    draw = random.Random(3)
    for _ in range(3000):
        words = draw.choices("abc", k=draw.randint(0, 40))
        assert line_quality.repeated_window_words([w.encode() for w in words]) == repeated(words)
    many = [f"w{i}" for i in range(20_000)] * 2
    assert line_quality.repeated_window_words([w.encode() for w in many]) == 40_000


def test_common_lines_go_and_depleted_documents_with_them(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    own = [" ".join(letters[i % 26] + letters[i // 26] + letters[k] for k in range(14)) for i in range(60)]
    menu = "Home  News About Contact Us today 12 new items"
    pages = [f"{x}\n{menu}" for x in own[:40]] + own[40:]
    copies = [own[0]] * 30  # equal texts are one document
    depleted = [f"{menu}\n{menu.lower()} \nxx y{i}" for i in range(3)]
    docs = documents(spark, [*pages, *copies, *depleted])
    judged = {r["doc"]: r for r in line_quality.judge(docs).collect()}
    assert judged[0]["words_lost"] == 0, "the first document keeps the line"
    assert all(judged[i]["words_lost"] == 9 and judged[i]["kept"] for i in range(1, 40))
    assert all(judged[i]["kept"] for i in range(40, 90))
    assert not any(judged[i]["kept"] for i in range(90, 93))
    left = {r["doc_id"]: r for r in line_quality.clean(docs).collect()}
    assert (left[0]["text"], left[1]["text"], left[1]["size"]) == (pages[0], own[1], "own")
    assert set(left) == set(range(90))


def test_counts_of_quality_rules(spark):
    texts = ["a #b\n\na #b\n *", "x y \x1c z", None]
    rows = {r["doc"]: r for r in line_quality.judge(documents(spark, texts)).collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert [rows[0][c] for c in names] == [5, 7, 3, 1, 0, True]
    assert [rows[1][c] for c in names] == [3, 5, 0, 0, 0, True]
    assert [rows[2][c] for c in names] == [0, 0, 0, 0, 0, True]


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket", [2, 20_000])
def test_fingerprint_components(spark, bucket):
    draw = random.Random(4)
    texts: list[str] = ["", "one", "Two Words", "a b c", "É a b c d"]
    for _ in range(25):
        words = [draw.choice("abcdefghij") * draw.randint(1, 4) for _ in range(150)]
        for _ in range(draw.randint(1, 6)):
            texts.append(" ".join(words))
            words[draw.randrange(150)] = "new"
    rows = {r["doc"]: r for r in simhash.group(documents(spark, texts), bucket=bucket).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [rows[i]["print"] % 2**64 for i in range(len(texts))] == prints
    smallest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for k, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    smallest[i] = min(smallest[i], smallest[k])
    assert [rows[i]["component"] for i in range(len(texts))] == smallest
    kept = simhash.keep_first(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(smallest))


def test_trie_join_finds_every_pair():
    draw, numbers = random.Random(1), np.random.default_rng(1)
    for _ in range(30):
        centres = [int(x) for x in numbers.integers(0, 2**63, 5)]
        keys = {draw.choice(centres) ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for _ in range(90)}
        keys = np.array(sorted(keys), np.uint64)
        buckets = np.sort(numbers.integers(0, 3, len(keys)))
        order = np.lexsort((keys, buckets))
        keys = keys[order]
        found = {tuple(sorted(p)) for x in simhash.trie_links(keys, buckets, 3, pairs=50) for p in x.T.tolist()}
        assert found == {
            (i, k) for i in range(len(keys)) for k in range(i + 1, len(keys))
            if buckets[i] == buckets[k] and (int(keys[i]) ^ int(keys[k])).bit_count() <= 3
        }


def test_long_chains_are_one_component(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["root"] for r in simhash.components(edges).collect()} == {0}


def plain_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Shares by weight; what exceeds a source's limit is shared anew among the others."""
    target, full = [0.0] * len(sizes), set()
    while True:
        free = [i for i in range(len(sizes)) if i not in full]
        rest = total - sum(most * sizes[i] for i in full)
        for i in free:
            target[i] = rest * weights[i] / sum(weights[k] for k in free)
        over = {i for i in free if target[i] > most * sizes[i] + 1e-9}
        if not over:
            return target
        full |= over
        for i in over:
            target[i] = most * sizes[i]


def test_mix_meets_targets_and_repeats_itself(spark):
    draw = random.Random(6)
    names = ["b", "a", None, "c", "Z", "é"]
    sources = draw.choices(names, weights=[20, 3, 5, 1, 8, 2], k=900)
    texts = [" ".join(["w"] * draw.randint(0, 60)) for _ in sources]
    docs = documents(spark, texts, sources)
    rows = source_mix.taken(docs, (3, 1, 2), 1.5, 2).collect()
    assert len(rows) == 900
    size, got = Counter(), Counter()
    for r in rows:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        size[r["source"]] += r["size"]
        got[r["source"]] += r["taken"]
    order = [*sorted((n for n in names if n is not None), key=lambda n: n.encode()), None]
    expected = plain_targets([size[n] for n in order], [3, 1, 2, 3, 1, 2], 1.5 * sum(size.values()), 2)
    for name, target in zip(order, expected):
        assert {round(r["target"], 6) for r in rows if r["source"] == name} == {round(target, 6)}
        assert abs(got[name] - target) <= 60
    again = source_mix.taken(docs.repartition(7), (3, 1, 2), 1.5, 2).collect()
    assert sorted((r["doc"], r["taken"]) for r in again) == sorted((r["doc"], r["taken"]) for r in rows)
    shards = source_mix.mix(docs, (3, 1, 2), 1.5, 2, shard_words=5_000).withColumn("task", F.spark_partition_id())
    mixed = shards.collect()
    assert len({r["task"] for r in mixed}) == len({r["mix_shard"] for r in mixed}) == len({(r["task"], r["mix_shard"]) for r in mixed})
    times = Counter(r["doc_id"] for r in mixed)
    assert all(times[r["doc"]] * r["size"] == r["taken"] for r in rows)
    assert len({r["mix_shard"] for r in mixed}) > 1


def test_small_sources_come_as_near_as_one_document_allows(spark):
    sizes = {"a": [900, 700, 650], "b": [40, 3000], "c": [500] * 9}
    texts = [("w " * n, source) for source, each in sizes.items() for n in each]
    rows = source_mix.taken(documents(spark, *map(list, zip(*texts))), (3, 1, 2), 1.5, 2).collect()
    for source, each in sizes.items():
        own = [r for r in rows if r["source"] == source]
        gap = sum(r["taken"] for r in own) - own[0]["target"]
        addable = [r["size"] for r in own if r["taken"] < 2 * r["size"]]
        assert all(abs(gap) <= abs(gap + size) for size in addable)


def test_splitting_tree_keeps_quotas_and_draws_hypergeometrically(spark):
    quotas = {0: 500, 1: 30, 2: 1, 3: 0}
    table = spark.createDataFrame(list(quotas.items()), "number int, quota bigint")
    shards = defaultdict(Counter)
    for r in source_mix.split_quotas(table, 7, 1).collect():
        shards[r["shard"]][r["number"]] += r["quota"]
    assert len(shards) == 7
    assert all(sum(s[k] for s in shards.values()) == n for k, n in quotas.items())
    assert max(sum(s.values()) for s in shards.values()) - min(sum(s.values()) for s in shards.values()) <= 3
    # the counts at evenly spaced chances follow the exact distribution
    counts = spark.range(20_000).select(
        source_mix.hypergeometric(F.lit(40), F.lit(12), F.lit(15), (F.col("id") + 0.5) / 20_000).alias("k")
    )
    seen = {r["k"]: r["count"] / 20_000 for r in counts.groupBy("k").count().collect()}
    for k in range(13):
        exact = math.comb(12, k) * math.comb(28, 15 - k) / math.comb(40, 15)
        assert abs(seen.get(k, 0) - exact) < 2e-4


def sentences(draw: random.Random, n: int) -> list[str]:
    """Texts of a small invented language whose words come in classes."""
    nouns, verbs, names = ([f"{c}{i}" for i in range(40)] for c in "nvp")
    return [
        " ".join(f"the {draw.choice(nouns)} {draw.choice(verbs)} {draw.choice(names)} ." for _ in range(12)) for _ in range(n)
    ]


def test_class_model_beats_single_words_and_is_a_distribution(spark):
    draw = random.Random(8)
    texts = [*sentences(draw, 300), "", "never seen before"]
    docs = documents(spark, texts)
    train = F.col("doc_id") % 5 != 0
    rows = {r["doc"]: r for r in class_lm.perplexity(docs, train, clustered_words=100, classes=6, chunk_tokens=900).collect()}
    counts: Counter = Counter()
    for i, text in enumerate(texts):
        if i % 5:
            counts.update([*text.lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        tokens = [*text.lower().split(), None]
        base = sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens)
        assert math.isclose(rows[i]["base_score"], base, rel_tol=1e-9)
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert (rows[i]["train_tokens"], rows[i]["held_out"]) == (n, i % 5 == 0)
    held_out = [r for r in rows.values() if r["held_out"]]
    per_token = [sum(r[c] for r in held_out) / sum(r["n_tokens"] for r in held_out) for c in ("score", "base_score")]
    assert per_token[0] > per_token[1] + 0.3


def test_words_after_the_first_are_classed_by_their_neighbours(spark):
    texts = sentences(random.Random(8), 300)
    docs = documents(spark, texts)
    rows = class_lm.perplexity(docs, F.col("doc_id") % 5 != 0, clustered_words=8, classes=8, chunk_tokens=900)
    held_out = rows.filter("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (held_out[0] - held_out[1]) / held_out[2] > 0.3


def test_pairs_are_counted_once_for_all_passes(spark):
    many = " ".join(f"w{i}" for i in range(class_lm.BLOCK_WORDS + 500))
    texts = [*sentences(random.Random(6), 120), *[many] * 6, "", None, "same same same same", "once twice twice"]
    docs, learn = documents(spark, texts), F.col("doc_id") % 5 != 0
    coded, first, words, _, _, ends = class_lm.coded_chunks(docs, learn, "doc_id", "text", 3, 500)
    expected: Counter = Counter()
    for row in coded.collect():
        places, _, starts = class_lm._streams(row.asDict(), ends, words + class_lm.LEAST_SEEN - 1)
        for start, stop, train in zip(starts, [*starts[1:], len(places)], row["train"]):
            if train:
                expected.update(zip([words + class_lm.LEAST_SEEN - 1, *places[start : stop - 1]], places[start:stop]))
    pairs = class_lm.word_pairs(coded, first, words, ends)
    found, back = Counter(), Counter()
    for block, n, packed in pairs.counts.collect():
        for count, other, at in zip(*class_lm._unpacked(packed, n, np.int64, np.int32, np.int32)):
            place = block * class_lm.BLOCK_WORDS + at
            if place < pairs.shift:
                found[place, other] += count
            else:
                back[other, place - pairs.shift] += count
    assert found == expected
    assert back == Counter({(a, b): n for (a, b), n in expected.items() if a != b and b < words and b not in first})


def test_exchange_finds_word_classes():
    draw = random.Random(9)
    stream = [w for t in sentences(draw, 400) for w in t.split()]
    place = {w: i for i, w in enumerate(dict.fromkeys(stream))}
    bigrams = np.zeros((len(place) + 1,) * 2)
    for a, b in zip(stream, stream[1:]):
        bigrams[place[a], place[b]] += 1
    of = class_lm.exchange(bigrams, len(place), 5)
    groups = defaultdict(set)
    for word, i in place.items():
        groups[of[i]].add(word[0])
    assert all(len(kinds) == 1 for kinds in groups.values())


def alike(seed: int, scale: float) -> np.ndarray:
    """Made-up counts of 24 places after each other, many of which have the same neighbours."""
    draw = np.random.default_rng(seed)
    share = draw.random(24)
    counts = np.floor(np.outer(share, share) * scale * draw.integers(0, 3, (24, 24)))
    counts[:8], counts[:, :8] = counts[0], counts[:, :1]
    return counts


def reached(bigrams: np.ndarray, of: np.ndarray, n: int) -> float:
    table = np.zeros((n, n))
    np.add.at(table, (of[:, None], of[None, :]), bigrams)
    return class_lm.likelihood(table)


@pytest.mark.parametrize("scale", [10, 1e4, 1e8])
def test_exchange_ends_where_no_move_is_better(scale):
    for seed in range(8):
        bigrams = alike(seed, scale)
        of = class_lm.exchange(bigrams, 22, 6)
        now = reached(bigrams, of, 8)
        for word in range(22):
            for other in range(6):
                moved = of.copy()
                moved[word] = other
                assert reached(bigrams, moved, 8) <= now + 1e-9 * abs(now)


def test_words_join_the_class_that_makes_the_text_likeliest():
    for seed in range(8):
        bigrams, n, used = alike(seed, 1000), 8, 6
        of = np.random.default_rng(seed).integers(0, n, 24)
        table, seen = np.zeros((n, n)), np.zeros((24, 2 * n + 1))
        np.add.at(table, (of[:, None], of[None, :]), bigrams)
        for word in range(24):
            others = np.arange(24) != word
            np.add.at(seen[word], of[others], bigrams[word, others])
            np.add.at(seen[word], n + of[others], bigrams[others, word])
            seen[word, 2 * n] = bigrams[word, word]
        for word, best in enumerate(class_lm.best_classes(seen, of, table, used)):
            found = [reached(bigrams, np.where(np.arange(24) == word, c, of), n) for c in range(used)]
            assert found[best] >= max(found) - 1e-6


def test_odd_and_missing_rows(spark):
    docs = odd(spark)
    n = docs.count()
    for frame, rows in ((docs, n), (docs.limit(0), 0)):
        assert line_quality.judge(frame).count() == rows
        assert line_quality.clean(frame).columns == docs.columns
        assert simhash.group(frame).count() == rows
        assert simhash.keep_first(frame).columns == docs.columns
        assert source_mix.taken(frame, (3, 1, 2), 1.5, 2).count() == rows
        assert source_mix.mix(frame, (3, 1, 2), 1.5, 2).count() >= 0
        scored = class_lm.perplexity(frame, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
        assert scored.filter("score > 0 OR isnan(score) OR score IS NULL").count() == 0
        assert scored.count() == rows
