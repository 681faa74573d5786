"""Near duplicates: SimHash fingerprints a few bits apart, joined over binary tries.

Texts that share most of their word shingles get 64-bit fingerprints that
differ in a few bits.  Two fingerprints within three bits of each other agree on
at least one of four quarters of the bits, so fingerprints are dealt out by the
value of each quarter.  Within such a bucket they form a binary trie that is
joined with itself: pairs of nodes descend together, differing bits add up, and
a pair is dropped once it has more than allowed.  A bucket too large for one
task is dealt out again by quarters of its remaining bits, which loses no pair.

Linked fingerprints form components.  Each bucket reports a spanning forest of
its links, so output grows with the fingerprints and never with the pairs.

Defined results: null and empty texts have fingerprint zero, which is linked
like any other; equal texts and repeated rows share a component; a table without
rows gives none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.tables import arrow_function, joined, saved

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Distinct fingerprints of a bucket that one task joins.
BUCKET = 20_000
#: Times that larger buckets are dealt out again; what is still larger then takes a task longer.
SPLITS = 3
#: Node pairs that descend at a time.
PAIRS = 500_000

BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Each bit is set if more than half of the shingles' hashes have it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)]
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    by_byte = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(by_byte[:, i], minlength=256) @ BITS_OF_BYTE for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, text_col: str, shingle_words: int):
    """Column of signed 64-bit fingerprints of ``text_col``."""

    @arrow_function(pa.int64())
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x, shingle_words) for x in texts.to_pylist()], pa.int64())

    return of_texts(text_col)


def quarters(free: int, parts: int) -> list[int]:
    """``parts`` masks that split the set bits of ``free`` evenly."""
    bits = [1 << i for i in range(64) if free >> i & 1]
    return [sum(bits[len(bits) * i // parts : len(bits) * (i + 1) // parts]) for i in range(parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def trie_links(keys: np.ndarray, buckets: np.ndarray, max_bits: int, pairs: int = PAIRS) -> Iterator[np.ndarray]:
    """Pairs of places in ``keys`` of one bucket that differ in at most ``max_bits`` bits.

    ``keys`` are sorted within each bucket, and buckets are contiguous.  A trie
    node is a range of keys that share their leading bits; its halves are found
    from a running count of zeros in the next bit.
    """
    edges = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1], True])
    first, after = edges[:-1], edges[1:]
    many = after - first > 1
    # left node, right node, bits that differ so far, next bit
    stack = [(first[many], after[many], first[many], after[many], np.zeros(many.sum(), np.int8), 63)]
    zeros: dict[int, np.ndarray] = {}
    while stack:
        a0, a1, b0, b1, off, bit = stack.pop()
        if len(a0) > pairs:
            half = len(a0) // 2
            stack.append((a0[:half], a1[:half], b0[:half], b1[:half], off[:half], bit))
            stack.append((a0[half:], a1[half:], b0[half:], b1[half:], off[half:], bit))
            continue
        leaves = (a1 - a0 == 1) & (b1 - b0 == 1)
        if leaves.any() or bit < 0:
            ends = leaves if bit >= 0 else np.ones(len(a0), bool)
            a, b = a0[ends], b0[ends]
            near = (np.bitwise_count(keys[a] ^ keys[b]) <= max_bits) & (a != b)
            if near.any():
                yield np.stack([a[near], b[near]])
            a0, a1, b0, b1, off = (x[~ends] for x in (a0, a1, b0, b1, off))
        if not len(a0):
            continue
        if bit not in zeros:
            zeros[bit] = np.r_[0, np.cumsum((keys >> np.uint64(bit)) & np.uint64(1) == 0)]
        count = zeros[bit]
        am, bm = a0 + count[a1] - count[a0], b0 + count[b1] - count[b0]
        apart = a0 != b0
        children = [
            (a0, am, b0, bm, off), (am, a1, bm, b1, off), (a0, am, bm, b1, off + 1),
            tuple(x[apart] for x in (am, a1, b0, bm, off + 1)),  # within one node the mirror image suffices
        ]
        a0, a1, b0, b1, off = (np.concatenate(x) for x in zip(*children))
        live = (a1 > a0) & (b1 > b0) & (off <= max_bits) & ((a0 != b0) | (a1 - a0 > 1))
        if live.any():
            stack.append((a0[live], a1[live], b0[live], b1[live], off[live], bit - 1))


def roots(n: int, links: Iterable[np.ndarray]) -> np.ndarray:
    """The smallest place that each of ``n`` places is linked to, over any number of links."""
    root = np.arange(n)
    for a, b in links:
        while True:
            ra, rb = root[a], root[b]
            split = ra != rb
            if not split.any():
                break
            a, b, ra, rb = a[split], b[split], ra[split], rb[split]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(above := root[root], root):
                root = above
    return root


def _forests(max_bits: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Spanning forests of whole buckets; the last bucket of a batch may go on in the next."""
        held: list[pa.RecordBatch] = []

        def solved(table: pa.Table) -> pa.RecordBatch:
            keys = table["print"].to_numpy().view(np.uint64)
            changes = np.zeros(len(keys), bool)
            for name in ("mask", "part"):
                column = table[name].to_numpy()
                changes[1:] |= column[1:] != column[:-1]
            bucket = np.cumsum(changes)
            order = np.lexsort((keys, bucket))
            keys = keys[order]
            root = roots(len(keys), trie_links(keys, bucket, max_bits))
            own = np.flatnonzero(root != np.arange(len(keys)))
            signed = keys.view(np.int64)
            return pa.record_batch([pa.array(signed[own]), pa.array(signed[root[own]])], schema=schema)

        for batch in batches:
            if not batch.num_rows:
                continue
            mask, part = (batch[name].to_numpy() for name in ("mask", "part"))
            last = np.flatnonzero((mask != mask[-1]) | (part != part[-1]))
            cut = int(last[-1]) + 1 if len(last) else 0
            if held and (cut or (held[-1]["part"][-1], held[-1]["mask"][-1]) != (batch["part"][0], batch["mask"][0])):
                yield solved(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = [batch.slice(cut)]
            elif cut:
                yield solved(pa.Table.from_batches([batch.slice(0, cut)]))
                held = [batch.slice(cut)]
            else:
                held.append(batch)
        if held:
            yield solved(pa.Table.from_batches(held))

    return link


def links(prints: DataFrame, max_bits: int = MAX_BITS, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other, directly or over others.

    ``prints`` has distinct fingerprints in column ``print``.
    """
    parts = max_bits + 1
    fixed = quarters((1 << 64) - 1, parts)
    rows = prints.withColumn("mask", F.explode(F.array(*(F.lit(_signed(m)) for m in fixed))))
    rows = rows.withColumn("part", F.col("print").bitwiseAND(F.col("mask")))
    found = []
    for _ in range(SPLITS):
        counts = rows.groupBy("mask", "part").count()
        large = saved(counts.filter(F.col("count") > bucket).select("mask", "part"), "large-buckets")
        if large.isEmpty():
            break
        found.append(rows.join(large, ["mask", "part"], "left_anti"))
        finer = {m: [m | q for q in quarters(~m & (1 << 64) - 1, parts)] for m in fixed}
        table = F.create_map(
            *(x for m, qs in finer.items() for x in (F.lit(_signed(m)), F.array(*(F.lit(_signed(q)) for q in qs))))
        )
        rows = rows.join(large, ["mask", "part"], "left_semi").select("print", F.explode(table[F.col("mask")]).alias("mask"))
        rows = rows.withColumn("part", F.col("print").bitwiseAND(F.col("mask")))
        fixed = [q for qs in finer.values() for q in qs]
    found.append(rows)
    buckets = found[0]
    for more in found[1:]:
        buckets = buckets.unionByName(more)
    dealt = buckets.repartition("mask", "part").sortWithinPartitions("mask", "part")
    return dealt.mapInArrow(_forests(max_bits), "a bigint, b bigint")


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has an edge: node, root.

    ``edges`` has columns a and b.  Every round links each node's larger
    neighbours, then its smaller ones, to the smallest of them, until all hang
    on their root directly.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.filter("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        smaller = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b").unionByName(
            least.select("a", F.col("least").alias("b"))
        )
        after = saved(smaller.distinct(), "links")
        if after.count() == edges.count() and after.exceptAll(edges).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = after


def group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, bucket: int = BUCKET,
) -> DataFrame:
    """One row per document: doc, text_hash, print (signed fingerprint), root (a fingerprint that
    names its component) and component (the smallest doc in it)."""
    marked = saved(
        docs.select(
            F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_hash"),
            fingerprints(docs, text_col, shingle_words).alias("print"),
        ),
        "fingerprints",
    )
    first = saved(marked.groupBy("print").agg(F.min("doc").alias("first")), "distinct-fingerprints")
    root = components(links(first.select("print"), max_bits, bucket))
    rooted = first.join(root.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    classes = rooted.join(smallest, "root").select("print", "root", "component")
    return marked.join(classes, "print").select("doc", "text_hash", "print", "root", "component")


def keep_first(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id; columns as in ``docs``.

    Rows that repeat that document are reduced to one.  A document without an id
    stays only if its whole component has none.
    """
    grouped = group(docs, id_col, text_col, shingle_words, max_bits)
    keep = saved(
        grouped.filter(F.col("doc").eqNullSafe(F.col("component")))
        .groupBy("root", "text_hash").agg(F.first("doc").alias("doc"), F.count("*").alias("rows"))
        .groupBy("root").agg(F.min_by(F.struct("doc", "text_hash", "rows"), "text_hash").alias("kept")).select("kept.*"),
        "kept-documents",
    )
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_hash"))
    kept = joined(rows, keep, ["doc", "text_hash"], "left_semi")
    if not keep.filter("rows > 1").isEmpty():
        kept = kept.dropDuplicates(["doc", "text_hash"])
    return kept.select("row.*")
