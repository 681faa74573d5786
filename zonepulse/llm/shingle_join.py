"""Texts that share most of their word shingles, joined exactly by PartEnum signatures.

Two sets link when their intersection is at least a given percentage of their
union.  Sets of similar size that do so differ in few shingles.  The domain of all
shingles is therefore cut into so many partitions that two linked sets differ
by at most one shingle in one of them.  Each partition is cut into three parts,
and a set gets a signature for every two of the three: linked sets share one, however
their differences fall.  The number of partitions follows from the size, so
signatures are made per band of sizes, and no pair of sizes that can link is missed.

A signature for no shingles at all tells nothing: a fixed part of all unrelated sets
has it.  There are therefore some partitions to spare.  Linked sets then differ by at
most one shingle in one partition more than are spare, so a set with such signatures
in no more partitions than that is found by its others, and has only those.

1. Sets that share a signature are compared by a parity sketch, which can only
   understate how far they differ.  This leaves families of sets that may link.
2. Within each family the sets themselves are compared.  A family too large for
   one task is compared with a block of its sets at a time.

Only sets outside the largest group found so far still need to be compared with all
others, so thousands of near copies cost little more than one comparison each.
Both steps report a spanning forest of links, never all pairs.  Equal sets, such as
those of exact copies, are one set from the start.

Defined results: null texts and texts without words have an empty set, which links
with nothing.  A text with fewer words than a shingle has one shingle of all its
words.  Repeated rows link like copies.  A table without rows gives none.  Shingles
and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.simhash import components, roots
from zonepulse.llm.tables import joined, saved

SHINGLE_WORDS = 5
#: Least intersection of linked sets, in percent of their union.
PERCENT = 80
#: Parts of each partition of the domain; a signature leaves out one of them.
PARTS = 3
#: Partitions needed for each spare one.
NEEDED_PER_SPARE = 8
#: Ratio between the sizes at which neighbouring bands begin, in percent.
BAND = 125
#: Buckets that a set's signatures in one band are dealt out to.
BUCKETS = 4
#: Bytes of signatures and sketches that one task compares at a time.
BUCKET_BYTES = 128 << 20
#: Sets compared with all others of their group at a time.
BLOCK = 64
#: Shingles of a family that one task holds.
FAMILY_SHINGLES = 8_000_000
#: Size of the table of bits that tells which texts are surely in no family.
FILTER_BITS = 1 << 23
#: Sets of larger families that every task compares its own sets with at a time.
PIVOTS = 256


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different numbers stay different."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, words_each: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct word shingles of ``text``."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    words_each = min(words_each, len(words))
    found = np.full(len(words) - words_each + 1, words_each, np.uint64)
    for i in range(words_each):
        found = found * np.uint64(0x8CB92BA72F3D8DD7) + hashes[i : i + len(found)]
    return np.unique(mixed(found))


def set_id(hashes: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())).view(np.int64))


class Bands:
    """Ranges of set sizes; linked sets meet in the band that begins with the smaller one's size.

    Band i holds sizes from ``first[i]`` to ``top[i]``: those it is named for and
    those of larger sets that link with them.  ``differ[i]`` is the most by which two
    such sets can differ.
    """

    def __init__(self, largest: int, percent: int) -> None:
        first = [1]
        while first[-1] <= largest:
            first.append(max(first[-1] + 1, first[-1] * BAND // 100))
        last = np.array(first[1:]) - 1
        self.first = np.array(first[:-1])
        self.top = last * 100 // percent
        self.differ = (last + self.top) * (100 - percent) // (100 + percent)

    def of(self, size: int) -> range:
        """Bands that hold sets of ``size``."""
        return range(int(np.searchsorted(self.top, size)), int(np.searchsorted(self.first, size, "right")))

    def needed(self, band: int) -> int:
        """So many partitions that two sets differ by at most one shingle in one of them."""
        return (int(self.differ[band]) + 2) // 2

    def spare(self, band: int) -> int:
        """Partitions beyond those; each is one more in which two sets differ by at most one shingle."""
        return (self.needed(band) + NEEDED_PER_SPARE // 2) // NEEDED_PER_SPARE

    def partitions(self, band: int) -> int:
        return self.needed(band) + self.spare(band)

    def sketch_bits(self, band: int) -> int:
        return -(-int(self.top[band]) // 64) * 64


def signatures(hashes: np.ndarray, partitions: int, parts: int) -> np.ndarray:
    """For each partition of the domain, one signature for the shingles outside each of its parts."""
    cells = partitions * parts
    cell = ((hashes >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)).astype(np.int64)
    ends = np.cumsum(np.bincount(cell, minlength=cells))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes), dtype=np.uint64)])[np.r_[0, ends]]
    inside = np.diff(sums).reshape(partitions, parts)
    content = inside.sum(1, keepdims=True, dtype=np.uint64) - inside if parts > 1 else inside
    return mixed(content.ravel() + mixed(np.arange(1, cells + 1, dtype=np.uint64)))


def telling(found: np.ndarray, parts: int, spare: int) -> np.ndarray:
    """Which of a set's signatures it has to be found by.

    Those for no shingles are left out, unless they lie in more than ``spare``
    partitions.  Two linked sets that both have so many keep theirs and share one.
    """
    empty = found == mixed(mixed(np.arange(1, len(found) + 1, dtype=np.uint64)))
    few = np.count_nonzero(empty.reshape(-1, parts).any(1)) <= spare
    return ~empty if few else np.ones(len(found), bool)


def parity_sketch(hashes: np.ndarray, bits: int) -> bytes:
    """A bit per residue, set if an odd number of shingles have it: each difference flips one bit at most."""
    return np.packbits(np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def connect(n: int, links: Callable[[np.ndarray], np.ndarray], root: np.ndarray | None = None) -> np.ndarray:
    """The smallest of ``n`` things that each is linked to, over any number of links.

    ``links`` tells for some of them which of all they link with.  Two things in
    different groups cannot both be in the largest one, so its members need not ask.
    """
    places = np.arange(n)
    root = places if root is None else root
    asked = np.zeros(n, bool)
    while True:
        waiting = np.flatnonzero(~asked & (root != np.bincount(root).argmax()))[:BLOCK]
        if not len(waiting):
            return root
        asked[waiting] = True
        a, b = np.nonzero(links(waiting))
        root = roots(n, [np.stack([places, root]), np.stack([waiting[a], b])])


def highest(above: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Where each of ``places`` ends up by going from place to the one above it."""
    while not np.array_equal(higher := above[places], places):
        places = higher
    return places


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of each value of ``key``, which lie together but may go on over several batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if not len(keys):
            continue
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1][key][-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip([0, *cuts], [*cuts, len(keys)]):
            held.append(batch.slice(start, end - start))
            if end < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def numbers(column: pa.ChunkedArray, dtype: type = np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Packed numbers of all rows in a row, and how many each row has."""
    packed = column.to_pylist()
    lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(packed), dtype), lengths


LINKS = "a bigint, b bigint"


def forest(ids: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    """A link (a, b) from each thing to the root of its group, other than from the root itself."""
    own = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(ids[root[own]])], names=["a", "b"])


def _signed_sets(bands: Bands, splits: list[int], words_each: int):
    names = ["bucket", "id", "size", "sketch", "signatures"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        rows: list[tuple] = []
        waiting = 0
        for batch in batches:
            for text in batch["text"]:
                hashes = shingles(text.as_py(), words_each)
                own = set_id(hashes)
                if not len(hashes) or own in seen:
                    continue
                seen.add(own)
                for band in bands.of(len(hashes)):
                    partitions = bands.partitions(band)
                    parts = PARTS if bands.differ[band] else 1
                    found = signatures(hashes, partitions, parts)
                    sketch = parity_sketch(hashes, bands.sketch_bits(band))
                    places = np.flatnonzero(telling(found, parts, bands.spare(band)))
                    found, bucket = found[places], places // parts * BUCKETS // partitions
                    bucket = bucket * splits[band] + (found % np.uint64(splits[band])).astype(np.int64)
                    order = np.argsort(bucket, kind="stable")
                    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                    for at, some in zip(bucket[order[starts]].tolist(), np.split(found[order], starts[1:])):
                        rows.append((band << 40 | at, own, len(hashes), sketch, some.tobytes()))
                        waiting += len(sketch) + some.nbytes
                if waiting > 16 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)
                    rows, waiting = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)

    return sign


def _near_sets(percent: int):
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "bucket"):
            ids, first = np.unique(group["id"].to_numpy(), return_index=True)
            group = group.take(first)
            sizes = group["size"].to_numpy()
            sketch = numbers(group["sketch"])[0].reshape(len(ids), -1)
            found, lengths = numbers(group["signatures"])

            def may_link(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                differ = np.bitwise_count(sketch[a] ^ sketch[b]).sum(-1, dtype=np.int64)
                return differ * (100 + percent) <= (sizes[a] + sizes[b]) * (100 - percent)

            order = np.argsort(found)
            found, owner = found[order], np.repeat(np.arange(len(ids)), lengths)[order]
            same = found[1:] == found[:-1]
            pairs = np.unique(np.stack([owner[:-1][same], owner[1:][same]], 1), axis=0)
            links = []
            for at in range(0, len(pairs), 1 << 16):
                a, b = pairs[at : at + (1 << 16)].T
                near = may_link(a, b)
                links.append(np.stack([a[near], b[near]]))
            root = roots(len(ids), links)
            # sets that share a signature but are not connected yet
            starts = np.flatnonzero(np.r_[True, ~same])[: len(found)]
            ends = np.r_[starts[1:], len(found)]
            if len(starts):
                open_ = np.minimum.reduceat(root[owner], starts) < np.maximum.reduceat(root[owner], starts)
                for start, end in zip(starts[open_], ends[open_]):
                    members = np.unique(owner[start:end])
                    top = highest(root, members)
                    known = np.unique(top, return_index=True, return_inverse=True)
                    if len(known[0]) < 2:
                        continue
                    joint = connect(len(members), lambda some: may_link(members[some, None], members), known[1][known[2]])
                    # only the roots of members change, so a group costs nothing for the other sets
                    least = top.copy()
                    np.minimum.at(least, joint, top)
                    root[top] = least[joint]
            yield forest(ids, highest(root, np.arange(len(ids))))

    return near


def linked_sets(hashes: np.ndarray, lengths: np.ndarray, percent: int) -> np.ndarray:
    """Groups of sets, given one after another, that are connected by links."""
    shingle = np.unique(hashes, return_inverse=True)[1]
    starts = np.cumsum(lengths) - lengths

    def links(some: np.ndarray) -> np.ndarray:
        out = np.zeros((len(some), len(lengths)), bool)
        for row, i in zip(out, some):
            has = np.zeros(shingle.max() + 1, np.int64)
            has[shingle[starts[i] : starts[i] + lengths[i]]] = 1
            both = np.add.reduceat(has[shingle], starts)
            row[:] = 100 * both >= percent * (lengths + lengths[i] - both)
        return out

    return connect(len(lengths), links)


def _family_links(percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for family in whole_groups(batches, "root"):
            yield forest(family["id"].to_numpy(), linked_sets(*numbers(family["shingles"]), percent))

    return link


def large_family_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect the sets (root, id, shingles) of families of any size.

    Every round compares all sets with a block of those that are not in their family's
    largest group so far and have not been compared yet.
    """
    spark = sets.sparkSession
    found, asked = spark.createDataFrame([], LINKS), spark.createDataFrame([], "id bigint")
    while True:
        group = components(found).select(F.col("node").alias("id"), F.col("root").alias("group"))
        grouped = sets.select("root", "id").join(group, "id", "left").withColumn("group", F.coalesce("group", "id"))
        largest = grouped.groupBy("root", "group").count().groupBy("root").agg(F.max_by("group", F.struct("count", "group")).alias("largest"))
        outside = grouped.join(largest, "root").where("group <> largest").join(asked, "id", "left_anti")
        chosen = sets.join(outside.select("id").orderBy("id").limit(PIVOTS), "id", "left_semi").toArrow()
        if not chosen.num_rows:
            return found
        shared = spark.sparkContext.broadcast({
            name: [column.to_numpy() for column in (chosen["root"], chosen["id"])] if name == "keys"
            else [np.frombuffer(x, np.uint64) for x in chosen["shingles"].to_pylist()]
            for name in ("keys", "sets")
        })

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (families, ids), pivots = shared.value["keys"], shared.value["sets"]
            for batch in batches:
                hashes, lengths = numbers(batch["shingles"])
                starts = np.cumsum(lengths) - lengths
                for family, own, pivot in zip(families, ids, pivots):
                    place = np.searchsorted(pivot, hashes).clip(max=len(pivot) - 1)
                    both = np.add.reduceat((pivot[place] == hashes).astype(np.int64), starts)
                    near = 100 * both >= percent * (lengths + len(pivot) - both)
                    near &= (batch["root"].to_numpy() == family) & (batch["id"].to_numpy() != own)
                    others = batch["id"].to_numpy()[near]
                    yield pa.RecordBatch.from_arrays([pa.array(others), pa.array(np.full(len(others), own))], names=["a", "b"])

        found = saved(found.unionByName(sets.mapInArrow(compare, LINKS)), "family-links")
        asked = saved(asked.unionByName(spark.createDataFrame(chosen.select(["id"]))), "compared-sets")


def possibly_in(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` (a hash) no row of ``members`` has.

    A table of bits, one for each remainder of the hash, is small enough for every
    task whatever the tables' sizes, so what it excludes need not be shuffled to be joined.
    """
    bit = F.pmod(key, F.lit(FILTER_BITS))
    bits = members.groupBy(F.bitmap_bucket_number(bit).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits")
    )
    position = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        rows.withColumn("_bucket", F.bitmap_bucket_number(bit))
        .join(F.broadcast(bits), "_bucket")
        .where(F.getbit(byte, (position % 8).cast("int")) == 1)
        .drop("_bucket", "_bits")
    )


def group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT, bucket_bytes: int = BUCKET_BYTES, family_shingles: int = FAMILY_SHINGLES,
) -> DataFrame:
    """One row per document: doc, n_shingles, and component, the smallest doc it is connected to by links."""

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py(), shingle_words) for text in batch["text"]]
            columns = [pa.array([len(x) for x in found], pa.int64()), pa.array(map(set_id, found), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["text_hash"], *columns], names=["doc", "text_hash", "size", "id"])

    texts = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    doc_type = texts.schema["doc"].dataType.simpleString()
    marked = saved(texts.mapInArrow(sized, f"doc {doc_type}, text_hash bigint, size bigint, id bigint"), "shingle-sets")

    # one row per size of set; bands that hold many sets are split further
    sizes = marked.where("size > 0").groupBy("size").count().toArrow()
    size, count = sizes["size"].to_numpy(), sizes["count"].to_numpy()
    bands = Bands(int(size.max(initial=1)), percent)
    splits = []
    for band, (first, top) in enumerate(zip(bands.first, bands.top)):
        each = 8 * PARTS * bands.partitions(band) // BUCKETS + bands.sketch_bits(band) // 8 + 32
        splits.append(1 + int(count[(size >= first) & (size <= top)].sum()) * each // bucket_bytes)

    signed = texts.select("text").mapInArrow(
        _signed_sets(bands, splits, shingle_words), "bucket bigint, id bigint, size bigint, sketch binary, signatures binary"
    )
    near = signed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_near_sets(percent), LINKS)
    families = components(near)
    families = families.unionByName(families.select(F.col("root").alias("node"), "root").distinct())

    # the text of one document for each set of a family
    one = F.min(F.struct("doc", "text_hash")).alias("one")
    members = saved(
        marked.join(families, F.col("id") == F.col("node")).groupBy("root", "id").agg(one).select("root", "id", "one.*"), "family-members"
    )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py(), shingle_words) for text in batch["text"]]
            columns = [pa.array([x.tobytes() for x in found], pa.binary()), pa.array([len(x) for x in found], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["root"], batch["id"], *columns], names=["root", "id", "shingles", "size"])

    sets = saved(
        joined(possibly_in(texts, members, "text_hash"), members, ["doc", "text_hash"]).select("root", "id", "text")
        .mapInArrow(packed, "root bigint, id bigint, shingles binary, size bigint"),
        "family-sets",
    )
    large = saved(sets.groupBy("root").agg(F.sum("size").alias("all")).where(F.col("all") > family_shingles).select("root"), "large-families")
    small = sets.join(large, "root", "left_anti").repartition("root").sortWithinPartitions("root")
    links = small.mapInArrow(_family_links(percent), LINKS)
    if not large.isEmpty():
        of_large = saved(sets.join(large, "root", "left_semi").dropDuplicates(["id"]), "large-family-sets")
        links = links.unionByName(large_family_links(of_large, percent))

    linked = components(links).withColumnRenamed("node", "id")
    rooted = marked.groupBy("id").agg(F.min("doc").alias("first")).join(linked, "id", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "id"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    classes = rooted.join(smallest, "root").select("id", "component")
    return marked.join(classes, "id").select(
        "doc", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("doc")).alias("component")
    )
