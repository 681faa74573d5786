"""Hard negatives: rows of other labels that score close to an anchor's positives.

Vectors are scaled to whole numbers, ordered along a Hilbert curve and written as
blocks, one Parquet file each, so that rows of a block lie close together.  A
zone map keeps each block's least and greatest value per dimension.  Interval
arithmetic on it bounds the scores that an anchor can reach in a block, and only
blocks whose bounds meet what an anchor looks for are read:

* first the anchors' own blocks, which give each anchor some positives;
* then the blocks that may hold better ones;
* then the blocks that may hold scores in the windows set by the positives.

Anchors are taken a bounded number of bytes at a time, so that neither the driver
nor a task holds more of them however large the table is.  Every row is compared
with every anchor whose bounds allow it, whatever its label, and no group of rows
is brought into one task.

Defined results: rows take no part if their id, label or vector is null, or any
component is null, infinite, not a number, or too large for scores to fit in 64
bits.  A shorter vector counts as if zeros followed.  Rows repeated whole count
once.  Equal scores go to the smaller id.  A table without anchors gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonepulse.llm.tables import saved
from zonepulse.session import job_dir

#: Rows of a block.
BLOCK_ROWS = 16_384
#: Bytes of anchors' vectors that are searched for at a time.
ANCHOR_BYTES = 32 << 20
#: Scores that a task computes at a time.
SCORES = 4_000_000
#: Scaled components stay below this, so that sums of their products fit in 64 bits.
LARGEST = 1 << 26

ROWS = "id bigint, label bigint, anchor boolean, vector array<bigint>"
FOUND = "anchor bigint, goal bigint, id bigint, score bigint"
NONE = np.iinfo(np.int64).min


def matrix(column: pa.Array, width: int = 1) -> np.ndarray:
    """Lists of numbers as rows of at least ``width`` columns, filled up with zeros."""
    lengths = np.asarray(column.value_lengths())
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = max(width, int(lengths.max(initial=1)))
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width), values.dtype)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (whole numbers below 2^bits) on a Hilbert curve, as rows of bytes."""
    x = cells.T.astype(np.int64)
    for low in [(1 << b) - 1 for b in range(bits - 1, 0, -1)]:
        for axis in x:
            upper = axis & (low + 1) != 0
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    for before, axis in zip(x, x[1:]):
        axis ^= before
    turn = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= turn
    by_bit = np.stack([x >> b & 1 for b in range(bits - 1, -1, -1)])
    return np.packbits(by_bit.reshape(bits * len(x), -1).T.astype(np.uint8), axis=1)


def places(vectors: np.ndarray) -> np.ndarray:
    """Curve keys by direction: each component relative to the vector's own length, in even steps."""
    dims = vectors.shape[1]
    bits = min(16, max(1, 64 // dims))
    size = np.sqrt(np.mean(np.square(vectors, dtype=float), axis=1, keepdims=True))
    cells = (vectors / np.where(size > 0, size, 1) + 2) / 4 * (1 << bits)
    return hilbert_keys(np.clip(np.floor(cells), 0, (1 << bits) - 1), bits)


def scaled_rows(rows: DataFrame, anchor: Column, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """Usable rows with whole-number vectors and their place on the curve."""

    def along_curve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = places(matrix(batch["vector"]))
                curve = pa.array([key.tobytes() for key in keys], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, curve], names=[*batch.schema.names, "curve"])

    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    known = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return (
        rows.where(known)
        .select(
            F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
            F.coalesce(anchor, F.lit(False)).alias("anchor"), whole.alias("vector"),
        )
        .mapInArrow(along_curve, f"{ROWS}, curve binary")
    )


@dataclass
class Block:
    """A zone map: bounds of a block's vectors and labels, and how many anchors it holds."""

    path: str
    low: np.ndarray
    high: np.ndarray
    labels: tuple[int, int]
    anchors: int


def write_blocks(rows: DataFrame, block_rows: int) -> list[Block]:
    """Write ``rows`` in curve order, one file per block, and return the blocks' zone maps in that order."""
    spark = rows.sparkSession
    path = f"{job_dir(spark, 'vector-blocks')}/blocks"
    rows = saved(rows, "scaled-vectors")
    blocks = max(1, -(-rows.count() // block_rows))
    rows.repartitionByRange(blocks, "curve", "id").dropDuplicates().sortWithinPartitions("curve", "id").drop(
        "curve"
    ).write.parquet(path)

    def zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch["file"].unique():
                part = batch.filter(pc.equal(batch["file"], file))
                vectors = matrix(part["vector"])
                labels = part["label"].to_numpy()
                columns = [[file.as_py()], [vectors.min(0)], [vectors.max(0)], [[labels.min(), labels.max()]],
                           [pc.sum(part["anchor"]).as_py()]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(columns, (pa.string(), *[pa.list_(pa.int64())] * 3, pa.int64()))],
                    names=["file", "low", "high", "labels", "anchors"],
                )

    named = spark.read.schema(ROWS).parquet(path).select("*", F.col("_metadata.file_name").alias("file"))
    parts = named.mapInArrow(
        zones, "file string, low array<bigint>, high array<bigint>, labels array<bigint>, anchors bigint"
    ).toArrow()
    width = max((len(x) for x in parts["low"].to_pylist()), default=1)
    found: dict[str, Block] = {}
    for part in parts.to_pylist():
        low, high = (np.pad(part[name], (0, width - len(part[name]))) for name in ("low", "high"))
        first, last = part["labels"]
        block = found.setdefault(part["file"], Block(f"{path}/{part['file']}", low, high, (first, last), 0))
        block.low, block.high = np.minimum(block.low, low), np.maximum(block.high, high)
        block.labels = min(block.labels[0], first), max(block.labels[1], last)
        block.anchors += part["anchors"]
    return [found[name] for name in sorted(found)]


@dataclass
class Anchors:
    """Some anchors, and for each of them the ranges of scores it looks for."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    #: Least and greatest score per anchor and goal; no score is right where least exceeds greatest.
    least: np.ndarray
    most: np.ndarray
    #: Whether rows of the anchor's own label are looked for, or those of all others.
    same_label: bool

    def wanted(self, blocks: list[Block]) -> list[Block]:
        """The blocks whose bounds allow a score that some anchor looks for."""
        low, high = (np.stack([getattr(b, side) for b in blocks]).astype(float) for side in ("low", "high"))
        need = np.zeros(len(blocks), bool)
        step = max(1, SCORES // len(blocks))
        for at in range(0, len(self.ids), step):
            part = slice(at, at + step)
            up, down = np.maximum(self.vectors[part], 0).astype(float), np.minimum(self.vectors[part], 0).astype(float)
            # rounding of large sums must not exclude a block
            slack = 0.5 + (up - down) @ np.maximum(-low, high).clip(0).T * 1e-12
            top, bottom = up @ high.T + down @ low.T + slack, up @ low.T + down @ high.T - slack
            labels = self.labels[part, None]
            least_label, most_label = np.array([b.labels for b in blocks]).T
            useful = (least_label <= labels) & (labels <= most_label)
            if not self.same_label:
                useful = (least_label < most_label) | (labels != least_label)
            for least, most in zip(self.least[part].T, self.most[part].T):
                meets = (top >= least[:, None]) & (bottom <= most[:, None]) & (least <= most)[:, None]
                need |= (meets & useful).any(0)
        return [block for block, needed in zip(blocks, need) if needed]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, by floating point where that is exact."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if bound < 1 << 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def leaders(scores: np.ndarray, ids: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``first`` best of the last axis: highest score, then smallest id."""
    order = np.lexsort((ids, ~scores), axis=-1)[..., :first]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


def search(spark: SparkSession, blocks: list[Block], anchors: Anchors, first: int) -> DataFrame:
    """The ``first`` best rows of ``blocks`` for each anchor and goal, as far as one task saw them.

    Columns: anchor and goal (places in ``anchors``), id, score.
    """
    if not blocks:
        return spark.createDataFrame([], FOUND)
    shared = spark.sparkContext.broadcast(anchors)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seek = shared.value
        n, goals = seek.least.shape
        scores = np.full((n, goals, first), NONE)
        ids = np.zeros((n, goals, first), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            order = np.argsort(batch["id"].to_numpy(), kind="stable")
            row_ids, labels = batch["id"].to_numpy()[order], batch["label"].to_numpy()[order]
            vectors = matrix(batch["vector"], seek.vectors.shape[1])[order]
            step = max(1, SCORES // len(order))
            for at in range(0, n, step):
                part = slice(at, at + step)
                score = products(seek.vectors[part], vectors)
                fits = (seek.labels[part, None] == labels) == seek.same_label
                fits &= seek.ids[part, None] != row_ids
                for goal in range(goals):
                    least, most = seek.least[part, goal, None], seek.most[part, goal, None]
                    # a score no better than the last of those already found cannot enter: later ids may still tie
                    least = np.maximum(least, scores[part, goal, -1:])
                    who, row = np.nonzero(fits & (score >= least) & (score <= most))
                    if not len(who):
                        continue
                    value = score[who, row]
                    best_first = np.lexsort((row, ~value, who))
                    who, row, value = who[best_first], row[best_first], value[best_first]
                    rank = np.arange(len(who)) - np.searchsorted(who, who)
                    who, row, value, rank = (x[rank < first] for x in (who, row, value, rank))
                    new_scores = np.full((len(score), first), NONE)
                    new_ids = np.zeros((len(score), first), np.int64)
                    new_scores[who, rank], new_ids[who, rank] = value, row_ids[row]
                    scores[part, goal], ids[part, goal] = leaders(
                        np.concatenate([scores[part, goal], new_scores], -1),
                        np.concatenate([ids[part, goal], new_ids], -1), first,
                    )
        anchor, goal, rank = np.nonzero(scores > NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (anchor, goal, ids[anchor, goal, rank], scores[anchor, goal, rank])],
            names=["anchor", "goal", "id", "score"],
        )

    return spark.read.schema(ROWS).parquet(*[b.path for b in blocks]).mapInArrow(best, FOUND)


def ranked(found: DataFrame, first: int) -> DataFrame:
    """The ``first`` best of what all tasks found, numbered from 1 in column rank."""
    order = Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)


def anchor_groups(blocks: list[Block], most: int) -> Iterator[list[Block]]:
    """Neighbouring blocks that together hold ``most`` anchors, or one block that holds more."""
    group: list[Block] = []
    for block in blocks:
        if group and sum(b.anchors for b in group) + block.anchors > most:
            yield group
            group = []
        if block.anchors:
            group.append(block)
    if group:
        yield group


def mine(
    rows: DataFrame, anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    scale: int = 256, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
    block_rows: int = BLOCK_ROWS, anchor_bytes: int = ANCHOR_BYTES,
) -> DataFrame:
    """Negatives for each anchor and each of its best positives.

    ``anchor`` says which rows are anchors.  A row's score is the inner product of
    the vectors' whole parts after multiplying by ``scale``.  A positive is one of
    the ``positives`` best other rows of the anchor's label; its negatives are the
    ``negatives`` best rows of other labels whose score lies within ``window``
    percent of the positive's.  Columns: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.
    """
    spark = rows.sparkSession
    blocks = write_blocks(scaled_rows(rows, anchor, id_col, label_col, vector_col, scale), block_rows)
    out = f"{job_dir(spark, 'hard-negatives')}/found"
    columns = (
        "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    )
    spark.createDataFrame([], columns).write.parquet(out)
    width = len(blocks[0].low) if blocks else 1
    for own in anchor_groups(blocks, max(1, anchor_bytes // (8 * width))):
        some = spark.read.schema(ROWS).parquet(*[b.path for b in own]).where("anchor").drop("anchor").toArrow().combine_chunks()
        ids, labels = some["id"].to_numpy(), some["label"].to_numpy()
        vectors = matrix(pa.concat_arrays(some["vector"].chunks), width)

        def seeking(least: np.ndarray, most: np.ndarray, same_label: bool) -> Anchors:
            return Anchors(ids, labels, vectors, least, most, same_label)

        anything = np.full((len(ids), 1), np.iinfo(np.int64).max)
        near = ranked(search(spark, own, seeking(NONE + 1 + 0 * anything, anything, True), positives), positives).toArrow()
        # an anchor that has enough positives only looks for better ones
        least = np.full((len(ids), 1), NONE + 1)
        full = near.filter(pc.equal(near["rank"], positives))
        least[full["anchor"].to_numpy(), 0] = full["score"].to_numpy()
        mine_own = {b.path for b in own}
        far = seeking(least, anything, True)
        others = [b for b in blocks if b.path not in mine_own]
        more = search(spark, far.wanted(others) if others else [], far, positives)
        best = ranked(more.unionByName(spark.createDataFrame(near.drop(["rank"]), FOUND)), positives).toArrow()

        who, rank = best["anchor"].to_numpy(), best["rank"].to_numpy() - 1
        positive, score = np.zeros((2, len(ids), positives), np.int64)
        positive[who, rank], score[who, rank] = best["id"].to_numpy(), best["score"].to_numpy()
        least, most = np.full(score.shape, 1), np.full(score.shape, 0)
        # whole scores s with window[0] * score <= 100 * s <= window[1] * score
        least[who, rank] = -(-window[0] * score[who, rank] // 100)
        most[who, rank] = window[1] * score[who, rank] // 100
        goals = seeking(least, most, False)
        found = ranked(search(spark, goals.wanted(blocks), goals, negatives), negatives)
        named = spark.createDataFrame(
            pa.table({"anchor": who, "goal": rank.astype(np.int64), "anchor_id": ids[who], "positive_id": positive[who, rank],
                      "positive_score": score[who, rank]})
        )
        found.join(named, ["anchor", "goal"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(out)
    return spark.read.schema(columns).parquet(out)
