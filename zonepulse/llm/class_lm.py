"""Perplexity of texts under a class-based n-gram model (Brown et al., 1992).

Each word belongs to a class.  The probability of a word is that of its class
after the class before it, times that of the word within its class.  Classes are
found by exchange clustering: words move to the class where the class bigrams
explain the training text best.  The most frequent words start, one after the
other.  Then every other word joins the class that suits its neighbours, all at
once, and again in further passes until the training text hardly gets likelier.
Words seen once or twice are too sparse for that and have a class for each count.
Words never seen share the class of those seen once, half of whose probability
they get.

Counting covers every training text and word.  Each task turns its texts into
chunks: numbers into a chunk's own list of words.  The lists are counted, joined
with the corpus counts and sent back to their chunks, so texts are tokenised
once and no task holds the words of the corpus.  Pairs of neighbouring words are
counted once too and stored by blocks of words; every pass reads these counts and
turns the neighbours into their classes.  The driver gets class bigrams and two
bytes for each clustered word: its class, which every task needs.

Defined results: a null text is an empty one and consists of its end token;
documents without an id are for training; repeated rows are trained on and scored
each; without training texts every word is unseen; a table without rows gives none.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.llm.tables import saved, scratch

#: Words that are put into classes one after the other, before all others, and how many classes.
CLUSTERED_WORDS = 1000
CLASSES = 50
#: Words seen less often have a class for each count.
LEAST_SEEN = 3
#: Passes end when one adds less than this to the log-likelihood of a training token.
LEAST_GAIN = 0.001
#: Words whose neighbours are summed up together.
BLOCK_WORDS = 2048
#: Word pairs whose counts are merged at a time.
MERGED_PAIRS = 4_000_000
#: Weight of the class frequencies in the class bigrams, in tokens.
SMOOTHING = 20.0
#: Tokens in a chunk.
CHUNK_TOKENS = 1_000_000

CHUNKS = pa.schema(
    [("chunk", pa.int64()), ("docs", pa.list_(pa.int64())), ("train", pa.list_(pa.bool_())),
     ("lengths", pa.list_(pa.int32())), ("ids", pa.binary()), ("words", pa.list_(pa.binary())),
     ("counts", pa.list_(pa.int64()))]
)
CHUNK_COLUMNS = (
    "chunk bigint, docs array<bigint>, train array<boolean>, lengths array<int>, ids binary,"
    " words array<binary>, counts array<bigint>"
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def _chunks(chunk_tokens: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), count()

        def fresh() -> tuple:
            return defaultdict(count().__next__), [], [], []

        def row() -> pa.RecordBatch:
            lengths = np.array([len(x) for x in ids], np.int32)
            every = np.concatenate(ids)
            counts = np.bincount(every[np.repeat(train, lengths)], minlength=len(place))
            values = (task << 32 | next(number), docs, train, lengths, every.tobytes(), list(place), counts)
            return pa.record_batch([pa.array([x], f.type) for x, f in zip(values, CHUNKS)], schema=CHUNKS)

        (place, ids, docs, train), tokens = fresh(), 0
        for batch in batches:
            for doc, learn, text in zip(*(batch[c].to_pylist() for c in ("doc", "train", "text"))):
                words = words_of(text)
                ids.append(np.fromiter(map(place.__getitem__, words), np.int32, len(words)))
                docs.append(doc)
                train.append(learn)
                tokens += len(words) + 1
                if tokens >= chunk_tokens:
                    yield row()
                    (place, ids, docs, train), tokens = fresh(), 0
        if docs:
            yield row()

    return encode


@dataclass
class Model:
    """Class of each vocabulary place, and log10 probabilities."""

    classes: np.ndarray
    steps: np.ndarray  #: class after class
    totals: np.ndarray  #: training tokens of each class
    tokens: int
    distinct: int
    ends: int


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def least_gain(table: np.ndarray) -> float:
    """What a move must add to the log-likelihood: more than sums of this size are rounded by."""
    return 1e-12 * _entropy(table.sum())


def exchange(bigrams: np.ndarray, words: int, classes: int) -> np.ndarray:
    """Class of each place in ``bigrams``; the first ``words`` are clustered, others keep a class of their own.

    ``bigrams`` counts place after place.  The likelihood of the class bigrams
    changes only in the rows and columns of the two classes a word moves between.
    Each move makes the text likelier, so moves come to an end.
    """
    places = len(bigrams)
    used = min(classes, words)
    of = np.r_[np.arange(words) % max(used, 1), used + np.arange(places - words)]
    n = used + places - words
    table = np.zeros((n, n))
    np.add.at(table, (of[:, None], of[None, :]), bigrams)

    f, least = _entropy, least_gain(table)
    moved = True
    while moved:
        moved = False
        for w in range(words):
            own, itself = of[w], bigrams[w, w]
            after, before = bigrams[w].copy(), bigrams[:, w].copy()
            after[w] = before[w] = 0
            after, before = np.bincount(of, after, n), np.bincount(of, before, n)
            table[own] -= after
            table[:, own] -= before
            table[own, own] -= itself
            at, to = table[:used], table[:, :used]
            gain = (f(at + after) - f(at)).sum(1) + (f(to + before[:, None]) - f(to)).sum(0)
            c = np.arange(used)
            both = table[c, c]
            gain += f(both + after[:used] + before[:used] + itself) + f(both)
            gain -= f(both + after[:used]) + f(both + before[:used])
            # wherever the word goes, the classes next to it keep it as a neighbour
            rows, columns = at.sum(1) + before[:used], to.sum(0) + after[:used]
            gain -= f(rows + after.sum() + itself) - f(rows) + f(columns + before.sum() + itself) - f(columns)
            best = int(gain.argmax())
            if gain[best] <= gain[own] + least:
                best = own
            moved |= best != own
            of[w] = best
            table[best] += after
            table[:, best] += before
            table[best, best] += itself
    return of


def class_steps(table: np.ndarray, always: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """log10 of each class's probability after each class, and the classes' totals.

    The classes in ``always`` are possible even if no training token has them.
    """
    totals = table.sum(0)
    share = totals.copy()
    share[always] += 1
    share /= share.sum()
    steps = (table + SMOOTHING * share) / (table.sum(1, keepdims=True) + SMOOTHING)
    with np.errstate(divide="ignore"):
        return np.log10(steps), totals


def _streams(row: dict, ends: int, end_place: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vocabulary place and training count of every token of a chunk, text ends included; where each text starts."""
    lengths = np.asarray(row["lengths"], np.int64)
    after = np.cumsum(lengths)
    places = np.append(np.frombuffer(row["places"], np.int32), np.int32(end_place))
    seen = np.append(np.frombuffer(row["seen"], np.int64), ends)
    ids = np.insert(np.frombuffer(row["ids"], np.int32), after, len(places) - 1)
    return places[ids], seen[ids], after - lengths + np.arange(len(lengths))


def _packed(*columns: np.ndarray) -> bytes:
    """Columns byte by byte, lowest bytes first: the higher ones are nearly all alike and take no space."""
    parts = (x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes() for x in columns)
    return pa.compress(b"".join(parts), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int, *types: type) -> list[np.ndarray]:
    """The columns, of ``n`` values each."""
    sizes = [np.dtype(t).itemsize for t in types]
    flat = np.frombuffer(pa.decompress(data, n * sum(sizes), "zstd", asbytes=True), np.uint8)
    parts = np.split(flat, n * np.cumsum(sizes)[:-1])
    return [np.ascontiguousarray(x.reshape(size, n).T).view(t).ravel() for x, size, t in zip(parts, sizes, types)]


@dataclass
class Pairs:
    """Counts of neighbouring places, stored by blocks of places.

    A pair is stored with its first place, and again with its second one, counted on
    from ``shift``, if that is a word whose class depends on its neighbours.
    """

    places: int
    counts: DataFrame | None = None

    @property
    def shift(self) -> int:
        return -(-self.places // BLOCK_WORDS) * BLOCK_WORDS

    def rows(self, codes: np.ndarray, counts: np.ndarray, width: int) -> pa.RecordBatch:
        """Sorted pairs, as place times ``places`` plus neighbour, in a row for every ``width`` places."""
        at, other = np.divmod(codes, self.places)
        blocks, at = np.divmod(at, width)
        cuts = np.flatnonzero(np.diff(blocks, prepend=-1))
        stops = np.r_[cuts[1:], len(codes)].astype(np.int64)
        columns = counts.astype(np.int64), other.astype(np.int32), at.astype(np.int32)
        packed = [_packed(*(x[start:stop] for x in columns)) for start, stop in zip(cuts, stops)]
        return pa.record_batch([pa.array(blocks[cuts]), pa.array(stops[: len(cuts)] - cuts), pa.array(packed, pa.binary())], PAIRS)


PAIRS = ["block", "n", "pairs"]
PAIR_COLUMNS = "block bigint, n bigint, pairs binary"


def _pairs_of_chunks(pairs: Pairs, first: np.ndarray, words: int, ends: int, width: int):
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moving = np.arange(pairs.places) < words
        moving[first] = False
        for batch in batches:
            for row in batch.to_pylist():
                places, _, starts = _streams(row, ends, pairs.places - 1)
                learn = np.repeat(row["train"], np.diff(np.r_[starts, len(places)]))
                # a text's first word follows an end, and so does that of the chunk
                before, after = (x[learn].astype(np.int64) for x in (np.roll(places, 1), places))
                back = moving[after] & (before != after)
                codes = np.r_[before * pairs.places + after, ((pairs.shift + after) * pairs.places + before)[back]]
                yield pairs.rows(*np.unique(codes, return_counts=True), width)

    return count_pairs


def _merged(pairs: Pairs, width: int):
    """Adds up the counts of many chunks, a bounded number at a time."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def rows() -> pa.RecordBatch:
            codes, counts = map(np.concatenate, zip(*held))
            order = np.argsort(codes)
            codes = codes[order]
            fresh = np.flatnonzero(np.diff(codes, prepend=-1))
            return pairs.rows(codes[fresh], np.add.reduceat(counts[order], fresh), BLOCK_WORDS)

        for batch in batches:
            for block, n, packed in zip(*(batch[c].to_pylist() for c in PAIRS)):
                counts, other, at = _unpacked(packed, n, np.int64, np.int32, np.int32)
                held.append(((block * width + at.astype(np.int64)) * pairs.places + other, counts))
                size += n
                if size >= MERGED_PAIRS:
                    yield rows()
                    held, size = [], 0
        if held:
            yield rows()

    return merge


def word_pairs(coded: DataFrame, first: np.ndarray, words: int, ends: int) -> Pairs:
    """Counts of neighbouring places in the training texts; all of the ``words`` but the ``first`` depend on neighbours."""
    pairs = Pairs(words + LEAST_SEEN)
    tasks = int(coded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # a chunk sends a few rows to each task, however many words there are
    width = BLOCK_WORDS * -(-2 * pairs.shift // (BLOCK_WORDS * 4 * tasks))
    found = coded.mapInArrow(_pairs_of_chunks(pairs, first, words, ends, width), PAIR_COLUMNS)
    merged = found.repartition("block").sortWithinPartitions("block").mapInArrow(_merged(pairs, width), PAIR_COLUMNS)
    return Pairs(pairs.places, saved(merged, "lm-pairs"))


def _bigrams(classes: Broadcast, n: int):
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, of = np.zeros(n * n), classes.value
        for batch in batches:
            for block, size, packed in zip(*(batch[c].to_pylist() for c in PAIRS)):
                counts, other, at = _unpacked(packed, size, np.int64, np.int32, np.int32)
                codes = of[block * BLOCK_WORDS + at].astype(np.int64) * n + of[other]
                table += np.bincount(codes, counts, n * n)
        found = np.flatnonzero(table)
        yield pa.record_batch([pa.array(found), pa.array(table[found].astype(np.int64))], names=["pair", "n"])

    return count_pairs


def class_bigrams(pairs: Pairs, classes: Broadcast, n: int) -> np.ndarray:
    """How often each of ``n`` classes follows each, given the class of every vocabulary place."""
    once = pairs.counts.filter(F.col("block") < pairs.shift // BLOCK_WORDS)
    found = once.mapInArrow(_bigrams(classes, n), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    found, table = found.toArrow(), np.zeros(n * n)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(n, n)


def _neighbours(classes: Broadcast, moving: Broadcast, n: int, blocks: int):
    """Per block of words: how often each class, or the word itself, is next to each word.

    Codes of a word: the class after it, ``n`` and the class before it, or ``2 * n`` for itself.
    """
    width = 2 * n + 1

    def count_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, moves = classes.value, moving.value
        for batch in batches:
            for block, size, packed in zip(*(batch[c].to_pylist() for c in PAIRS)):
                counts, other, at = _unpacked(packed, size, np.int64, np.int32, np.int32)
                side, block = divmod(block, blocks)
                places = block * BLOCK_WORDS + at
                codes = np.where(places == other, 2 * n, side * n + of[other]) + at * width
                use = moves[places]
                seen = np.bincount(codes[use], counts[use], BLOCK_WORDS * width)
                found = np.flatnonzero(seen)
                yield pa.record_batch(
                    [pa.array([block]), pa.array([len(found)]), pa.array([_packed(seen[found], found.astype(np.int32))])], PAIRS
                )

    return count_codes


def likelihood(table: np.ndarray) -> float:
    """Log-likelihood of the training text under class bigrams, but for a constant."""
    return _entropy(table).sum() - _entropy(table.sum(0)).sum() - _entropy(table.sum(1)).sum()


def best_classes(seen: np.ndarray, own: np.ndarray, table: np.ndarray, used: int) -> np.ndarray:
    """The class among the first ``used`` that suits each word best while all others stay.

    ``seen`` has the counts of each word's codes, ``own`` the class it is in.
    """
    n, f = len(table), _entropy
    gain = np.zeros((len(seen), used))
    totals = table.sum(1)[:used], table.sum(0)[:used]
    inside = own < used
    at = np.flatnonzero(inside), own[inside]
    itself = seen[:, 2 * n]
    sides = seen[:, :n], seen[:, n : 2 * n]
    for side, opposite, cells, total in zip(sides, sides[::-1], (table[:used].T, table[:, :used]), totals):
        word, other = np.nonzero(side)
        for start in range(0, len(word), 100_000):
            w, d = word[start : start + 100_000], other[start : start + 100_000]
            add = side[w, d]
            without = cells[d].copy()
            mine = np.flatnonzero(inside[w])
            without[mine, own[w[mine]]] -= add[mine]
            # what is next to the word's old class loses the word there
            old = np.flatnonzero(d == own[w])
            without[old] -= opposite[w[old], :used]
            more = f(without + add[:, None]) - f(without)
            within = np.flatnonzero(d < used)
            more[within, d[within]] = 0  # a class after itself gets both sides at once, below
            first = np.flatnonzero(np.diff(w, prepend=-1))
            gain[w[first]] += np.add.reduceat(more, first)
        add = side.sum(1) + itself
        without = np.repeat(total[None, :], len(seen), 0)
        without[at] -= add[at[0]]
        gain -= f(without + add[:, None]) - f(without)
    add = sides[0][:, :used] + sides[1][:, :used] + itself[:, None]
    without = np.repeat(table.diagonal()[None, :used], len(seen), 0)
    without[at] -= add[at]
    gain += f(without + add) - f(without)
    best = gain.argmax(1)
    stay = at[0][gain[at] >= gain[at[0], best[at[0]]] - least_gain(table)]
    best[stay] = own[stay]
    return best


def _moves(classes: Broadcast, table: np.ndarray, used: int):
    """Classes of the words of each block, whose rows come one after the other; -1 for words not counted."""
    width = 2 * len(table) + 1

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, seen = -1, np.zeros(BLOCK_WORDS * width)

        def row() -> pa.RecordBatch:
            counts = seen.reshape(BLOCK_WORDS, width)
            words = np.flatnonzero(counts.any(1))
            best = np.full(BLOCK_WORDS, -1, np.int16)
            best[words] = best_classes(counts[words], classes.value[block * BLOCK_WORDS + words], table, used)
            return pa.record_batch([pa.array([block]), pa.array([best.tobytes()])], names=["block", "classes"])

        for batch in batches:
            for number, n, packed in zip(*(batch[c].to_pylist() for c in PAIRS)):
                if number != block:
                    if block >= 0:
                        yield row()
                    block = number
                    seen[:] = 0
                counts, codes = _unpacked(packed, n, np.float64, np.int32)
                seen[codes] += counts
        if block >= 0:
            yield row()

    return move


def classes_of_places(coded: DataFrame, first: np.ndarray, words: int, start_with: int, classes: int, ends: int) -> tuple:
    """Class of each vocabulary place, and the class bigrams.

    Places are those of the ``words`` to cluster, of each smaller count and of text
    ends; the latter two keep classes of their own.  ``first`` has the places of the
    words to start with, at most ``start_with``.
    """
    send = coded.sparkSession.sparkContext.broadcast
    start = np.r_[np.full(words, start_with), start_with + 1 + np.arange(LEAST_SEEN)].astype(np.int16)
    start[first] = np.arange(len(first))
    pairs = word_pairs(coded, first, words, ends)
    bigrams = class_bigrams(pairs, send(start), start_with + 1 + LEAST_SEEN)
    of = exchange(bigrams, start_with, classes)
    n, used = of.max() + 1, min(classes, start_with)
    table = np.zeros((n, n))
    np.add.at(table, (of[:, None], of[None, :]), bigrams)
    found, others = of[start].astype(np.int16), start == start_with
    sent, moving, reached, gaining = send(found), send(others), -np.inf, others.any()
    while gaining:
        around = pairs.counts.mapInArrow(_neighbours(sent, moving, n, pairs.shift // BLOCK_WORDS), PAIR_COLUMNS)
        moved = around.repartition("block").sortWithinPartitions("block").mapInArrow(
            _moves(sent, table, used), "block bigint, classes binary"
        ).toArrow()
        better = found.copy()
        for block, best in zip(moved["block"].to_pylist(), moved["classes"].to_pylist()):
            at, best = block * BLOCK_WORDS, np.frombuffer(best, np.int16)
            part = better[at : min(at + BLOCK_WORDS, words)]
            np.copyto(part, best[: len(part)], where=best[: len(part)] >= 0)
        sent = send(better)
        new = class_bigrams(pairs, sent, n)
        now = likelihood(new)
        if now > reached:
            found, table = better, new
        gaining, reached = now - reached > LEAST_GAIN * new.sum(), now
    return found, table


SCORES = pa.schema(
    [("doc", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
     ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
)


def _scores(sent: Broadcast, unseen_place: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        end_place = len(model.classes) - 1
        unseen = model.classes[unseen_place]
        for batch in batches:
            for row in batch.to_pylist():
                places, seen, starts = _streams(row, model.ends, end_place)
                own = model.classes[places]
                before = np.r_[model.classes[end_place], own[:-1]]
                # half of what is expected of words seen once is left to unseen ones
                halved = np.where(own == unseen, 0.5, 1.0)
                within = np.where(seen > 0, seen / np.maximum(model.totals[own], 1), 1.0) * halved
                logs = model.steps[before, own] + np.log10(within)
                base = np.log10((seen + 1) / (model.tokens + model.distinct + 1))
                sizes = np.diff(np.r_[starts, len(places)])
                columns = (
                    row["docs"], [not x for x in row["train"]], sizes, np.add.reduceat((seen > 0).astype(np.int64), starts),
                    np.full(len(starts), model.tokens), np.add.reduceat(base, starts), np.add.reduceat(logs, starts),
                )
                yield pa.record_batch([pa.array(x, f.type) for x, f in zip(columns, SCORES)], schema=SCORES)

    return score


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, those of a word one after the other, with the task and the word's number among its words to cluster."""
    part, numbered = TaskContext.get().partitionId(), 0
    for batch in batches:
        often = batch["seen"].to_numpy() >= LEAST_SEEN
        numbers = numbered + np.cumsum(often & batch["first"].to_numpy(zero_copy_only=False))
        numbered = int(numbers[-1]) if len(numbers) else numbered
        yield batch.append_column("part", pa.array(np.full(len(numbers), part, np.int32))).append_column(
            "number", pa.array(np.where(often, numbers - 1, -1))
        )


def coded_chunks(docs: DataFrame, train: Column, id_col: str, text_col: str, words: int, chunk_tokens: int) -> tuple:
    """Chunks whose words have their training counts and vocabulary places; the most frequent places; the counts' totals."""
    with scratch(docs.sparkSession, "lm-words") as keep:
        return _coded_chunks(docs, train, id_col, text_col, words, chunk_tokens, keep)


def _coded_chunks(
    docs: DataFrame, train: Column, id_col: str, text_col: str, words: int, chunk_tokens: int,
    keep: Callable[[DataFrame], DataFrame],
) -> tuple:
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc"), F.coalesce(train, F.lit(True)).alias("train"),
        F.col(text_col).cast("binary").alias("text"),
    )
    chunks = keep(rows.mapInArrow(_chunks(chunk_tokens), CHUNK_COLUMNS))
    listed = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts"))).select(
        "chunk", "pos", F.col("col.words").alias("word"), F.col("col.counts").alias("n")
    )
    # a word has a row for each chunk at most, so counting over its rows keeps them where they are
    same = Window.partitionBy("word")
    counted = (
        listed.withColumn("seen", F.sum("n").over(same))
        .withColumn("first", F.row_number().over(same.orderBy("chunk")) == 1)
        .select("chunk", "pos", F.when(F.col("first"), F.col("word")).alias("word"), "seen", "first")
    )
    counted = keep(
        counted.mapInArrow(_numbered, "chunk bigint, pos int, word binary, seen bigint, first boolean, part int, number bigint")
    )
    counts = counted.filter("first AND seen > 0")
    parts = counted.groupBy("part").agg((F.max("number") + 1).alias("n")).orderBy("part").collect()
    before = [0, *accumulate(row["n"] for row in parts)]
    offsets = docs.sparkSession.createDataFrame(
        [(row["part"], n) for row, n in zip(parts, before)], "part int, before bigint"
    )
    rare = F.lit(before[-1] - 1) + F.greatest(F.lit(1), F.col("seen"))
    known = counted.join(F.broadcast(offsets), "part").select(
        "chunk", "pos", "word", "seen", "first",
        F.when(F.col("number") >= 0, F.col("before") + F.col("number")).otherwise(rare).cast("int").alias("place"),
    )
    often = known.filter(F.col("first") & (F.col("seen") >= LEAST_SEEN))
    most = [row["place"] for row in often.orderBy(F.desc("seen"), "word").select("place").limit(words).collect()]

    def arrays(key: tuple, table: pa.Table) -> pa.Table:
        w = table.sort_by("pos")
        packed = [w["seen"].to_numpy().astype(np.int64).tobytes()], [w["place"].to_numpy().astype(np.int32).tobytes()]
        return pa.table({"chunk": [key[0].as_py()], "seen": packed[0], "places": packed[1]})

    by_chunk = known.select("chunk", "pos", "seen", "place").groupBy("chunk").applyInArrow(arrays, "chunk bigint, seen binary, places binary")
    empty = F.lit(b"")
    coded = chunks.drop("words", "counts").join(by_chunk, "chunk", "left").withColumns(
        {"seen": F.coalesce("seen", empty), "places": F.coalesce("places", empty)}
    )
    totals = counts.agg(F.sum("seen"), F.count("*")).first()
    texts = chunks.agg(F.sum(F.size(F.filter("train", lambda x: x)))).first()[0] or 0
    return saved(coded, "lm-coded"), np.array(most, np.int64), before[-1], totals[0] or 0, totals[1], texts


def perplexity(
    docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text",
    clustered_words: int = CLUSTERED_WORDS, classes: int = CLASSES, chunk_tokens: int = CHUNK_TOKENS,
) -> DataFrame:
    """One row per document under a model of those for which ``train`` holds.

    Columns: doc, held_out, n_tokens (words and the end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability under single words, one
    added to each count), score (log10 probability under the class model).
    """
    coded, first, words, words_seen, distinct, texts = coded_chunks(docs, train, id_col, text_col, clustered_words, chunk_tokens)
    of, table = classes_of_places(coded, first, words, clustered_words, classes, texts)
    steps, totals = class_steps(table, [of[words], of[-1]])
    model = Model(of, steps, totals, words_seen + texts, distinct + (texts > 0), texts)
    return coded.mapInArrow(
        _scores(docs.sparkSession.sparkContext.broadcast(model), words),
        "doc bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )
