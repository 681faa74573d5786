"""Benchmark items that leaked into documents, found with a suffix automaton.

The automaton holds every run of words of every benchmark item.  A document's
words stream through it once; at each word it knows the longest run ending
there that some item contains.  Runs of ten words or more are leaks, and so is
the whole of a shorter item.  Leaked words are cut from training texts, and a
document made up mostly of them is dropped.

Benchmarks are searched in blocks of bounded size, one automaton at a time, so
a task's memory depends neither on the benchmarks nor on the documents.

Defined results: a null text has no words, as document or as item; repeated
items count once by their id; repeated documents are searched each; without
items nothing is hit; a table without rows gives none.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.tables import arrow_function, saved

#: Consecutive words that make a leak.
WINDOW_WORDS = 10
#: A document with a larger share of leaked words is dropped.
COVERAGE = 0.8
#: Bytes of items in one automaton, which takes about a hundred times as much memory.
BLOCK_BYTES = 2_000_000

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Lower-cases ASCII and turns every ASCII character outside words into a blank.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

FOUND = pa.struct(
    [("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))),
     ("items", pa.list_(pa.string()))]
)
CLEANED = pa.struct([("text", pa.string()), ("kept", pa.bool_())])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class ItemAutomaton:
    """Suffix automaton of many word sequences, with the items behind each leak."""

    def __init__(self, items: Iterable[tuple[str, str]], window: int) -> None:
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(item, words) for item, text in items if (words := words_of(text))]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        n = len(self.next)
        #: By state: the items that have its run of ``window`` words, or that it spells as a whole.
        self.holders: list[set[str]] = [set() for _ in range(n)]
        self.whole: list[dict[int, set[str]]] = [{} for _ in range(n)]
        by_length = sorted(range(1, n), key=self.length.__getitem__)
        #: By state: the state whose runs include the last ``window`` words, or 0.
        self.window_state = [0] * n
        for s in by_length:
            if self.length[s] >= window:
                shorter = self.link[s]
                self.window_state[s] = self.window_state[shorter] if self.length[shorter] >= window else s
        for item, words in texts:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= window:
                    self.holders[self.window_state[state]].add(item)
            if len(words) < window:
                self.whole[state].setdefault(len(words), set()).add(item)
        #: By state: itself or the next on its suffix path that spells a short item, or 0.
        self.short_state = [0] * n
        for s in by_length:
            self.short_state[s] = s if self.whole[s] else self.short_state[self.link[s]]

    def _extend(self, last: int, word: bytes) -> int:
        """State after reading ``word`` in state ``last``, adding what is missing."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._clone(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            known = self.next[state][word]
            fits = self.length[known] == self.length[state] + 1
            self.link[new] = known if fits else self._clone(state, word, known)
        return new

    def _clone(self, state: int, word: bytes, known: int) -> int:
        copy = self._state(dict(self.next[known]), self.length[state] + 1, self.link[known])
        self.link[known] = copy
        while state >= 0 and self.next[state].get(word) == known:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _state(self, following: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Leaked stretches of ``words`` (first, after the last), none touching, and their items."""
        following, link, length = self.next, self.link, self.length
        window_state, short_state, window = self.window_state, self.short_state, self.window
        hits: list[tuple[int, int]] = []
        items: set[str] = set()
        state = matched = 0
        for i, word in enumerate(words):
            step = following[state].get(word)
            while step is None and state:
                state = link[state]
                matched = length[state]
                step = following[state].get(word)
            if step is None:
                continue
            state = step
            matched += 1
            longest = 0
            if matched >= window:
                longest = matched
                items |= self.holders[window_state[state]]
            short = short_state[state]
            while short:
                for n, whole in self.whole[short].items():
                    if n <= matched:
                        longest = max(longest, n)
                        items |= whole
                short = short_state[link[short]]
            if longest:
                first = i + 1 - longest
                while hits and hits[-1][1] >= first:
                    first = min(first, hits.pop()[0])
                hits.append((first, i + 1))
        return hits, items


#: The automaton a Python worker used last, by the digest of its items.
_ready: dict[bytes, ItemAutomaton] = {}


def automaton(items: list[tuple[str, str]], window: int) -> ItemAutomaton:
    key = hashlib.sha256(repr((window, items)).encode()).digest()
    if key not in _ready:
        _ready.clear()
        _ready[key] = ItemAutomaton(items, window)
    return _ready[key]


def block_count(items: DataFrame, text_col: str, block_bytes: int) -> int:
    total = items.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(1, math.ceil(total / block_bytes))


def item_blocks(items: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterable[list[tuple[str, str]]]:
    """The items in blocks of about ``block_bytes``, one at a time."""
    items = items.filter(F.col(text_col).isNotNull()).select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).alias("text")
    ).distinct()
    blocks = block_count(items, "text", block_bytes)
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        yield sorted((row["item"], row["text"]) for row in part.collect())


def _each_block(
    docs: DataFrame, items: DataFrame, item_id_col: str, item_text_col: str, block_bytes: int,
    apply: Callable[[DataFrame, Callable[[], ItemAutomaton]], DataFrame], window: int,
) -> DataFrame:
    """``docs`` after ``apply`` with the automaton of each block, with a saved table between blocks."""
    for i, block in enumerate(item_blocks(items, item_id_col, item_text_col, block_bytes)):
        sent = docs.sparkSession.sparkContext.broadcast(block)
        docs = apply(saved(docs, "leaks") if i else docs, lambda sent=sent: automaton(sent.value, window))
    return docs


def _not_found() -> Column:
    """What is found in a text not searched yet."""
    return F.lit(None).cast("struct<n_words:bigint,hits:array<struct<first:bigint,after:bigint>>,items:array<string>>")


def _searched(text: Column) -> Callable[[DataFrame, Callable[[], ItemAutomaton]], DataFrame]:
    """Function that adds the leaks of a block in ``text`` to those in column ``found``."""

    def search(rows: DataFrame, items_of: Callable[[], ItemAutomaton]) -> DataFrame:
        @arrow_function(FOUND)
        def found(texts: pa.Array, before: pa.Array) -> pa.Array:
            leaks, out = items_of(), []
            for text, old in zip(texts.to_pylist(), before.to_pylist()):
                words = words_of(text)
                hits, ids = leaks.search(words)
                if old is not None:
                    hits = _united(hits + [(x["first"], x["after"]) for x in old["hits"]])
                    ids |= {*old["items"]}
                out.append((len(words), hits, sorted(ids)))
            return pa.array(out, FOUND)

        return rows.withColumn("found", found(text, "found"))

    return search


def find(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
    window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per document: doc, n_words, hits (stretches of words, may touch) and items (ids, sorted)."""
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), _not_found().alias("found"))
    search = _searched(F.col("text"))
    return _each_block(rows, items, item_id_col, item_text_col, block_bytes, search, window).select("doc", "found.*")


def _united(hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, after in sorted(hits):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(after, out[-1][1]))
        else:
            out.append((first, after))
    return out


def without(text: str, hits: list[tuple[int, int]]) -> str:
    """``text`` without these stretches of words."""
    raw = text.encode()
    at = [m.span() for m in WORD.finditer(raw)]
    kept, free = [], 0
    for first, after in hits:
        kept.append(raw[free : at[first][0]])
        free = at[after - 1][1]
    return b"".join([*kept, raw[free:]]).decode()


def mostly_leaked(hits: list[tuple[int, int]], n_words: int, coverage: float) -> bool:
    return sum(after - first for first, after in hits) > coverage * n_words


def cut(text: str, leaks: ItemAutomaton, coverage: float) -> str | None:
    """``text`` without leaked words, or None if they are more than ``coverage`` of it."""
    words = words_of(text)
    hits, _ = leaks.search(words)
    if mostly_leaked(hits, len(words), coverage):
        return None
    while hits:  # again, because what stood around a cut is now adjacent
        text = without(text, hits)
        hits, _ = leaks.search(words_of(text))
    return text


def _remove_by_blocks(rows: DataFrame, coverage: float, search: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """As ``cut`` does, with the leaks of all blocks taken together before each cut."""

    def cleaned_up_to(limit: float):
        @arrow_function(CLEANED)
        def cleaned(texts: pa.Array, found: pa.Array) -> pa.Array:
            out = []
            for text, leaks in zip(texts.to_pylist(), found.to_pylist()):
                hits = [(x["first"], x["after"]) for x in leaks["hits"]]
                kept = not mostly_leaked(hits, leaks["n_words"], limit)
                out.append((without(text, hits) if hits and kept else text, kept))
            return pa.array(out, CLEANED)

        return cleaned.asNondeterministic()

    rows, limit = rows.withColumn("changed", F.lit(True)), coverage
    while True:
        found = search(rows.withColumn("found", _not_found()))
        done = found.select("row", (F.size("found.hits") > 0).alias("changed"), cleaned_up_to(limit)("text", "found").alias("done"))
        rows = saved(done.filter("done.kept").select("row", F.col("done.text").alias("text"), "changed"), "leaks-cut")
        if rows.filter("changed").isEmpty():
            return rows
        limit = 1.0  # shares are those of the whole text


def remove(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
    item_text_col: str = "text", window: int = WINDOW_WORDS, coverage: float = COVERAGE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` without leaked words and without documents mostly made of them.

    Null texts stay.  Columns are those of ``docs``.
    """

    def clean(rows: DataFrame, items_of: Callable[[], ItemAutomaton]) -> DataFrame:
        @arrow_function(CLEANED)
        def cleaned(texts: pa.Array) -> pa.Array:
            leaks = items_of()
            out = [None if x is None else cut(x, leaks, coverage) for x in texts.to_pylist()]
            kept = [b is not None or a is None for a, b in zip(texts.to_pylist(), out)]
            return pa.array(zip(out, kept), CLEANED)

        # marked as not repeatable, so that filtering does not search every text a second time
        done = rows.select("row", cleaned.asNondeterministic()("text").alias("done"))
        return done.filter("done.kept").select("row", F.col("done.text").alias("text"))

    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))

    def each_block(rows: DataFrame, apply: Callable[[DataFrame, Callable[[], ItemAutomaton]], DataFrame]) -> DataFrame:
        return _each_block(rows, items, item_id_col, item_text_col, block_bytes, apply, window)

    if block_count(items, item_text_col, block_bytes) == 1:
        rows = each_block(rows, clean)
    else:
        search = _searched(F.when(F.col("changed"), F.col("text")))
        rows = _remove_by_blocks(rows, coverage, lambda rows: each_block(rows, search))
    return rows.select(*(F.col("text" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns))
