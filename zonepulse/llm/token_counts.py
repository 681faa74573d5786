"""Token counts under a byte-pair vocabulary, without making the tokens.

A word starts as a linked list of symbols.  A heap holds the rank of every
adjacent pair that the vocabulary merges; the lowest pair is merged, its
neighbours form new pairs, and so on until the heap is empty.  The word then
has its first number of symbols less the merges, so no identifier is looked up.

The vocabulary file's own normaliser and splitter prepare each blank-separated
piece, and pieces seen before are not counted again: a few hundred thousand
frequent pieces make up most of any corpus.

Defined results: a null or empty text has no tokens; repeated rows are counted
each; a table without rows gives none.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from itertools import count

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonepulse.llm.tables import arrow_function

#: Pieces a Python worker remembers; a full memory is emptied, results stay the same.
REMEMBERED = 1_000_000
#: Text that normalising changes only in case: printable ASCII and Latin-1 letters.
SIMPLE = re.compile("[!-~\u00c0-\u00ff]+")


def byte_letters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = (b for b in range(256) if b not in kept)
    return {b: chr(b) for b in kept} | {b: chr(256 + i) for i, b in enumerate(rest)}


class PieceCounts(dict):
    """Number of tokens of each blank-separated piece, worked out when first asked for.

    Pieces can be counted apart only if the vocabulary's splitter drops white
    space, which is checked.
    """

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        model, library = spec["model"], Tokenizer.from_str(vocabulary)
        self.normal, self.split = library.normalizer, library.pre_tokenizer
        if [x for x, _ in self.split.pre_tokenize_str("a b")] != ["a", "b"]:
            raise ValueError("this vocabulary keeps white space in its tokens")
        self.end = model["end_of_word_suffix"] or ""
        self.number: dict[str, int] = defaultdict(count().__next__)
        pairs = (x.split(" ") if isinstance(x, str) else x for x in model["merges"])
        number, pairs = self.number, [*pairs]
        #: Rank of each pair of symbols, and the symbol that each rank makes.
        self.ranks = {number[a] << 32 | number[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.made = [number[a + b] for a, b in pairs]
        special = sorted((re.escape(x["content"]) for x in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(special) or r"(?!)")
        steps = spec["pre_tokenizer"].get("pretokenizers", [])
        self.words = next((regex.compile(x["pattern"]["Regex"]) for x in steps if x["type"] == "Split"), None)
        self.lowers = self.normal is not None and self.normal.normalize_str("A") == "a"
        self.letters = byte_letters()
        self.left: dict[str, int] = {}

    def __missing__(self, piece: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        text = piece.decode()
        plain = self.special.split(text)
        n = self[piece] = len(plain) - 1 + sum(self.tokens(word) for x in plain if x for word in self._words(x))
        return n

    def _words(self, text: str) -> list[str]:
        """Words of a piece in the vocabulary's letters; the common case does without its library."""
        if self.words and SIMPLE.fullmatch(text):
            words = self.words.findall(text.lower() if self.lowers else text)
            return [x if x.isascii() else x.encode().decode("latin-1").translate(self.letters) for x in words]
        text = self.normal.normalize_str(text) if self.normal else text
        return [word for word, _ in self.split.pre_tokenize_str(text)]

    def tokens(self, word: str) -> int:
        if (n := self.left.get(word)) is None:
            if len(self.left) >= REMEMBERED:
                self.left.clear()
            n = self.left[word] = self.symbols_left(word)
        return n

    def symbols_left(self, word: str) -> int:
        """Symbols of ``word`` that remain when no adjacent pair can be merged."""
        ranks, made = self.ranks.get, self.made
        symbols = [*map(self.number.__getitem__, word[:-1]), self.number[word[-1] + self.end]]
        left = len(symbols)
        after = [*range(1, left), -1]
        before = list(range(-1, left - 1))
        # an entry is the pair's rank and, in the low 32 bits, the place of its first symbol
        heap = [
            rank << 32 | i for i in range(left - 1) if (rank := ranks(symbols[i] << 32 | symbols[i + 1])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            entry = heapq.heappop(heap)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if j < 0 or symbols[i] < 0 or ranks(symbols[i] << 32 | symbols[j]) != rank:
                continue  # one of the two went into another merge meanwhile
            symbols[i] = merged = made[rank]
            symbols[j] = -1
            left -= 1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                if (rank := ranks(merged << 32 | symbols[k])) is not None:
                    heapq.heappush(heap, rank << 32 | i)
            h = before[i]
            if h >= 0 and (rank := ranks(symbols[h] << 32 | merged)) is not None:
                heapq.heappush(heap, rank << 32 | h)
        return left


#: The last vocabulary a Python worker used, with the counts it remembers.
_ready: dict[str, PieceCounts] = {}


def piece_counts(vocabulary: str) -> PieceCounts:
    if vocabulary not in _ready:
        _ready.clear()
        _ready[vocabulary] = PieceCounts(vocabulary)
    return _ready[vocabulary]


def token_counter(df: DataFrame, vocabulary_path: str):
    """Function from a text column to its token counts.

    ``vocabulary_path`` is a ``tokenizers`` JSON file readable by the driver,
    which sends it to the executors; vocabularies have a few MB.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = df.sparkSession.sparkContext.broadcast(file.read())

    @arrow_function(pa.int64())
    def count(texts: pa.Array) -> pa.Array:
        tokens = piece_counts(vocabulary.value).__getitem__
        return pa.array([sum(map(tokens, x.split())) if x else 0 for x in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return count


def count_tokens(docs: DataFrame, vocabulary_path: str, text_col: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text in column ``into``, replacing one of that name."""
    return docs.withColumn(into, token_counter(docs, vocabulary_path)(text_col))


def utf8_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
