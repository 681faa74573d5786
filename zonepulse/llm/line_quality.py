"""Quality rules on whole texts and on lines that recur across a host's documents.

A page's own sentences occur once; menus, notices and slogans occur on a large
share of their host's pages.  Lines are normalised and hashed, the distinct
documents holding each line are counted per host, and lines above the limit
are removed everywhere but in the first document that has them.  A document
that loses most of its words this way is rejected, as is one that fails the
rules on its own text (too short, or too many words in repeated windows).

Exact copies count as one document and share one verdict, so copying a page
never turns its text into page furniture.

Defined results: a null text has no words and fails the rules; a null host is
a host of its own; rows repeated in the input are repeated in the output; a
table without rows gives none.  Other columns are left alone, whatever their
names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.tables import arrow_function, joined, saved

#: A line is removed from a host when this share of its distinct documents has it ...
LINE_SHARE = 0.05
#: ... and at least so many do.
LINE_DOCUMENTS = 20
#: A document is rejected when a smaller share of its words remains.
WORDS_LEFT = 0.2
#: Rules on the text alone.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

SYMBOLS = b"#*$%&|<>"
NORMAL = bytes.maketrans(b"123456789", b"0" * 9)
MEASURES = pa.struct(
    [(c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("lines", pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())])))]
)
KEY = ["doc", "host", "text_hash"]


def repeated_window_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """Words inside any window of ``width`` words that the text holds twice or more."""
    if len(words) <= width:
        return 0
    ids: dict[bytes, int] = {}
    one = np.array([ids.setdefault(w, len(ids)) for w in words], np.int64)
    codes, largest = one, len(ids)
    for k in range(1, width):
        if largest * len(ids) >= 2**63:  # renumber, so that a code still names one window
            codes = np.unique(codes, return_inverse=True)[1]
            largest = int(codes.max()) + 1
        codes, largest = codes[:-1] * len(ids) + one[k:], largest * len(ids)
    ordered = np.sort(codes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(codes, twice))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return int(np.count_nonzero(np.cumsum(change)))


def hashed_lines(text: bytes) -> list[tuple[int, int]]:
    """Signed hash of each line, blind to case, digits and spacing, and its number of words."""
    lines = [x.split() for x in text.lower().translate(NORMAL).split(b"\n")]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(x)) for x in lines], np.uint64)
    return list(zip(hashes.view(np.int64).tolist(), map(len, lines)))


def _measures(text: str | None) -> tuple:
    raw = (text or "").encode()
    words = raw.split()
    per_line: dict[int, int] = {}
    for line, n in hashed_lines(raw):
        if n:
            per_line[line] = per_line.get(line, 0) + n
    return (
        len(words),
        len(text or "") - (len(raw) - sum(map(len, words))),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        _repeated_lines(raw),
        repeated_window_words(words),
        list(per_line.items()),
    )


def _repeated_lines(raw: bytes) -> int:
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


@arrow_function(MEASURES)
def measure(texts: pa.Array) -> pa.Array:
    """Counts on each text, and the words of each of its distinct lines."""
    return pa.array(map(_measures, texts.to_pylist()), MEASURES)


@arrow_function(pa.string())
def without_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Each text without the lines whose hash is in ``removed``."""
    out = []
    for text, gone in zip(texts.to_pylist(), removed.to_pylist()):
        if text is not None and gone:
            drop = set(gone)
            text = "\n".join(x for x, (h, _) in zip(text.split("\n"), hashed_lines(text.encode())) if h not in drop)
        out.append(text)
    return pa.array(out, pa.string())


def _common_lines(measured: DataFrame, line_share: float, line_documents: int) -> DataFrame:
    """Key of each document with the common lines it loses: lines, words_lost."""
    copies = measured.groupBy("host", "text_hash").agg(F.min("doc").alias("doc"))
    hosts = copies.groupBy("host").agg(F.count("*").alias("host_docs"))
    lines = measured.select(*KEY, F.inline("lines"))
    limit = F.greatest(F.lit(line_documents), F.col("host_docs") * line_share)
    common = (
        lines.groupBy("host", "line", "text_hash").agg(F.min("doc").alias("doc"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("docs"), F.min_by("text_hash", F.struct("doc", "text_hash")).alias("first_text"))
        .filter(F.col("docs") > line_documents)
    )
    common = joined(common, hosts, ["host"]).filter(F.col("docs") > limit).select("host", "line", "first_text")
    lost = joined(lines, common, ["host", "line"]).filter("text_hash <> first_text")
    return lost.groupBy(*KEY).agg(F.collect_set(F.struct("line", "words")).alias("lost")).select(
        *KEY,
        F.col("lost.line").alias("lost_lines"),
        F.aggregate("lost.words", F.lit(0).cast("long"), lambda a, b: a + b).alias("words_lost"),
    )


def judge(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    line_share: float = LINE_SHARE,
    line_documents: int = LINE_DOCUMENTS,
    words_left: float = WORDS_LEFT,
) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept``, ``lost_lines``.

    Columns: doc, host, text_hash, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, words_lost, lost_lines, kept.
    """
    measured = saved(
        docs.select(
            F.col(id_col).alias("doc"),
            F.col(host_col).alias("host"),
            F.xxhash64(text_col).alias("text_hash"),
            measure(text_col).alias("m"),
        ).select(*KEY, "m.*"),
        "line-quality",
    )
    lost = _common_lines(measured, line_share, line_documents)
    few = F.col("n_words") < MIN_WORDS
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    words_lost = F.coalesce("words_lost", F.lit(0))
    return (
        joined(measured.drop("lines"), lost, KEY, "left")
        .withColumn("words_lost", words_lost)
        .withColumn("base_failed", few | repeats)
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("n_words") - F.col("words_lost") >= words_left * F.col("n_words")),
        )
    )


def clean(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", **limits: float
) -> DataFrame:
    """The documents that pass, without the common lines; columns as in ``docs``."""
    verdict = judge(docs, id_col, text_col, host_col, **limits).filter("kept")
    verdict = verdict.groupBy(*KEY).agg(F.first("lost_lines").alias("lost_lines"))
    # every column of docs travels inside one struct, so no name can clash
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("doc"),
        F.col(host_col).alias("host"),
        F.xxhash64(text_col).alias("text_hash"),
    )
    kept = joined(rows, verdict, KEY).select("row", "lost_lines")
    shorter = without_lines(F.when(F.col("lost_lines").isNotNull(), F.col("row")[text_col]), "lost_lines")
    kept = kept.select("row", shorter.alias("shorter"))
    return kept.select(
        *(
            F.coalesce("shorter", F.col("row")[c]).alias(c) if c == text_col else F.col("row")[c].alias(c)
            for c in docs.columns
        )
    )
