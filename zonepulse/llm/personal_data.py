"""Personal data in texts: fixed forms, and identifiers that share their contexts.

E-mail and IP addresses, card and phone numbers are found by their form.
They are also seeds: the two words before a seed are a lexical pattern, and
whatever identifier follows the same pattern elsewhere is likely personal
too (a membership number after ``member no:``).  Patterns and identifiers form
a graph over the whole corpus.  A pattern's confidence is the mean score of the
distinct identifiers that follow it, an identifier's score comes from the
reliable patterns before it, and a few rounds let scores travel.  Identifiers
with a high score are reported wherever they occur.

Defined results: a null text counts as empty and holds nothing; repeated rows
are scanned each, and repeats of an identifier lend a pattern no weight; a table
without rows gives none.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.spans import Span, digest, listed, merged
from zonepulse.llm.tables import arrow_function, joined, saved

KINDS = ("email", "ip", "card", "phone", "context")
CONTEXT = KINDS.index("context")

#: Times that scores travel from identifiers to patterns and back.
ROUNDS = 3
#: A pattern is reliable with this confidence and so many distinct scored identifiers.
CONFIDENCE = 0.6
SUPPORT = 5

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT, BLANK = re.compile(r"[0-9]"), re.compile(r"\s")
EDGES = ".,;:!?()[]{}\"'<>|*#"
#: An identifier has so many digits at least.
ID_DIGITS = 4
#: The words of a pattern lie within so many characters before the identifier.
CONTEXT_CHARS = 120

RESULT = pa.struct(
    [("n_email", pa.int64()), ("n_ip", pa.int64()), ("n_card", pa.int64()), ("n_phone", pa.int64()),
     ("base_sha256", pa.string()),
     ("base", pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))),
     ("seen", pa.list_(pa.struct([("pattern", pa.string()), ("identifier", pa.int64()), ("seed", pa.bool_()),
                                  ("start", pa.int64()), ("end", pa.int64())])))]
)


def emails(text: str) -> list[Span]:
    """Addresses from the left; each ``@`` is looked at once, however long its neighbours are."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            found.append((start, 0, domain.end()))
            free = domain.end()
        else:
            free = at + 1  # no address starts before this sign any more
        at = text.find("@", free)
    return found


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def fixed_forms(text: str) -> list[Span]:
    found = emails(text)
    for m in IP.finditer(text):
        parts = [x.lstrip("0") or "0" for x in m[0].split(".")]
        if all(len(x) <= 3 and int(x) <= 255 for x in parts):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return found


def identifiers(text: str, taken: list[Span]) -> list[tuple[int, int]]:
    """Blank-separated pieces with several digits, trimmed, that overlap no span in ``taken``."""
    found, free, spans = [], 0, merged(taken)
    k = 0
    while digit := DIGIT.search(text, free):
        piece = text[free : digit.start()].rsplit(None, 1) if digit.start() > free else []
        start = digit.start()
        if piece and not text[start - 1].isspace():
            start -= len(piece[-1])
        end = (blank.start() if (blank := BLANK.search(text, digit.start())) else len(text))
        free = end
        raw = text[start:end]
        a, b = start + len(raw) - len(raw.lstrip(EDGES)), end - len(raw) + len(raw.rstrip(EDGES))
        while k < len(spans) and spans[k][2] <= a:
            k += 1
        if (k == len(spans) or spans[k][0] >= b) and sum("0" <= c <= "9" for c in text[a:b]) >= ID_DIGITS:
            found.append((a, b))
    return found


def pattern_before(text: str, start: int) -> str | None:
    """The two words before ``start``; None if there are fewer nearby."""
    near = max(0, start - CONTEXT_CHARS)
    words = text[near:start].lower().split()
    return " ".join(words[-2:]) if len(words) > 2 or len(words) == 2 and near == 0 else None


def _scan(text: str | None) -> tuple:
    text = text or ""
    base = fixed_forms(text)
    spans = [(a, b, True) for a, _, b in base] + [(a, b, False) for a, b in identifiers(text, base)]
    seen = [
        (pattern_before(text, a), xxhash.xxh64_intdigest(text[a:b].lower()) - 2**63, seed, a, b) for a, b, seed in spans
    ]
    return (*(sum(k == kind for _, k, _ in base) for kind in range(4)), digest(listed(base, KINDS)), base, seen)


@arrow_function(RESULT)
def scan_texts(texts: pa.Array) -> pa.Array:
    """Fixed forms in each text, and every identifier with the pattern before it."""
    return pa.array(map(_scan, texts.to_pylist()), RESULT)


def personal_identifiers(
    seen: DataFrame, rounds: int = ROUNDS, confidence: float = CONFIDENCE, support: int = SUPPORT
) -> DataFrame:
    """Identifiers that are no seeds but score high in the graph of patterns: identifier, score.

    ``seen`` has a row for each place: pattern, identifier, seed.
    """
    edges = saved(
        seen.filter("pattern IS NOT NULL").groupBy("pattern", "identifier").agg(F.max("seed").alias("seed")),
        "context-graph",
    )
    scores = None
    for _ in range(rounds):
        known = F.col("seed").cast("double")
        scored = edges
        if scores is not None:
            scored = edges.join(scores, "identifier", "left")
            known = F.greatest(known, F.coalesce("score", F.lit(0.0)))
        patterns = (
            scored.groupBy("pattern")
            .agg(F.avg(known).alias("confidence"), F.sum(known).alias("support"))
            .filter((F.col("confidence") >= confidence) & (F.col("support") >= support))
        )
        doubt = F.sum(F.log(F.greatest(1 - F.col("confidence"), F.lit(0.01))))
        scores = saved(
            edges.filter("NOT seed").join(patterns, "pattern").groupBy("identifier")
            .agg((1 - F.exp(doubt)).alias("score")),
            "context-scores",
        )
    return scores.filter(F.col("score") >= confidence)


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits: float) -> DataFrame:
    """One row per document with all its spans.

    Columns: doc, text_hash, n_email, n_ip, n_card, n_phone, base_sha256 (digest
    of the fixed forms' list), found (array of start, kind, end; kind is a place in
    ``KINDS``) and spans (their list as text).
    """
    scanned = saved(
        docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_hash"), scan_texts(text_col).alias("r"))
        .select(F.monotonically_increasing_id().alias("row"), "doc", "text_hash", "r.*"),
        "personal-data",
    )
    seen = scanned.select("row", F.inline("seen"))
    added = (
        seen.filter("NOT seed").join(personal_identifiers(seen, **limits), "identifier")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", F.lit(CONTEXT).alias("kind"), "end")).alias("added"))
    )
    found = F.when(F.col("added").isNull(), F.col("base")).otherwise(F.concat("base", "added"))
    names = F.array(*map(F.lit, KINDS))
    text = F.transform(
        "found", lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))
    )
    return (
        scanned.join(added, "row", "left")
        .withColumn("found", F.array_sort(found))
        .withColumn("spans", F.array_join(text, ","))
        .drop("row", "seen", "base", "added")
    )


@arrow_function(pa.string())
def masked(texts: pa.Array, added: pa.Array) -> pa.Array:
    """Each text with its fixed forms and the spans of ``added`` replaced by their kind, as in ``<EMAIL>``."""
    out = []
    for text, more in zip(texts.to_pylist(), added.to_pylist()):
        spans = fixed_forms(text or "") + [(x["start"], x["kind"], x["end"]) for x in more or ()]
        while spans:
            for a, k, b in reversed(merged(spans)):
                text = f"{text[:a]}<{KINDS[k].upper()}>{text[b:]}"
            spans = fixed_forms(text)
        out.append(text)
    return pa.array(out, pa.string())


def mask(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits: float) -> DataFrame:
    """``docs`` with personal data in the texts masked; rows and other columns stay as they are."""
    found = find(docs, id_col, text_col, **limits).select(
        "doc", "text_hash", F.filter("found", lambda x: x["kind"] == CONTEXT).alias("added")
    )
    found = saved(
        found.filter(F.size("added") > 0).groupBy("doc", "text_hash").agg(F.first("added").alias("added")),
        "personal-spans",
    )
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_hash"))
    rows = joined(rows, found, ["doc", "text_hash"], "left")
    rows = rows.select("row", masked(F.col("row")[text_col], "added").alias("masked"))
    return rows.select(
        *(F.col("masked" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns)
    )
