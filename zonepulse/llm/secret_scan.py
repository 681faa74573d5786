"""Secrets in texts: known forms, and strings that a tokenizer finds random.

A byte-pair vocabulary packs the text it was made from into long tokens and
breaks random strings into many short ones.  A long run of key characters with
few characters per token is therefore reported, but for known digests and
identifiers in it: those are random by design and grant nothing.  What is left
of a run around them is tested by itself.

Known forms, each from the left without overlaps: an assignment to a name such
as ``password`` or ``api_key`` with a value of six characters or more, an access
key id, and a long run of lower-case hexadecimal digits.  They are reported
whatever the token test says.

Defined results: a null text counts as empty and holds no secrets; repeated
rows are scanned each; a table without rows gives none.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.spans import Span, digest, listed, matches
from zonepulse.llm.tables import arrow_function

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Runs that may be keys.
SHORTEST_RUN = 16
RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST_RUN},}}")
LETTER = re.compile(r"[A-Za-z]")
#: Digests in hexadecimal by their usual lengths, identifiers with a fixed form (UUID), and digests of linked files.
KNOWN = re.compile(
    r"(?<![A-Za-z0-9])(?:sha(?:1-[A-Za-z0-9+/]{27}=|256-[A-Za-z0-9+/]{43}=|384-[A-Za-z0-9+/]{64}|512-[A-Za-z0-9+/]{86}==)"
    r"|[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})(?![A-Za-z0-9])"
)
#: A run with fewer characters per token is random.
CHARS_PER_TOKEN = 2.0
#: Runs with fewer characters than this are held to a stricter limit, as more words come close to the other.
LONG_RUN = 20
SHORT_CHARS_PER_TOKEN = 1.6
#: How the vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RESULT = pa.struct(
    [("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()), ("n_random", pa.int64()),
     ("base_sha256", pa.string()), ("spans", pa.string())]
)

#: The encoding of the last vocabulary a Python worker used.
_ready: dict[bytes, tiktoken.Encoding] = {}


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a file of ranks (``token rank`` lines, tokens in base 64)."""
    if ranks not in _ready:
        _ready.clear()
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        _ready[ranks] = tiktoken.Encoding("keys", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    return _ready[ranks]


def known_forms(text: str) -> list[Span]:
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [span for span, match in matches(ACCESS, text, 1) if len(match) >= 20]
    return found + [span for span, _ in matches(HEX, text, 2)]


def unknown_runs(text: str) -> Iterator[tuple[Span, str]]:
    """Runs of key characters, without the known digests and identifiers in them."""
    for (first, kind, _), run in matches(RUN, text, 3):
        start = 0
        for stop, after in [*(m.span() for m in KNOWN.finditer(run)), (len(run), 0)]:
            if stop - start >= SHORTEST_RUN:
                yield (first + start, kind, first + stop), run[start:stop]
            start = after


def random_runs(text: str, enc: tiktoken.Encoding, chars_per_token: float) -> list[Span]:
    """Runs of key characters with few characters per token that are no known digest or identifier."""
    found = []
    for span, run in unknown_runs(text):
        long = len(run) >= LONG_RUN
        if run.isdigit():
            continue
        if not LETTER.search(run) and not (long and any(map(str.isdigit, run))):  # rules, dates, phone numbers
            continue
        limit = chars_per_token if long else min(chars_per_token, SHORT_CHARS_PER_TOKEN)
        if len(run) < limit * len(enc.encode_ordinary(run)):
            found.append(span)
    return found


def scan(
    docs: DataFrame, ranks_path: str, text_col: str = "text", into: str = "secrets",
    chars_per_token: float = CHARS_PER_TOKEN,
) -> DataFrame:
    """``docs`` with struct column ``into``: counts by kind, digest of the known forms, all spans.

    ``ranks_path`` is a file of byte-pair ranks readable by the driver, which
    sends it to the executors; such files have about a MB.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @arrow_function(RESULT)
    def secrets_in(texts: pa.Array) -> pa.Array:
        enc, out = encoding(ranks.value), []
        for text in texts.to_pylist():
            base = known_forms(text or "")
            added = random_runs(text or "", enc, chars_per_token)
            n = [sum(k == kind for _, k, _ in base) for kind in range(3)]
            out.append((*n, len(added), digest(listed(base, KINDS)), listed(base + added, KINDS)))
        return pa.array(out, RESULT)

    return docs.withColumn(into, secrets_in(text_col))
