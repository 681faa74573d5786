"""Spans found in texts: kind, start and end, in code points, end exclusive."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

#: (start, place of the kind in its list of kinds, end)
Span = tuple[int, int, int]


def listed(spans: Iterable[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    return ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(spans))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def matches(pattern: re.Pattern, text: str, kind: int) -> Iterator[tuple[Span, str]]:
    for m in pattern.finditer(text):
        yield (m.start(), kind, m.end()), m[0]


def merged(spans: Iterable[Span]) -> list[Span]:
    """Spans that cover the same characters, none overlapping; a group takes the kind of its first."""
    out: list[Span] = []
    for a, k, b in sorted(spans):
        if out and a < out[-1][2]:
            out[-1] = (out[-1][0], out[-1][1], max(b, out[-1][2]))
        else:
            out.append((a, k, b))
    return out
