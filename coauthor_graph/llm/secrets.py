"""Finding secrets in texts: fixed forms, and strings that look random.

Passwords and keys are random, words are not. The Shannon entropy of a window
that slides over each long string tells them apart: it is high where the letters
hardly repeat. Moving the window by one character changes two letter counts, so
each step takes the same short time however wide the window is. What is possible
depends on the alphabet, so each character class has its own window and limit.
Strings that look random but are known to be harmless are left out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coauthor_graph.llm.tables import text_slices

Span = tuple[int, int, str]

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Character classes: what a string consists of, the window's length, and the bits for each character from which it is
#: random. Of the windows over random strings of a class, 19 of 20 lie above its limit; words run together lie below.
CLASSES = (
    (re.compile(r"[0-9A-Fa-f]{24,}"), 24, 3.15),
    (re.compile(r"[A-Z0-9]{20,}"), 20, 3.55),
    (re.compile(r"[A-Za-z0-9+/_-]{24,}"), 24, 4.0),
)
_LONG = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")

#: Harmless strings, searched for in the string with the 24 characters before it: UUIDs, checksums that say so, data in
#: web addresses, alphabets, numbers, and placeholders.
HARMLESS = (
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"(?i)(?:sha-?(?:1|224|256|384|512)|md5|checksum|digest|commit|revision|base64)[\s:=,-]",
    r"(?i)(?:abcdefghij|klmnopqrst|0123456789|qwertyuiop)",
    r"(?i)(?:example|placeholder|changeme|dummy|xxxxx)",
    r"://[^\s]*$",
    r"(?:^|[^A-Za-z0-9+/_-])[0-9_/+-]+$",
)


@lru_cache(None)
def _steps(window: int) -> tuple[list[int], int]:
    """What one more occurrence of a letter seen ``c`` times adds to the sum of ``c log2 c``, as whole numbers, and their unit."""
    unit = 1 << 32
    sums = [0] + [round(c * math.log2(c) * unit) for c in range(1, window + 1)]
    return [b - a for a, b in zip(sums, sums[1:])], unit


def random_parts(text: str, window: int, bits: float) -> list[tuple[int, int]]:
    """The parts of ``text`` that windows with at least so many bits for each character cover."""
    steps, unit = _steps(window)
    # The entropy of a window is log2(window) - sum / window.
    limit = int((math.log2(window) - bits) * window * unit)
    counts, total, parts = dict.fromkeys(text, 0), 0, []
    for end, letter in enumerate(text):
        if end >= window:
            old = text[end - window]
            counts[old] -= 1
            total -= steps[counts[old]]
        total += steps[counts[letter]]
        counts[letter] += 1
        if total <= limit and end + 1 >= window:
            start = end + 1 - window
            if parts and start <= parts[-1][1]:
                parts[-1] = parts[-1][0], end + 1
            else:
                parts.append((start, end + 1))
    return parts


def any_of(patterns: tuple[str, ...]) -> re.Pattern:
    """One pattern for several; each may begin with ``(?i)``. No patterns match nothing."""
    return re.compile("|".join(f"(?i:{p[4:]})" if p.startswith("(?i)") else f"(?:{p})" for p in patterns) or "(?!)")


def by_rule(text: str) -> list[Span]:
    """Assignments to names of secrets, access keys and long hexadecimal numbers."""
    return ([(*m.span(), "assign") for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
            + [(*m.span(), "access") for m in _ACCESS.finditer(text)] + [(*m.span(), "hex") for m in _HEX.finditer(text)])


def by_entropy(text: str, taken: list[Span], harmless: re.Pattern) -> list[Span]:
    """Random strings that overlap none of the spans ``taken`` and aren't known to be harmless."""
    found: list[tuple[int, int]] = []
    for run in _LONG.finditer(text):
        start, string = run.start(), run.group()
        parts = sorted((start + at.start() + a, start + at.start() + b) for chars, window, bits in CLASSES
                       for at in chars.finditer(string) for a, b in random_parts(at.group(), window, bits))
        if parts and not harmless.search(text[max(0, start - 24): run.end()]):
            for a, b in parts:
                if found and a <= found[-1][1]:
                    found[-1] = found[-1][0], max(b, found[-1][1])
                else:
                    found.append((a, b))
    if not found:
        return []
    # Of the spans that begin before a string ends, the furthest end tells whether one reaches into it.
    taken = sorted(taken)
    starts, reach = [s for s, _, _ in taken], np.maximum.accumulate([0] + [e for _, e, _ in taken])
    return [(a, b, "random") for a, b in found if reach[np.searchsorted(starts, b)] <= a]


def with_secrets(docs: DataFrame, text: str = "text", out: str = "secrets", harmless: tuple[str, ...] = HARMLESS) -> DataFrame:
    """Add ``out``: an array of the secrets in the whole text, each ``kind, start, end``.

    Positions count code points, the end is exclusive, and the array is in order of
    start, then kind as in ``KINDS``. A null or empty text has none. Strings in which,
    or shortly before which, a pattern of ``harmless`` is found are no random ones;
    the other kinds don't heed it. Other columns stay; one named ``out`` is replaced.
    """
    fields = [pa.field("kind", pa.string()), pa.field("start", pa.int32()), pa.field("end", pa.int32())]

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = any_of(harmless)
        for texts in text_slices(batches):
            rows = []
            for t in texts:
                base = by_rule(t) if t else []
                spans = base + by_entropy(t, base, known) if t else []
                rows.append([(k, s, e) for s, e, k in sorted(spans, key=lambda x: (x[0], KINDS.index(x[2])))])
            flat = [x for row in rows for x in row]
            values = pa.StructArray.from_arrays([pa.array([x[i] for x in flat], f.type) for i, f in enumerate(fields)], fields=fields)
            yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), values)

    return docs.withColumn(out, find(F.col(text)))
