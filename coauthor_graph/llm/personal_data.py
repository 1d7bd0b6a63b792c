"""Finding and masking personal data: fixed rules, and a semi-Markov conditional random field.

The rules find e-mail and IP addresses, card and phone numbers of strict form.
The random field adds looser forms, such as phone numbers without a country
code. It scores whole candidate segments (digits, groups, signs, checksum)
rather than single tokens, and dynamic programming picks the boundaries and
kinds of all segments of a stretch of text together. It learns from what the
rules find in the corpus itself.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coauthor_graph.llm.tables import text_slices

KINDS = ("email", "ip", "card", "phone")
#: Words that one entity can span.
ENTITY_WORDS = 5
#: Documents that training reads, about, and the stretches of text it uses.
TRAIN_ROWS = 4_000
TRAIN_STRETCHES = 6_000

Span = tuple[int, int, str]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# The look-behind keeps long digit runs linear; no match can start inside one.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
# A word with a digit or an at sign; only such words can belong to an entity.
_MARKED = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")


def luhn(digits: str) -> bool:
    back = digits[::-1]
    return (sum(map(int, back[::2])) + sum(sum(divmod(2 * int(d), 10)) for d in back[1::2])) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """All matches of strict form as (start, end, kind), by start and then kind."""
    found, last, before, at = [], 0, 0, text.find("@")
    while at >= 0:
        head = text[max(last, before): at]
        start = at - (len(head) - len(head.rstrip(_LOCAL)))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, last := domain.end(), "email"))
        before = at + 1
        at = text.find("@", max(before, last))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.group().split(".")):
            found.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _NOT_DIGIT.sub("", m.group())
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), m.end(), "card"))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
            found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring marked words, each word as (start, end) without the punctuation around it."""
    run, end = [], -9
    for m in _MARKED.finditer(text):
        if run and not (m.start() - end <= 3 and text[end: m.start()].isspace()):
            yield run
            run = []
        word = m.group()
        around = "\"'<[{" + "(" * ("@" in word)
        start = m.start() + len(word) - len(word.lstrip(around))
        stop = m.end() - len(word) + len(word.rstrip(".,;:!?\"'>]}" + ")" * ("@" in word or "(" not in word)))
        run.append((start, max(start, stop)))
        end = m.end()
    if run:
        yield run


_BANDS = {"digits": (0, 3, 6, 8, 11, 15, 19), "groups": (0, 1, 2, 3, 4, 5), "dots": (0, 1, 2, 3),
          "joins": (0, 1, 2, 3), "letters": (0, 2, 8), "ats": (0, 1), "words": (1, 2, 3, 4)}
_FLAGS = ("plus", "bracket", "luhn", "octets", "domain", "3-3-4", "4-4-4-4", "other sign", "always")
_AT = {(name, i): k for k, (name, i) in enumerate((name, i) for name, bands in _BANDS.items() for i in range(len(bands) + 1))}
FEATURES = len(_AT) + len(_FLAGS)


def features(segment: str, words: int) -> tuple[int, ...]:
    """Positions of the features that hold for a whole segment of ``words`` words."""
    groups = [g for g in _NOT_DIGIT.split(segment) if g]
    digits = sum(map(len, groups))
    counts = {"digits": digits, "groups": len(groups), "dots": segment.count("."), "joins": segment.count("-") + segment.count(" "),
              "letters": sum(map(str.isalpha, segment)), "ats": segment.count("@"), "words": words}
    shape = [*map(len, groups)]
    flags = (segment[:1] == "+", "(" in segment, 12 <= digits <= 19 and luhn("".join(groups)),
             len(groups) == 4 and segment.count(".") == 3 and all(len(g) <= 3 and int(g) <= 255 for g in groups),
             bool(_DOMAIN.fullmatch(segment.rpartition("@")[2])), shape[-3:] == [3, 3, 4], shape == [4] * 4,
             any(c in "/:=_%$€#*" for c in segment), True)
    return (*(_AT[name, int(np.searchsorted(bands, counts[name]))] for name, bands in _BANDS.items()),
            *(len(_AT) + i for i, on in enumerate(flags) if on))


def fit(examples: list[tuple[list[str], list[tuple[int, int, int]]]], words: int = ENTITY_WORDS, steps: int = 300) -> np.ndarray:
    """Maximum-likelihood weights, one row for each feature and one column for "nothing" and each kind.

    An example is the words of a stretch and its entities as (first word, number of words, column).
    """
    weights = np.zeros((FEATURES, len(KINDS) + 1))
    examples = [e for e in examples if len(e[0]) <= 2 * words]
    if not examples:
        weights[-1, 1:] = -9  # nothing learnt: add nothing
        return weights
    length = max(len(e[0]) for e in examples)
    on = np.zeros((len(examples), length, words, FEATURES), np.float32)
    gold = np.zeros((len(examples), length, words, len(KINDS) + 1), np.float32)
    sizes = np.array([len(e[0]) for e in examples])
    for z, (parts, entities) in enumerate(examples):
        for i in range(len(parts)):
            for n in range(1, min(words, len(parts) - i) + 1):
                on[z, i, n - 1, list(features(" ".join(parts[i: i + n]), n))] = 1
        free = set(range(len(parts)))
        for i, n, k in entities:
            gold[z, i, n - 1, k] = 1
            free -= set(range(i, i + n))
        gold[z, sorted(free), 0, 0] = 1
    barred = np.where(on[..., -1:] > 0, 0.0, -1e9) + np.where((np.arange(words)[:, None] > 0) & (np.arange(len(KINDS) + 1) == 0), -1e9, 0.0)
    flat = on.reshape(-1, FEATURES)
    wanted = flat.T @ gold.reshape(len(flat), -1)
    drift, spread = np.zeros_like(weights), np.zeros_like(weights)
    every = np.arange(len(examples))
    for step in range(1, steps + 1):
        score = (flat @ weights.astype(np.float32)).reshape(gold.shape) + barred
        total = np.logaddexp.reduce(score, axis=-1)
        ahead, back = np.full((length + 1, len(examples)), -1e9), np.full((length + words + 1, len(examples)), -1e9)
        ahead[0] = 0
        for t in range(1, length + 1):
            ahead[t] = np.logaddexp.reduce([ahead[t - n] + total[:, t - n, n - 1] for n in range(1, min(words, t) + 1)], axis=0)
        back[sizes, every] = 0
        for t in range(length - 1, -1, -1):
            back[t] = np.logaddexp(back[t], np.logaddexp.reduce([back[t + n] + total[:, t, n - 1] for n in range(1, words + 1)], axis=0))
        reach = np.stack([back[n: n + length].T for n in range(1, words + 1)], axis=-1)
        chance = np.exp(np.minimum(0, score + (ahead[:length].T[:, :, None] + reach - ahead[sizes, every][:, None, None])[..., None]))
        slope = (wanted - flat.T @ chance.reshape(len(flat), -1).astype(np.float32)) / len(examples) - 1e-4 * weights
        drift, spread = 0.9 * drift + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights += 0.1 * (drift / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights


class Finder:
    """Finds all personal data of a text with given weights."""

    def __init__(self, weights: np.ndarray, words: int = ENTITY_WORDS):
        self.words = words
        columns = weights.T.tolist()
        self._score = lru_cache(1 << 16)(lambda on: [sum(map(c.__getitem__, on)) for c in columns])

    def decode(self, text: str, run: list[tuple[int, int]]) -> Iterator[Span]:
        """The best segmentation of a stretch: its entities, without overlap."""
        best, back = [0.0], [(0, 0)]
        for t in range(1, len(run) + 1):
            options = []
            for n in range(1, min(self.words, t) + 1):
                start, end = run[t - n][0], run[t - 1][1]
                score = self._score(features(text[start:end], n))
                k = max(range(n > 1, len(score)), key=score.__getitem__)
                options.append((best[t - n] + score[k], n, k))
            top = max(options)
            best.append(top[0])
            back.append(top[1:])
        t = len(run)
        while t:
            n, k = back[t]
            if k:
                yield run[t - n][0], run[t - 1][1], KINDS[k - 1]
            t -= n

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """The spans of the rules, and those that the random field adds beside them."""
        base = rule_spans(text)
        taken, added, i = sorted((s, e) for s, e, _ in base), [], 0
        reach = np.maximum.accumulate([e for _, e in taken]).tolist()
        for run in stretches(text):
            while i < len(taken) and reach[i] <= run[0][0]:
                i += 1
            if len(run) == 1 and i < len(taken) and taken[i][0] <= run[0][0] and run[0][1] <= taken[i][1]:
                continue  # the rules have it all
            for start, end, kind in sorted(self.decode(text, run)):
                j = i
                while j < len(taken) and reach[j] <= start:
                    j += 1
                if j == len(taken) or taken[j][0] >= end:
                    added.append((start, end, kind))
        return base, added


def examples_of(text: str) -> Iterator[tuple[list[str], list[tuple[int, int, int]]]]:
    """The stretches of a text with what the rules find in them, as ``fit`` takes them.

    A phone number also gives an example without its country code, so that
    national forms are learnt. A single group of an entity's digits gives an
    example of nothing, so that plain numbers are left alone.
    """
    known = {(s, e): KINDS.index(k) + 1 for s, e, k in reversed(rule_spans(text))}
    for run in stretches(text):
        if len(run) > 2 * ENTITY_WORDS:
            continue
        parts, found, free = [text[s:e] for s, e in run], [], 0
        for i in range(len(run)):
            for n in range(min(ENTITY_WORDS, len(run) - i), 0, -1):
                if i >= free and (kind := known.get((run[i][0], run[i + n - 1][1]))):
                    found.append((i, n, kind))
                    free = i + n
                    break
        yield parts, found
        for i, n, kind in found:
            for group in {g for g in _NOT_DIGIT.split(" ".join(parts[i: i + n])) if 0 < len(g) <= 6}:
                yield [group], []
            if KINDS[kind - 1] == "phone" and n > 1:
                yield parts[i + 1: i + n], [(0, n - 1, kind)]


def train(docs: DataFrame, text: str = "text", train_rows: int = TRAIN_ROWS) -> np.ndarray:
    """Weights learnt from about ``train_rows`` documents, chosen by a hash of their text."""
    rows = docs.select(F.col(text).alias("text")).where("text is not null")
    share = min(1.0, train_rows / max(1, rows.count()))

    @F.pandas_udf("array<string>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [json.dumps(e) for e in examples_of(t)])

    chosen = (rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)
              .select(F.explode(found("text")).alias("example")).distinct()
              .orderBy(F.xxhash64("example"), "example").limit(TRAIN_STRETCHES).collect())
    return fit([json.loads(r["example"]) for r in chosen])


def _written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for s, e, k in sorted(spans, key=lambda x: (x[0], KINDS.index(x[2]), x[1])))


def with_personal_data(docs: DataFrame, weights: np.ndarray, text: str = "text", out: str = "personal_data") -> DataFrame:
    """Add ``out``: a struct of the spans by rule (``base``) and of all spans (``spans``).

    Both are written ``kind:start:end`` in code points, end exclusive, joined
    by commas. A null or empty text has none. Other columns stay; one named
    ``out`` is replaced.
    """

    @F.arrow_udf("base string, spans string")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = Finder(weights)
        for texts in text_slices(batches):
            both = [finder.spans(t or "") for t in texts]
            base, spans = [_written(b) for b, _ in both], [_written(b + a) for b, a in both]
            yield pa.StructArray.from_arrays([pa.array(base, pa.string()), pa.array(spans, pa.string())], ["base", "spans"])

    return docs.withColumn(out, find(F.col(text)))


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    parts, end = [], 0
    for start, stop, kind in sorted(spans):
        if start >= end:
            parts += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def mask_personal_data(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Replace all personal data in ``text``; null texts stay null, other columns stay as they are."""

    @F.arrow_udf("string")
    def mask(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = Finder(weights)
        for texts in text_slices(batches):
            yield pa.array([None if t is None else masked(t, sum(finder.spans(t), [])) for t in texts], pa.string())

    return docs.withColumn(text, mask(F.col(text)))
