"""Encoding and decoding with the vocabulary of a SentencePiece BPE model.

Byte-pair encoding merges the best-ranked neighbours first. Its result can be
had without merging: each prefix of a word has one last token, which depends
only on the token before it. An automaton finds all vocabulary pieces that end
at each position; the one that is compatible with the last token of the prefix
before it is the prefix's last token. Two tokens are compatible if encoding
both together gives these two again. The ids are then read off backwards.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from coauthor_graph.llm.tables import portions

SPACE = "▁"
#: Words, and pairs of tokens, that a Python worker remembers.
REMEMBERED_WORDS, REMEMBERED_PAIRS = 350_000, 500_000


class PieceCoder:
    """Encodes and decodes like the model's own library, with an end id after each text."""

    def __init__(self, model: bytes):
        spm = SentencePieceProcessor(model_proto=model)
        probe = " aÅﬁ  b\t"
        if spm.normalize(probe) != (SPACE + probe).replace(" ", SPACE):
            raise ValueError("only models that leave texts as they are, with a space before them, are supported")
        self.end = spm.eos_id()
        size = spm.get_piece_size()
        special = [spm.is_byte(i) or spm.is_control(i) or spm.is_unknown(i) or spm.is_unused(i) for i in range(size)]
        self.text = ["" if s else spm.id_to_piece(i) for i, s in enumerate(special)]
        self.ids = {p: i for i, p in enumerate(self.text) if p}
        self.rank = {p: -spm.get_score(i) for p, i in self.ids.items()}
        self.byte = {int(spm.id_to_piece(i)[3:5], 16): i for i in range(size) if spm.is_byte(i)}
        self.unknown = spm.unk_id()
        self.raw = [p.replace(SPACE, " ").encode() for p in self.text]
        for b, i in self.byte.items():
            self.raw[i] = bytes([b])
        self.raw[self.unknown] = spm.decode([self.unknown]).encode()
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("only models whose pieces hold no space after a letter are supported")
        # No token crosses a point where no piece does: before these characters, and between a letter and those.
        plain = [chr(c) for c in range(33, 127)]
        inner, ends = {c for p in self.ids for c in p[1:]}, set(re.findall(r"(?<=[^\W\d_])[!-~]", "\n".join(self.ids)))
        alone = "".join(re.escape(c) for c in plain if c not in inner) + r"\n\t"
        sign = "".join(re.escape(c) for c in plain if c in inner and c not in ends)
        rest = f"[^ {alone}{sign}]"
        more = rf"(?:(?<![^\W\d_])[{sign}]+{rest}*)*" if sign else ""
        self.words = re.compile(rf" *{rest}+{more}|[{alone}]{rest}*{more}" + (rf"| *[{sign}]+{rest}*{more}" if sign else "") + "| +").findall
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            # Some pieces can't result from merges; no text has them.
            if self.merged(piece) == [piece]:
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}
        # Words met lately, and before: what isn't met again is forgotten.
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def merged(self, text: str) -> list[str]:
        """Byte-pair encoding by its definition, for short texts."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self.rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == np.inf:
                break
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, a: int, b: int) -> bool:
        return self.merged(self.text[a] + self.text[b]) == [self.text[a], self.text[b]]

    def word(self, word: str) -> tuple[int, ...]:
        """The ids of a word with the spaces before it."""
        pairs, done = self.pairs, 0
        # For each prefix length: its last token, and where that starts.
        token, start = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        for end, (length, i) in self.automaton.iter(word):
            end += 1
            if end == done:
                continue
            before = end - length
            if before:
                if (last := token[before]) >= 0:
                    fits = pairs.get(pair := last << 32 | i)
                    if fits is None:
                        if len(pairs) >= REMEMBERED_PAIRS:
                            pairs.clear()
                        fits = pairs[pair] = self.compatible(last, i)
                    if not fits:
                        continue
                elif word[before - 1] in self.ids:
                    continue
                # Else a character outside the vocabulary comes before, and the token starts anew.
            token[end], start[end], done = i, before, end
        out: list[int] = []
        at = len(word)
        while at:
            if token[at] >= 0:
                out.append(token[at])
                at = start[at]
            else:
                out += [self.byte[b] for b in reversed(word[at - 1].encode())] if self.byte else [self.unknown]
                at -= 1
        out.reverse()
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        known = self.known
        for word in self.words(" " + text.replace(SPACE, " ")) if text else ():
            ids = known.get(word)
            if ids is None:
                ids = self.older.get(word) or self.word(word.replace(" ", SPACE))
                if len(word) <= 64:
                    if len(known) >= REMEMBERED_WORDS:
                        self.older, self.known = known, (known := {})
                    known[word] = ids
            out += ids
        out.append(self.end)
        return out

    def decode(self, ids: list[int]) -> str:
        raw = b"".join(map(self.raw.__getitem__, ids))
        return (raw[1:] if raw[:1] == b" " and self.text[ids[0]] else raw).decode("utf-8", "replace")


@lru_cache(1)
def coder(model: bytes) -> PieceCoder:
    """The coder of this worker, with all that it remembers; later tasks use it again."""
    return PieceCoder(model)


def with_ids(docs: DataFrame, model: bytes, text: str = "text", out: str = "pieces") -> DataFrame:
    """Add ``out``: a struct of the token ids (``ids``) and the text decoded from them (``text``).

    The whole text is encoded, and an end id added. A null text counts as
    empty and has the end id alone. ``model`` is the content of the model's
    file. Other columns stay; one named ``out`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = [f for f in docs.schema.fields if f.name != out]
    columns, at = docs.columns, docs.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(shared.value)
        for batch in batches:
            start = 0
            for texts in portions(batch.column(at).to_pylist(), 1 << 20):
                ids, ends, back = array("i"), [0], []
                for t in texts:
                    found = own.encode(t or "")
                    ids.extend(found)
                    ends.append(len(ids))
                    back.append(own.decode(found))
                found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
                kept = [batch.column(i).slice(start, len(texts)) for i, name in enumerate(columns) if name != out]
                yield pa.RecordBatch.from_arrays([*kept, pa.StructArray.from_arrays([found, pa.array(back, pa.string())], ["ids", "text"])], [*(c for c in columns if c != out), out])
                start += len(texts)

    return docs.mapInArrow(encode, StructType([*rest, StructField(out, StructType().add("ids", ArrayType(IntegerType())).add("text", "string"))]))


def with_text(docs: DataFrame, model: bytes, ids: str = "ids", out: str = "text") -> DataFrame:
    """Add ``out``: the text that the token ids stand for; null ids stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = coder(shared.value)
        for rows in batches:
            yield pd.Series([None if x is None else own.decode(x.tolist()) for x in rows], dtype=object)

    return docs.withColumn(out, decode(F.col(ids)))
