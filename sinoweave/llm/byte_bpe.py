"""Byte-level BPE: texts to token ids and back, with the tokenizers library.

The vocabulary is a rank file (one line per token: its bytes in base64, its
id), which also fixes the merge order. The driver turns it into a tokenizer once and sends that to the
tasks; its size is that of the vocabulary. Texts are encoded in Arrow batches.

A space followed by a character that is not white space always starts a new piece of the split
pattern, so the parts of a text between such spaces are encoded on their own. Most parts recur,
and a task keeps the ids of those it has met.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, models, pre_tokenizers

from .batches import text_bytes, text_slices, with_columns

KEPT_PARTS = 200_000      # parts of texts whose ids a task remembers
PART_START = re.compile(r"(?= \S)")
PLAIN_WORD = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([.,;:!?]?)")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file, read on Spark's driver."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def build_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that merges two neighbours whenever their union is a token, lowest id first."""
    letters = byte_characters()
    spelled = {token: "".join(letters[b] for b in token) for token in ranks}
    merges = [(spelled[token[:i]], spelled[token[i:]])
              for token in sorted(ranks, key=ranks.get) for i in range(1, len(token))
              if token[:i] in ranks and token[i:] in ranks]
    out = Tokenizer(models.BPE(vocab={spelled[t]: r for t, r in ranks.items()}, merges=merges,
                               ignore_merges=True))
    out.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return out


class _Parts(dict):
    """Ids of text parts (little-endian 32-bit), encoded when first asked for.

    A part stands without the space before it. One that is empty or starts with white space can't be
    encoded apart from the white space before it; its value is None.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.letters = dict(enumerate(byte_characters()))

    def word(self, word: str, mark: str) -> bytes:
        """A space, a word of letters and perhaps a mark: two pieces, so the split pattern isn't needed."""
        pieces = [" " + word, mark] if mark else [" " + word]
        return np.array([token.id for piece in pieces for token in self.model.tokenize(
            piece.encode().decode("latin-1").translate(self.letters))], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, part: str) -> bytes | None:
        if len(self) >= KEPT_PARTS:
            self.clear()
        if plain := PLAIN_WORD.fullmatch(part):
            out = self.word(*plain.groups())
        else:
            out = None if not part or part[0].isspace() else self.encode(" " + part)
        self[part] = out
        return out

    def ids(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        found = list(map(self.__getitem__, rest))
        if None in found:
            first, *rest = PART_START.split(text)
            found = [self[part[1:]] for part in rest]
        return self.encode(first) + b"".join(found)


_LOADED: dict[int, _Parts] = {}


def _parts(spec: str) -> _Parts:
    """The task's encoder; worker processes keep it between tasks."""
    key = hash(spec)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = _Parts(Tokenizer.from_str(spec))
    return _LOADED[key]


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, spark: SparkSession, path: str):
        ranks = read_ranks(path)
        table = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        self._spec = spark.sparkContext.broadcast(build_tokenizer(ranks).to_str())
        self._table = spark.sparkContext.broadcast(table)

    def encode(self, docs: DataFrame, text: str = "text", packed: bool = False,
               restore: bool = False) -> DataFrame:
        """Add ``ids array<int>`` and ``starts array<int>`` to every row.

        ``starts`` gives the character of the text in which each token begins; the tokens of a
        split character share its position. With ``packed``, both are binary instead, 32-bit
        little-endian integers end to end, which is smaller and quicker to pass on. With ``restore``, a
        column ``restored binary`` has the bytes that the ids decode to, found in the same pass. Null and empty
        texts have no tokens. Columns of these names are replaced.
        """
        spec, table = self._spec, self._table
        kind = T.BinaryType() if packed else T.ArrayType(T.IntegerType())
        added = {"ids": kind, "starts": kind, **({"restored": T.BinaryType()} if restore else {})}
        schema = T.StructType([*(f for f in docs.schema.fields if f.name not in added),
                               *(T.StructField(k, v) for k, v in added.items())])

        def column(values: np.ndarray, ends: np.ndarray) -> pa.Array:
            if packed:
                return pa.array([values[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
            return pa.ListArray.from_arrays(ends, values)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = _parts(spec.value)
            widths = np.array([len(t) for t in table.value], np.int64)
            for batch in batches:
                for rows in text_slices(batch, text):
                    found = [parts.ids(t) if t else b"" for t in rows[text].to_pylist()]
                    ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
                    ids = np.frombuffer(b"".join(found), "<u4").astype("<i4")
                    out = {"ids": column(ids, ends),
                           "starts": column(_character_starts(rows[text], widths[ids], ends), ends)}
                    if restore:
                        out["restored"] = pa.array([_joined(table.value, ids[a:b])
                                                    for a, b in zip(ends, ends[1:])], pa.binary())
                    yield with_columns(rows, **out)

        return docs.mapInArrow(run, schema)

    def decode(self, ids: Column) -> Column:
        """The bytes that the ids stand for; null for null."""
        table = self._table

        @F.pandas_udf("binary")
        def run(column: pd.Series) -> pd.Series:
            return column.map(lambda x: None if x is None else _joined(table.value, x))

        return run(ids)

    def decode_text(self, ids: Column) -> Column:
        """The text that the ids stand for.

        Where ids start or end inside a character, as in a cut-off sequence, its
        bytes that are there become one replacement character (U+FFFD).
        """
        @F.pandas_udf("string")
        def run(column: pd.Series) -> pd.Series:
            return column.map(lambda x: None if x is None else bytes(x).decode(errors="replace"))

        return run(self.decode(ids))


def _joined(table: list[bytes], ids: np.ndarray) -> bytes:
    return b"".join(map(table.__getitem__, ids.tolist()))


def _character_starts(texts: pa.Array, widths: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The character, counted from its text's start, in which each token's first byte lies."""
    data, offsets = text_bytes(texts)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    if not len(widths):
        return np.zeros(0, np.int32)
    at = np.cumsum(widths) - widths
    first = np.concatenate([character, [0]])[offsets[:-1]]
    return (character[at] - np.repeat(first, np.diff(ends))).astype(np.int32)
