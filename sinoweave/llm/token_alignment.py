"""Alignment of the tokens that two tokenizers make of one text.

Tokens of both are compared by the bytes at which they end. Where both end at one byte, a group is complete: the
tokens of both sides that spell the same stretch of text. Most groups are one to one, in long stretches. At such
a stretch the two arrays of ends are equal but for a shift of the index, so its length is found by comparing
ever longer slices at that shift. Only the irregular groups between stretches are walked token by token; each of
them sets a new shift.

Side A is a byte-level BPE file of the tokenizers library, side B a sentencepiece model, which puts a space
before the text. Neither has tokens with a space behind another character. So a text can be encoded in parts
that start at such spaces, and a task keeps the ids of the parts that it has met.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ..session import materialize
from .batches import text_slices, with_columns
from .byte_bpe import PLAIN_WORD, byte_characters

KEPT_PARTS = 400_000       # a task forgets the parts of texts it has met once they are more
BLOCK_PAIRS = 2_000_000    # pairs of ids whose counts a task holds at a time
TEXT_BYTES = 2 << 20       # texts are aligned in slices of about this size
LINK_FIELDS = 3             # id of side A, id of side B, number of places
PART_START = re.compile(r"(?<=\S)(?= +[^ ])")
UNEVEN = re.compile(r"\s |\A | \Z")   # a text without these can be split at every space
SPACE = "▁"           # sentencepiece's sign for a space
OTHER_BYTES = 0xFFFFFFFF   # stands for a part that side B doesn't spell as it is


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Last tokens of all groups on both sides, and the overlapping tokens of the irregular ones.

    ``a`` and ``b`` are rising byte positions (64-bit) at which tokens end; their last values are equal.
    """
    # Different marks at the ends make every comparison stop there.
    one, two = np.append(a, -1).tobytes(), np.append(b, -2).tobytes()
    ends_a, ends_b = memoryview(one).cast("q"), memoryview(two).cast("q")
    stretches, links_a, links_b = array("q"), array("q"), array("q")
    x = y = closed = 0   # places in the two arrays, in bytes
    stop = 8 * len(a)
    while x < stop or closed:
        start, step = x, 8
        while one[x:x + step] == two[y:y + step]:
            x += step
            y += step
            step *= 2
        while step > 8:
            step //= 2
            if one[x:x + step] == two[y:y + step]:
                x += step
                y += step
        # The group that closed just before has the same shift as the stretch behind it.
        i, j = x // 8, y // 8
        length = (x - start) // 8 + closed
        stretches.extend((i - length, j - length, length))
        closed = 0
        if x < stop:
            end_a, end_b = ends_a[i], ends_b[j]
            links_a.append(i)
            links_b.append(j)
            while end_a != end_b:
                if end_a < end_b:
                    i += 1
                    end_a = ends_a[i]
                else:
                    j += 1
                    end_b = ends_b[j]
                links_a.append(i)
                links_b.append(j)
            x, y, closed = 8 * i + 8, 8 * j + 8, 1
    first_a, first_b, size = np.frombuffer(stretches, np.int64).reshape(-1, 3).T
    inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return (np.repeat(first_a, size) + inside, np.repeat(first_b, size) + inside,
            np.frombuffer(links_a, np.int64), np.frombuffer(links_b, np.int64))


def text_parts(text: str) -> list[str]:
    """Parts of a text that can be encoded apart, each without the space before it."""
    if UNEVEN.search(text):
        return [part[1:] for part in PART_START.split(" " + text)]
    return text.split(" ")


class _Encoders:
    """Both tokenizers, with the ids of parts met before (little-endian 32-bit numbers)."""

    def __init__(self, spec: str, model: bytes):
        self.a = Tokenizer.from_str(spec)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        self.letters = dict(enumerate(byte_characters()))
        self.bytes_b = piece_bytes(self.b)
        self.widths = [np.array([len(t) for t in side], np.int64) for side in (token_bytes(self.a), self.bytes_b)]
        self.known: dict[str, tuple[bytes, bytes]] = {}

    def ids_a(self, parts: list[str]) -> Iterator[list[int]]:
        """Ids of side A. A word of letters and a mark behind it are one piece each, which saves splitting them."""
        plain = [PLAIN_WORD.fullmatch(part) for part in parts]
        others = iter(self.a.encode_batch([" " + part for part, word in zip(parts, plain) if not word],
                                          add_special_tokens=False))
        for word in plain:
            if not word:
                yield next(others).ids
                continue
            letters, mark = word.groups()
            pieces = [" " + letters, mark] if mark else [" " + letters]
            yield [token.id for piece in pieces for token in self.a.model.tokenize(
                piece.encode().decode("latin-1").translate(self.letters))]

    def learn(self, parts: list[str]) -> None:
        for part, a, b in zip(parts, self.ids_a(parts), self.b.encode(parts, num_threads=1)):
            if b"".join([self.bytes_b[i] for i in b]) != (" " + part).encode():
                b = [OTHER_BYTES]
            self.known[part] = array("I", a).tobytes(), array("I", b).tobytes()

    def ids(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Ids of both sides for every text; none for null and empty texts and for those with other bytes on one
        side."""
        if len(self.known) > KEPT_PARTS:
            self.known.clear()
        parts = [text_parts(text) if text else [] for text in texts]
        self.learn(list(set().union(*parts) - self.known.keys()))
        out, strange = [], array("I", [OTHER_BYTES]).tobytes()
        for of_text in parts:
            a, b = zip(*map(self.known.__getitem__, of_text)) if of_text else ((), ())
            out.append((b"", b"") if strange in b else (b"".join(a), b"".join(b)))
        return out


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Bytes of every id of a byte-level vocabulary, which must have a token for each single byte."""
    byte = {letter: b for b, letter in enumerate(byte_characters())}
    out = [b""] * tokenizer.get_vocab_size()
    for token, number in tokenizer.get_vocab().items():
        if all(letter in byte for letter in token):
            out[number] = bytes(map(byte.__getitem__, token))
    if len({token for token in out if len(token) == 1}) < 256:
        raise ValueError("the vocabulary can't spell every byte")
    return out


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """Bytes of every piece; those of the form <0xHH> stand for one byte."""
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("the model has pieces with a space behind another character, so texts can't be cut at spaces")
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(pieces)]


def pack_links(links: np.ndarray) -> bytes:
    """Rows of three numbers as 32-bit integers, all first bytes first, so that storage can compress them well."""
    return links.astype("<u4").view(np.uint8).T.tobytes()


def unpack_links(packed: bytes) -> np.ndarray:
    """The rows ``id of side A, id of side B, number of places`` that pack_links packed."""
    planes = np.frombuffer(packed, np.uint8).reshape(4 * LINK_FIELDS, -1)
    return np.ascontiguousarray(planes.T).view("<u4").astype(np.int64)


_LOADED: dict[int, _Encoders] = {}


def _encoders(spec: str, model: bytes) -> _Encoders:
    """The task's encoders; worker processes keep them between tasks."""
    key = hash((spec, model))
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = _Encoders(spec, model)
    return _LOADED[key]


def _encode_rows(encoders: _Encoders, texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Ids of all texts end to end for both sides, and the n + 1 bounds between texts."""
    found = encoders.ids(texts.to_pylist())
    ids = [np.frombuffer(b"".join(side), "<u4").astype(np.int64) for side in zip(*found)]
    return ids, [np.cumsum([0, *(len(x) // 4 for x in side)]) for side in zip(*found)]


def _listings(ids: list[np.ndarray], bounds: list[np.ndarray], last: list[np.ndarray], names: pa.Array,
              size_a: int) -> list[str]:
    """The groups of each text, written as ``a1,a2|b1;a3|b2,b3``.

    ``names`` has the text of each id with the sign behind it: for an id of side A a comma or, if it closes its
    side of a group, a bar; then for side B a comma or a semicolon.
    """
    closes = [np.zeros(len(side), np.int64) for side in ids]
    for side, ends in zip(closes, last):
        side[ends] = 1
    group = [np.cumsum(side) - side for side in closes]
    codes = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    codes[np.arange(len(ids[0])) + np.concatenate([[0], last[1] + 1])[group[0]]] = 2 * ids[0] + closes[0]
    codes[np.arange(len(ids[1])) + (last[0] + 1)[group[1]]] = 2 * (size_a + ids[1]) + closes[1]
    spelled = names.take(pa.array(codes))
    _, offsets, data = spelled.buffers()
    at = np.frombuffer(offsets, np.int64)[bounds[0] + bounds[1]]
    letters = memoryview(data) if data else b""
    return [str(letters[a:max(a, b - 1)], "ascii") for a, b in zip(at.tolist(), at[1:].tolist())]


def align_tokens(spark: SparkSession, docs: DataFrame, vocabulary: str, model: str, text: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row, and how the tokens of its text match.

    ``vocabulary`` is the file of side A, ``model`` that of side B. Added columns: ``n_a, n_b, n_groups, n_links
    long``; ``groups string``, the ids of both sides by group, as in ``a1,a2|b1;a3|b2,b3``; ``links binary``,
    the different pairs of ids whose tokens overlap and the number of places, which unpack_links reads. Null and
    empty texts, and those that one side spells with other bytes, have no tokens: zeros, an empty string and no
    links. Rows may repeat; kept columns with the names of added ones are replaced.
    """
    with open(vocabulary, encoding="utf-8") as a, open(model, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    numbers = {name: T.LongType() for name in ("n_a", "n_b", "n_groups", "n_links")}
    added = {**numbers, "groups": T.StringType(), "links": T.BinaryType()}
    kept = [name for name in keep if name not in added]
    schema = T.StructType([*(docs.schema[name] for name in kept), *(T.StructField(k, v) for k, v in added.items())])
    source = docs.select(*kept, F.col(text).alias("_aligned_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(*files.value)
        size_a, size_b = map(len, encoders.widths)
        names = pa.array([f"{i}{sign}" for size, signs in ((size_a, ",|"), (size_b, ",;"))
                          for i in range(size) for sign in signs], pa.large_string())
        for batch in batches:
            for rows in text_slices(batch, "_aligned_text", TEXT_BYTES):
                ids, bounds = _encode_rows(encoders, rows["_aligned_text"])
                ends = [np.cumsum(width[side]) for width, side in zip(encoders.widths, ids)]
                last_a, last_b, links_a, links_b = shared_ends(*ends)
                single = (np.diff(last_a, prepend=-1) == 1) & (np.diff(last_b, prepend=-1) == 1)
                links_a = np.concatenate([last_a[single], links_a])
                links_b = np.concatenate([last_b[single], links_b])
                row = np.searchsorted(bounds[0], links_a, side="right") - 1
                pairs, places = np.unique((row * size_a + ids[0][links_a]) * size_b + ids[1][links_b], return_counts=True)
                row_ends = np.searchsorted(pairs, np.arange(rows.num_rows + 1) * (size_a * size_b))
                sums = np.concatenate([[0], np.cumsum(places)])[row_ends]
                out = {"n_a": np.diff(bounds[0]), "n_b": np.diff(bounds[1]),
                       "n_groups": np.diff(np.searchsorted(last_a, bounds[0])), "n_links": np.diff(sums),
                       "groups": pa.array(_listings(ids, bounds, [last_a, last_b], names, size_a), pa.string())}
                links = np.stack([pairs // size_b % size_a, pairs % size_b, places], axis=1)
                out["links"] = pa.array([pack_links(links[a:b]) for a, b in zip(row_ends, row_ends[1:])], pa.binary())
                result = with_columns(rows, **{k: pa.array(v) for k, v in out.items()})
                yield result.select(schema.names)

    return source.mapInArrow(run, schema)


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """``link_a, link_b, rows``: how many rows have each pair of ids linked. Tasks add up their own rows first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "links")):
            links = unpack_links_of(batch)[0]
            codes, rows = np.unique((links[:, 0] << 32) + links[:, 1], return_counts=True)
            yield pa.RecordBatch.from_pydict({"link_a": codes >> 32, "link_b": codes & 0xFFFFFFFF, "rows": rows})

    counts = aligned.select("links").mapInArrow(run, "link_a long, link_b long, rows long")
    return counts.groupBy("link_a", "link_b").agg(F.sum("rows").alias("rows"))


def unpack_links_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The links of all rows end to end, and the n + 1 bounds between rows."""
    found = [unpack_links(packed) for packed in batch["links"].to_pylist()]
    return np.concatenate([np.empty((0, LINK_FIELDS), np.int64), *found]), np.cumsum([0, *map(len, found)])


def count_links(spark: SparkSession, aligned: DataFrame) -> DataFrame:
    """Judge the links of every row by how many rows have the same pair of ids linked.

    Takes the table of align_tokens, whose rows should be stored, as they are read several times. Adds ``n_best
    long``, the links whose pair is the most frequent one of its A id (ties included), and ``count_sum long``,
    the sum of all links' numbers of rows, and drops the column links. Tasks hold the numbers in blocks of whole
    A ids, so their memory is bounded; vocabularies of usual size need one block.
    """
    counts = materialize(linked_pairs(aligned), spark, "linked-pairs")
    widths = counts.groupBy("link_a").agg(F.count("*").alias("pairs")).orderBy("link_a").toPandas()
    block = (widths["pairs"].cumsum() // BLOCK_PAIRS).to_numpy()
    scored = aligned.withColumn("n_best", F.lit(0).cast("long")).withColumn("count_sum", F.lit(0).cast("long"))
    for number in np.unique(block):
        ids = widths["link_a"][block == number]
        if number != block[0]:
            scored = materialize(scored, spark, "linked-rows")
        scored = _add_block(spark, scored, counts.where(F.col("link_a").between(int(ids.min()), int(ids.max()))))
    return scored.drop("links")


def _add_block(spark: SparkSession, rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the links whose pairs are in this block to n_best and count_sum."""
    table = pairs.withColumn("code", F.shiftleft("link_a", 32) + F.col("link_b")).toPandas().sort_values("code")
    is_best = table["rows"] == table.groupby("link_a")["rows"].transform("max")
    block = spark.sparkContext.broadcast(tuple(column.to_numpy() for column in (table["code"], table["rows"], is_best)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number, best = block.value
        for batch in (part for whole in batches for part in text_slices(whole, "links")):
            links, ends = unpack_links_of(batch)
            code = (links[:, 0] << 32) + links[:, 1]
            at = np.minimum(np.searchsorted(known, code), len(known) - 1)
            places = np.where(known[at] == code, links[:, 2], 0)
            out = {}
            for name, values in (("n_best", places * best[at]), ("count_sum", places * number[at])):
                sums = np.concatenate([[0], np.cumsum(values)])[ends]
                out[name] = pa.array(batch[name].to_numpy(zero_copy_only=False) + np.diff(sums), pa.int64())
            yield with_columns(batch, **out).select(batch.schema.names)

    return rows.mapInArrow(run, rows.schema)
