"""SimHash fingerprints of texts, and a search for fingerprints within a Hamming radius.

Each term (a run of words) is hashed, and every bit of the hash votes for or against the
same bit of the fingerprint with the term's weight. A fingerprint is one or two 64-bit
words, held in the columns ``f0``, ``f1``.

Everything is built from SQL functions. The votes of a term are counted two bits to a
long, 32 bits apart, so 32 sums serve 64 bits; a count stays below 2^32 because the
weights of a text never add up to more than a few times its length. Sums are formed in the task
that reads the text, and one row per text is shuffled.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PAIR_MASK = (1 << 32) + 1
WORD_BITS = 64


def words(text: Column) -> Column:
    """Words between ASCII white space, with A-Z in lower case; null and blank texts have none."""
    bare = F.btrim(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WHITE_SPACE))
    return F.filter(F.split(bare, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def _shingles(tokens: Column, length: int) -> Column:
    """One struct of words per shingle; a shorter text is one shingle, an empty one has none."""
    padded = F.when(F.size(tokens).between(1, length - 1), F.array(F.concat_ws(" ", tokens))) \
        .otherwise(tokens)
    count = F.greatest(F.size(padded) - (length - 1), F.least(F.size(padded), F.lit(1)))
    return F.arrays_zip(*[F.slice(padded, i + 1, count) for i in range(length)])


def _majority(sums: list[Column], total: Column) -> Column:
    """The 64-bit word whose bits are those with more than half of the total weight."""
    word = F.lit(0).cast("long")
    for i, votes in enumerate(sums):
        for bit, count in ((i, votes.bitwiseAND((1 << 32) - 1)),
                           (i + 32, F.shiftrightunsigned(votes, 32))):
            value = (1 << bit) - (1 << 64 if bit == 63 else 0)
            word = word.bitwiseOR(F.when(2 * count > total, F.lit(value)).otherwise(
                F.lit(0)).cast("long"))
    return word


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text", shingle: int = 3,
                 hash_words: int = 1, weighted: bool = False) -> DataFrame:
    """``keys, f0[, f1]``: one fingerprint for each distinct value of the key columns.

    Terms are shingles of ``shingle`` words, counted as often as they occur. With
    ``weighted``, a term's weight is its length in characters, since long phrases say
    more than runs of short function words; else each counts once. A text without words
    has the fingerprint zero. Rows that agree in all keys are fingerprinted together, so
    the keys must tell different texts apart. Null keys are kept.
    """
    split = texts.select(*keys, words(F.col(text)).alias("_words"))
    terms = split.select(*keys, F.explode_outer(_shingles(F.col("_words"), shingle)).alias("_t"))
    phrase = F.concat_ws(" ", *[F.col("_t").getField(str(i)) for i in range(shingle)])
    terms = terms.select(*keys, F.when(F.col("_t").isNotNull(), phrase).alias("_p"))
    weight = F.length("_p") if weighted else F.lit(1)
    seeds = [[]] + [[F.lit(i)] for i in range(1, hash_words)]
    hashed = terms.select(
        *keys, F.when(F.col("_p").isNull(), 0).otherwise(weight).cast("long").alias("_w"),
        *[F.xxhash64(F.col("_p"), *seed).alias(f"_h{i}") for i, seed in enumerate(seeds)])
    votes = [F.sum(F.shiftright(f"_h{w}", i).bitwiseAND(PAIR_MASK) * F.col("_w")).alias(f"_s{w}_{i}")
             for w in range(hash_words) for i in range(32)]
    counted = hashed.groupBy(*keys).agg(F.sum("_w").alias("_total"), *votes)
    return counted.select(*keys, *[
        _majority([F.col(f"_s{w}_{i}") for i in range(32)], F.col("_total")).alias(f"f{w}")
        for w in range(hash_words)])


def hex_string(*parts: Column) -> Column:
    """The fingerprint as lower-case hexadecimal digits, 16 for each word."""
    return F.lower(F.concat(*[F.lpad(F.hex(p), 16, "0") for p in parts]))


def distance(left: list[Column], right: list[Column]) -> Column:
    """Number of differing bits."""
    return sum((F.bit_count(a.bitwiseXOR(b)) for a, b in zip(left, right, strict=True)),
               F.lit(0))


def likeness(left: list[Column], right: list[Column]) -> Column:
    """Estimated cosine similarity of the term vectors behind two fingerprints, 0 to 1.

    The share of differing bits estimates the angle between the vectors.
    """
    angle = distance(left, right) * (math.pi / (WORD_BITS * len(left)))
    return F.greatest(F.lit(0.0), F.cos(angle))


def _blocks(hash_words: int, count: int) -> list[tuple[int, int, int]]:
    """Cut the fingerprint into count blocks of similar width: (word, first bit, width)."""
    out = []
    for w in range(hash_words):
        n = count // hash_words + (w < count % hash_words)
        edges = [WORD_BITS * i // n for i in range(n + 1)]
        out += [(w, a, b - a) for a, b in zip(edges, edges[1:])]
    return out


def within_radius(queries: DataFrame, index: DataFrame, hash_words: int = 1,
                  radius: int = 3) -> DataFrame:
    """All pairs of a query fingerprint and an index fingerprint at most radius bits apart.

    Both inputs have fingerprint columns ``f0[, f1]``; the result has them as ``q0..`` and
    ``f0..`` with the ``distance``, once per pair of distinct fingerprints. The fingerprint is cut
    into radius + 2 blocks. Two fingerprints within the radius agree in at least two blocks, so
    each pair meets in the permuted table that has some two blocks as its leading key.
    Tables are the rows of one join keyed by table number and block values, and a pair is kept only in
    the first table where it meets.
    """
    blocks = _blocks(hash_words, radius + 2)
    tables = list(combinations(range(len(blocks)), 2))
    names = [f"f{w}" for w in range(hash_words)]

    def value(prefix: str, block: int) -> Column:
        word, start, width = blocks[block]
        mask = (1 << width) - 1 if width < 64 else -1
        return F.shiftrightunsigned(F.col(f"{prefix}{word}"), start).bitwiseAND(mask)

    def permuted(rows: DataFrame) -> DataFrame:
        keys = F.array(*[F.struct(F.lit(t).alias("table"), value("f", a).alias("a"),
                                  value("f", b).alias("b")) for t, (a, b) in enumerate(tables)])
        return rows.select(*names).distinct().select(*names, F.inline(keys))

    asked = permuted(queries)
    for w in range(hash_words):
        asked = asked.withColumnRenamed(f"f{w}", f"q{w}")
    apart = distance([F.col(f"q{w}") for w in range(hash_words)], [F.col(n) for n in names])
    first = F.lit(None)
    for t, (a, b) in reversed(list(enumerate(tables))):
        first = F.when((value("q", a) == value("f", a)) & (value("q", b) == value("f", b)),
                       F.lit(t)).otherwise(first)
    met = asked.join(permuted(index), ["table", "a", "b"]) \
        .where((apart <= radius) & (first == F.col("table")))
    return met.select(*[f"q{w}" for w in range(hash_words)], *names, apart.alias("distance"))


def compare_versions(texts: DataFrame, radius: int = 3) -> DataFrame:
    """Fingerprint texts with their edited copies, and put each beside its copy and its successor.

    texts has two rows for each document, told apart by ``edited`` (0 or 1): ``text`` is the document's own or the
    edited one, ``sha`` a digest of the latter. ``row`` numbers the documents and ``next_row`` names the one that
    follows, so ``doc_id`` may be null or repeated: there is one row out for each document. ``near_documents``
    counts the other documents within ``radius`` bits, for every hundredth doc_id.
    """
    keys = ["row", "next_row", "doc_id", "n_chars", "edited", "sha"]
    prints = materialize(fingerprints(texts, keys, hash_words=2, weighted=True), texts.sparkSession, "fingerprints")
    own = prints.where("edited = 0").drop("edited", "sha")
    copy = prints.where("edited = 1").select("row", "sha", F.col("f0").alias("e0"), F.col("f1").alias("e1"))
    following = own.select(F.col("row").alias("next_row"), F.col("f0").alias("n0"), F.col("f1").alias("n1"))
    same = own.groupBy("f0", "f1").agg(F.count("*").alias("documents"))
    near = within_radius(own.where("doc_id % 100 = 0"), own, hash_words=2, radius=radius) \
        .join(same, ["f0", "f1"]).groupBy(F.col("q0").alias("f0"), F.col("q1").alias("f1")) \
        .agg((F.sum("documents") - 1).alias("near"))
    f, e, n = ([F.col(f"{x}0"), F.col(f"{x}1")] for x in "fen")
    return own.join(copy, "row").join(following, "next_row").join(near, ["f0", "f1"], "left").select(
        "doc_id", "n_chars", F.col("sha").alias("edited_sha256"), hex_string(*f).alias("fingerprint"),
        hex_string(*e).alias("edited_fingerprint"), likeness(f, e).alias("near_edited"),
        likeness(f, n).alias("near_next"), F.when(F.col("doc_id") % 100 == 0, F.col("near")).alias("near_documents"))
