"""Secrets in texts: fixed patterns, and passwords that would be costly to guess.

Three patterns mark assigned secrets, access keys and long hexadecimal strings. Values in other
credential contexts (``pwd: ...``, ``passphrase is ...``) are judged by what a guesser would need: dynamic
programming cuts the value into words, dates, repeats, keyboard walks and brute-force spans so that the
product of the guesses for the parts is smallest. Values above a limit are secrets; ``pwd: monday`` is not.
Words are priced by their rank among those of the scanned texts, so that prose such as ``the password is
encrypted`` stays clean in any language.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .batches import text_slices, with_columns

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "guess")

# A longer name may end in the context word, as in DB_PASSWORD.
CONTEXT = re.compile(r"""(?<![A-Za-z0-9])(?:pwd|pass|passphrase|passcode|credentials?|password|passwd|secret|token|"""
                     r"""login|api[_-]?key)["']?"""
                     r"""(?:\x20*[:=]\x20*|\x20is\x20)["'`]?([^\s"'`<>,;]{6,})""", re.IGNORECASE | re.ASCII)
CONTEXT_WORDS = ("pwd", "pass", "credential", "secret", "token", "login", "apikey", "api_key", "api-key")
MIN_LOG_GUESSES = 10.0

# Words that guessers try first, the likeliest ahead.
COMMON_WORDS = """
password admin welcome login monkey dragon master letmein sunshine princess football baseball shadow
superman batman trustno iloveyou secret hello freedom whatever computer internet summer winter spring autumn
monday tuesday wednesday thursday friday saturday sunday january february march april june july august
september october november december michael jennifer jordan thomas charlie daniel andrew george the and
you for this that with from have love home test user guest root pass word change example sample default
required invalid missing reset forgot correct horse battery staple orange purple yellow silver golden
flower chocolate cookie coffee pepper ginger tiger eagle falcon soccer hockey hunter ranger
""".split()
WORD = re.compile(r"\b[^\W\d_]{3,32}\b")
VOCABULARY_WORDS = 100_000   # most words that are kept of each kind, about 10 MB in each Python worker
MIN_WORD_DOCS = 2            # texts that must use a word
BANDS = 32                   # bands of frequency for each doubling
COUNTED_WORDS = 200_000      # distinct words that a task counts before it hands them on
JOINTS = "-_./:!?)"          # marks that join words or end a sentence
LONGEST_REPEAT = 8        # characters of the unit that a repeat repeats
PLAIN = str.maketrans("@4310$5!7", "aaeiossit")
WALKS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "qazwsxedcrfvtgbyhnujmikolp",
         "abcdefghijklmnopqrstuvwxyz")
STEPS = {pair for row in WALKS for a, b in zip(row, row[1:]) for pair in (a + b, b + a)}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:0[1-9]|[12]\d|3[01]))?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:(?:19|20)\d\d|\d\d)")


def _alphabet(text: str) -> int:
    """How many characters a brute-force guesser tries at each place."""
    kinds = ((str.isdigit, 10), (str.islower, 26), (str.isupper, 26), (lambda c: not c.isalnum(), 33))
    return max(2, sum(size for test, size in kinds if any(map(test, text))))


def _run_lengths(flags: list[bool]) -> list[int]:
    """For each place, how many flags from there on are set without a gap."""
    return list(accumulate(reversed(flags), lambda run, flag: run + 1 if flag else 0, initial=0))[::-1]


class Vocabulary:
    """Ranks of words: those that guessers try first, then the given ones by their own rank among all words."""

    def __init__(self, words: dict[str, int]):
        common = {word: i + 1 for i, word in enumerate(dict.fromkeys(COMMON_WORDS))}
        self.ranks = {word: len(common) + rank for word, rank in words.items()} | common
        self.longest = max(map(len, self.ranks))


COMMON = Vocabulary({})


@lru_cache(maxsize=1_000)
def log_guesses(value: str, vocabulary: Vocabulary = COMMON) -> float:
    """Decimal logarithm of the guesses needed for the cheapest way to cut the value into parts.

    The number of parts k adds log10(k!), for the orders in which a guesser may join them. A mark
    after a word is one of a few and no part of its own. Time and memory grow with the value's length.
    """
    n, lower, ranks = len(value), value.lower(), vocabulary.ranks
    plain, single = lower.translate(PLAIN), math.log10(_alphabet(value))
    walk = _run_lengths([lower[i:i + 2] in STEPS for i in range(n)])
    same = {width: _run_lengths([a == b for a, b in zip(value, value[width:])])
            for width in range(1, min(LONGEST_REPEAT, n // 2) + 1)}
    best = {0: (0.0, 0, False)}
    for i in range(n):
        parts = []
        for j in range(i + 3, min(n, i + vocabulary.longest) + 1):
            rank = ranks.get(lower[i:j]) or 4 * ranks.get(plain[i:j], 0)
            if rank:
                parts.append((j, math.log10(rank * (1 if value[i:j].islower() else 4) + 1)))
        if date := DATE.match(value, i):
            parts.append((date.end(), 2.0 if date.end() - i == 4 else 4.6))
        if walk[i] >= 2:
            parts.append((i + walk[i] + 1, math.log10(50 * (walk[i] + 1))))
        for width, equal in same.items():
            times = 1 + equal[i] // width if i < len(equal) else 1
            if times > 1 and times * width >= 3:
                parts.append((i + times * width, width * single + math.log10(times)))
        spent, count, brute = best.pop(i)
        following = [(i + 1, single, True, not brute)] + [(j, cost, False, True) for j, cost in parts]
        if count and not brute and value[i] in JOINTS:
            following.append((i + 1, math.log10(len(JOINTS)), False, False))
        for j, cost, open_span, new in following:
            k = count + new
            total = spent + cost + (math.log10(k) if k > count else 0.0)
            if j not in best or total < best[j][0]:
                best[j] = (total, k, open_span)
    return best[n][0]


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n, asked``: number of texts that use a word, and whether a value in a credential context holds it.

    The values themselves don't count as uses, or a password that many texts repeat would pass for a word.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        asked: set[str] = set()

        def counted() -> pa.RecordBatch:
            words = [*counts, *(asked - counts.keys())]
            return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()),
                                               "n": pa.array([counts.get(w, 0) for w in words], pa.int64()),
                                               "asked": pa.array([w in asked for w in words], pa.bool_())})

        def without_value(match: re.Match) -> str:
            asked.update(WORD.findall(match[1]))
            return " "

        for batch in batches:
            for rows in text_slices(batch, "text"):
                for t in rows["text"].to_pylist():
                    lower = (t or "").lower()
                    if any(w in lower for w in CONTEXT_WORDS):
                        lower = CONTEXT.sub(without_value, lower)
                    counts.update(set(WORD.findall(lower)))
                    if len(counts) + len(asked) > COUNTED_WORDS:
                        yield counted()
                        counts.clear()
                        asked.clear()
        yield counted()

    return docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n bigint, asked boolean") \
        .groupBy("word").agg(F.sum("n").alias("n"), F.max("asked").alias("asked")).where(F.col("n") >= MIN_WORD_DOCS)


def vocabulary_of(docs: DataFrame, text: str = "text", size: int = VOCABULARY_WORDS) -> Vocabulary:
    """Words of at least MIN_WORD_DOCS texts: the most frequent ones, and rarer ones that stand in credential contexts.

    A word's rank is the number of more frequent words, plus one, so a rare word is dear but never as dear as
    its letters. Words are counted in narrow bands of frequency first. Each of the two kinds takes its highest
    bands as long as they hold no more than ``size`` words in all, so only those words reach the driver.
    """
    band = F.floor(F.log2("n") * BANDS).cast("int")
    words = materialize(word_counts(docs, text).withColumn("band", band), docs.sparkSession, "word-counts")
    ranks, above = {}, 0
    held, lowest = [0, 0], [math.inf, math.inf]
    for row in words.groupBy("band").agg(F.count("*").alias("words"), F.count_if("asked").alias("asked")) \
            .orderBy(F.col("band").desc()).collect():
        ranks[row["band"]] = above + 1
        above += row["words"]
        for kind, more in enumerate((row["words"], row["asked"])):
            held[kind] += more
            if held[kind] <= size:
                lowest[kind] = row["band"]
    frequent, rarer = (F.col("band") >= F.lit(edge) for edge in lowest)
    found = words.where(frequent | (F.col("asked") & rarer)).select("word", "band").toPandas()
    return Vocabulary({word: ranks[b] for word, b in zip(found["word"], found["band"])})


def find_secrets(text: str | None, min_log_guesses: float = MIN_LOG_GUESSES,
                 vocabulary: Vocabulary = COMMON) -> list[tuple[int, int, int]]:
    """Sorted ``(start, kind number, end)`` of all secrets, in code points, end exclusive.

    Matches of one kind don't overlap. A costly value is added only where no pattern match
    covers part of it. Null and empty texts have none.
    """
    if not text:
        return []
    found = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if any(w in lower for w in CONTEXT_WORDS):
        starts = sorted(a for a, _, _ in found)
        reach = [0, *accumulate((b for _, _, b in sorted(found)), max)]  # end of all matches up to each start
        found += [(m.start(1), 3, m.end(1)) for m in CONTEXT.finditer(text)
                  if reach[bisect_left(starts, m.end(1))] <= m.start(1)
                  and log_guesses(m[1], vocabulary) >= min_log_guesses]
    return sorted(found)


def scan_secrets(docs: DataFrame, text: str = "text",
                 min_log_guesses: float = MIN_LOG_GUESSES) -> DataFrame:
    """Add ``secrets array<struct<kind string, start int, end int>>`` to every row.

    Kinds are assign, access, hex and guess (a costly value in a credential context). Texts are read whole,
    and twice: first for the words they use. A column of that name is replaced.
    """
    spans = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()),
                                      T.StructField("start", T.IntegerType()),
                                      T.StructField("end", T.IntegerType())]))
    schema = T.StructType([*(f for f in docs.schema.fields if f.name != "secrets"),
                           T.StructField("secrets", spans)])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_of(docs, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, text):
                found = [[{"kind": KINDS[k], "start": a, "end": b}
                          for a, k, b in find_secrets(t, min_log_guesses, shared.value)] for t in rows[text].to_pylist()]
                yield with_columns(rows, secrets=pa.array(found, arrow))

    return docs.mapInArrow(run, schema)
