"""Find benchmark items inside training texts with BM25 and block-max pruning.

The benchmark is the indexed collection and every passage of the training texts is a query. An
item's word weights are divided by their sum, so a passage that holds all its words scores 1 and
one threshold serves all items. Items stand in blocks, and the index keeps each word's largest weight in each block
that holds it. As in block-max WAND, two bounds skip what can't reach the threshold. Each item has essential words, its
rarest ones, without which the rest can't add up to the threshold. A passage visits only the blocks in which one of its
words is essential, and scores a block only if the sum of its maxima reaches the threshold. Both tests are
made for many passages at once. What passes is scored exactly, and items above the threshold are confirmed by the
word runs they share with the text.

Texts stay where they are read: there is no shuffle, and memory follows the size of the index.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import text_slices

SHINGLE = 5
MIN_OVERLAP = 0.8
MIN_SCORE = 0.7
BLOCK_ITEMS = 8
INDEX_BYTES = 32 << 20     # benchmark text indexed at a time
LOOKUPS = 1 << 21          # index entries looked up at a time
MARKS = ".,;:!?\"'()[]{}<>*#$%&|-_/\\`~"
K1, B = 1.2, 0.75


def item_words(text: str | None) -> list[str]:
    """Lower-case words without the punctuation around them."""
    return [w for w in (x.strip(MARKS) for x in (text or "").lower().split()) if w]


def _runs(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of SHINGLE words; a shorter text is one run, an empty one has none."""
    return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


def _spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, place) of the ``counts[row]`` places from ``starts[row]`` on, for all rows."""
    row = np.repeat(np.arange(len(starts)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[row]


def _portions(work: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose work adds up to at most LOOKUPS, or of one row."""
    ends, start = np.cumsum(work), 0
    while start < len(work):
        end = max(start + 1, int(np.searchsorted(ends, LOOKUPS + (ends[start - 1] if start else 0), side="right")))
        yield start, end
        start = end


class BenchmarkIndex:
    """Inverted index of benchmark items ``(item_id, question, answer)``, searched with one threshold above zero.

    With ``one_text``, question and answer are two pieces of one text, whose runs count as well. The index has one
    entry for each word and block that holds it, so its size follows the text.
    """

    def __init__(self, items: list[tuple[object, str | None, str | None]], min_score: float = MIN_SCORE,
                 one_text: bool = False):
        self.min_score, self.one_text = min_score, one_text
        numbers: dict[str, int] = {}
        coded = [(np.array([numbers.setdefault(w, len(numbers)) for part in item[1:] for w in item_words(part)],
                           np.int64), item) for item in items]
        coded = sorted((x for x in coded if len(x[0])), key=lambda x: len(x[0]))
        self.items = [item for _, item in coded]
        self.words = pa.array(list(numbers), pa.string())
        lengths = np.array([len(codes) for codes, _ in coded], np.int64)
        self.longest = int(lengths.max(initial=0))
        self.blocks = -(-len(coded) // BLOCK_ITEMS)
        self.essential = np.zeros(len(numbers) + 1, bool)
        if not coded:
            return
        owners = np.repeat(np.arange(len(coded)), lengths)
        keys, n = np.unique(np.concatenate([codes for codes, _ in coded]) * len(coded) + owners, return_counts=True)
        word, item = np.divmod(keys, len(coded))
        found = np.bincount(word)
        rarity = np.log(1 + (len(coded) - found + 0.5) / (found + 0.5))
        weight = rarity[word] * n * (K1 + 1) / (n + K1 * (1 - B + B * lengths[item] / lengths.mean()))
        weight /= np.bincount(item, weight)[item]

        rank = np.empty(len(numbers), np.int64)
        rank[sorted(range(len(numbers)), key=lambda i, w=list(numbers): (found[i], -len(w[i]), w[i]))] = \
            np.arange(len(numbers))
        order = np.lexsort((rank[word], item))
        before = np.cumsum(weight[order]) - weight[order]
        before -= before[np.searchsorted(item[order], item[order])]
        essential = np.zeros(len(word), bool)
        essential[order] = 1 - before >= min_score - 1e-9
        self.essential[word[essential]] = True

        self.item, self.weight = item.astype(np.int32), weight
        self.entries, self.firsts = np.unique(word * self.blocks + item // BLOCK_ITEMS, return_index=True)
        self.counts = np.diff(np.append(self.firsts, len(word)))
        self.block_max = np.maximum.reduceat(weight, self.firsts)
        lead, self.lead_blocks = np.divmod(self.entries[np.logical_or.reduceat(essential, self.firsts)], self.blocks)
        self.lead_starts = np.searchsorted(lead, np.arange(len(numbers) + 1))

    def runs(self, item: int) -> list[set[tuple[str, ...]]]:
        """Runs of an item's question, of its answer and, with ``one_text``, of both together."""
        question, answer = map(item_words, self.items[item][1:])
        return [_runs(question), _runs(answer), _runs(question + answer) if self.one_text else set()]

    def candidates(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
        """(passage, item) pairs that score at least the threshold.

        ``words`` holds the index numbers of the distinct indexed words of every passage, passages end to
        end from ``starts`` on.
        """
        sizes = np.diff(np.append(starts, len(words)))
        passages = np.repeat(np.arange(len(starts)), sizes)
        leads = self.lead_starts[words + 1] - self.lead_starts[words]
        for first, last in _portions(np.add.reduceat(leads, starts)):
            own = slice(starts[first], starts[last - 1] + sizes[last - 1])
            row, at = _spread(self.lead_starts[words[own]], leads[own])
            visits = np.unique(passages[own][row] * self.blocks + self.lead_blocks[at])
            for start, end in _portions(sizes[visits // self.blocks]):
                yield from self._scored(words, starts, sizes, *np.divmod(visits[start:end], self.blocks))

    def _scored(self, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, passage: np.ndarray,
                block: np.ndarray) -> Iterator[tuple[int, int]]:
        """The candidates among the items of one block for each passage named."""
        visit, at = _spread(starts[passage], sizes[passage])
        wanted = words[at] * self.blocks + block[visit]
        entry = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
        held = self.entries[entry] == wanted
        visit, entry = visit[held], entry[held]
        bounds = np.bincount(visit, self.block_max[entry], len(passage))
        able = bounds[visit] >= self.min_score - 1e-9
        visit, entry = visit[able], entry[able]
        row, at = _spread(self.firsts[entry], self.counts[entry])
        scores = np.bincount(visit[row] * BLOCK_ITEMS + self.item[at] % BLOCK_ITEMS, self.weight[at])
        for found in np.flatnonzero(scores >= self.min_score - 1e-9).tolist():
            visited, place = divmod(found, BLOCK_ITEMS)
            yield int(passage[visited]), int(block[visited]) * BLOCK_ITEMS + place


def _passages(words: np.ndarray, lengths: np.ndarray, step: int,
              essential: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct indexed words of each passage with an essential one, where it starts, and its text's row.

    A text is cut every ``step`` words; a passage is two cuts in a row, so any
    run of up to ``step`` words lies whole in one.
    """
    row = np.repeat(np.arange(len(lengths)), lengths)
    cuts = np.maximum(1, -(-lengths // step))
    first = np.cumsum(cuts) - cuts
    inside = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    kept = words >= 0
    cut, word = (first[row] + inside // step)[kept], words[kept].astype(np.int64)
    before = cut > first[row[kept]]
    active = np.zeros(int(cuts.sum()) + 1, bool)
    active[cut[essential[word]]] = True
    active[cut[essential[word] & before] - 1] = True
    here, before = active[cut], before & active[cut - 1]
    size = len(essential)
    keys = np.unique(np.concatenate([cut[here] * size + word[here],
                                     (cut[before] - 1) * size + word[before]]))
    passage = keys // size
    starts = np.flatnonzero(np.diff(passage, prepend=-1))
    text_of_cut = np.repeat(np.arange(len(lengths)), cuts)
    return keys % size, starts, text_of_cut[passage[starts]]


def _search(index: BenchmarkIndex, texts: pa.Array, min_overlap: float):
    """(text row, item, shares of its question and answer) of every item found in the texts."""
    split = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    coded = split.flatten().dictionary_encode()
    plain = pc.utf8_trim(pc.utf8_lower(coded.dictionary), MARKS)
    numbers = pc.fill_null(pc.index_in(plain, index.words), -1)
    empty = pc.equal(plain, "").to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    real = ~empty[codes] if len(codes) else np.zeros(0, bool)
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    lengths = np.bincount(rows[real], minlength=len(texts))
    words = numbers.to_numpy(zero_copy_only=False)[codes[real]] if len(codes) else codes
    if not index.items or not len(words):
        return
    found, starts, owner = _passages(words, lengths, max(index.longest, SHINGLE), index.essential)
    if not len(found):
        return
    hits = defaultdict(set)
    for passage, item in index.candidates(found, starts):
        hits[int(owner[passage])].add(item)
    for row, items in sorted(hits.items()):
        text = item_words(texts[row].as_py())
        wanted = {item: index.runs(item) for item in sorted(items)}
        own = {n: {tuple(text[i:i + n]) for i in range(len(text) - n + 1)}
               for n in {len(run) for parts in wanted.values() for part in parts for run in part}}
        for item, parts in wanted.items():
            *shared, whole = [sum(run in own[len(run)] for run in part) / len(part) if part else None for part in parts]
            if all(x is None or x >= min_overlap for x in shared) or (whole is not None and whole >= min_overlap):
                yield row, item, shared


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
               text: str = "text", min_score: float = MIN_SCORE, min_overlap: float = MIN_OVERLAP,
               index_bytes: int = INDEX_BYTES, one_text: bool = False) -> DataFrame:
    """``doc_id, item_id, question_overlap, answer_overlap`` for every item found in a text.

    ``benchmark`` has ``item_id, question, answer``. An item counts as found if some passage scores at least
    ``min_score`` of the item's own score, and the text holds at least ``min_overlap`` of the runs of
    five words of the question and of those of the answer. A part that is null or has no words isn't
    asked for (its overlap is null); an item with neither is never found. Null and empty texts hold
    nothing. ``one_text`` says that question and answer were cut from one text: an item then also counts as found if
    the text holds ``min_overlap`` of the runs of both together, as a short answer is a single run that
    one changed word breaks. Repeated rows of either table give repeated results. The benchmark is indexed in portions of about ``index_bytes``, one
    pass over the texts for each, so that an index always fits a task.
    """
    items = benchmark.select("item_id", "question", "answer")
    size = items.agg(F.sum(F.coalesce(F.octet_length("question"), F.lit(0))
                           + F.coalesce(F.octet_length("answer"), F.lit(0)))).first()[0] or 0
    portions = int(size // index_bytes) + 1
    id_type = items.select("item_id").limit(0).toArrow().schema.field(0).type
    schema = (f"doc_id {docs.schema[doc_id].dataType.simpleString()}, item_id "
              f"{items.schema['item_id'].dataType.simpleString()}, "
              "question_overlap double, answer_overlap double")
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    out = None
    for portion in range(portions):
        rows = items.where(F.pmod(F.xxhash64("question", "answer"), F.lit(portions)) == portion).collect()
        shared = spark.sparkContext.broadcast(BenchmarkIndex([tuple(r) for r in rows], min_score, one_text))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                for part in text_slices(batch, "text"):
                    found = list(_search(index, part["text"], min_overlap))
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": part["doc_id"].take(pa.array([r for r, _, _ in found], pa.int64())),
                        "item_id": pa.array([index.items[i][0] for _, i, _ in found], id_type),
                        "question_overlap": pa.array([s[0] for _, _, s in found], pa.float64()),
                        "answer_overlap": pa.array([s[1] for _, _, s in found], pa.float64())})

        found = source.mapInArrow(run, schema)
        out = found if out is None else out.union(found)
    return out
