"""Areas under the ROC curve of arriving scores, against all pairs of a block, across a restart."""

from __future__ import annotations

import os
import random

from sinoweave.streaming.score_stream import score_quality_stream


def area(rows):
    pos, neg = ([s for label, s in rows if label == wanted] for wanted in (1, 0))
    if not pos or not neg:
        return None
    return sum((p > n) + (p == n) / 2 for p in pos for n in neg) / (len(pos) * len(neg))


def test_blocks_equal_brute_force_across_a_restart(spark, scratch_dir):
    rng = random.Random(5)
    # Scores made up for the test: many ties in the first block, one class in the third, broken lines.
    scored = {}
    for i in range(6_500):
        label = rng.random() < 0.4 and i < 6_000
        score = rng.choice([0.5, 1.5, 2.5]) if i < 3_000 else rng.gauss(0.8 * label, 1)
        scored[i] = (int(label), score)
    rows = [(i, "spam", f"{label} 1:{score!r}" if score >= 0 else f"{label} 2:{score!r}") for i, (label, score) in scored.items()]
    rows += [(7_000, "spam", "1 x:y"), (7_001, "grade", "1 1:2"), (7_002, "spam", "")]
    rng.shuffle(rows)
    source, out, checkpoint = (os.path.join(scratch_dir, n) for n in ("in", "out", "checkpoint"))
    for part in (rows[:4_000], rows[4_000:]):
        spark.createDataFrame(part, "sample_id bigint, dataset string, line string").coalesce(2) \
            .write.mode("append").parquet(source)
        found = {r["first_id"]: r for r in score_quality_stream(
            spark, source, out, checkpoint, width=3_000, max_files=1).collect()}
    assert set(found) == {0, 3_000, 6_000}
    for first, r in found.items():
        block = [scored[i] for i in range(first, first + 3_000) if i in scored]
        exact = area(block)
        assert (r["positives"], r["negatives"]) == (sum(b[0] for b in block), sum(1 - b[0] for b in block))
        assert (r["auc"] is None) == (exact is None)
        assert exact is None or abs(r["auc"] - exact) < 0.01
