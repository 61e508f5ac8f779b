"""Lines withdrawn from a dictionary: all, none, and terms that other lines still give."""

from __future__ import annotations

from sinoweave.plans.dictionary_withdrawal import WithdrawableDictionary

SIZES = [(1, "small\t3"), (2, "large\t20000")]
# Made up for the test; repeated lines and terms in both categories.
LINES = ["small,1,keyword:Pear,remark:", "small,2,keyword:pear,remark:", "small,3,keyword:fig,remark:", "broken",
         "large,4,keyword:pear,remark:", "large,5,keyword:plum,remark:", "large,5,keyword:plum,remark:"]
KEYS = ["PEAR", "fig", "plum", "none", "", None]


def test_withdrawal_equals_a_rebuild(spark):
    sizes = spark.createDataFrame(SIZES, "line_no int, line string")
    entries = spark.createDataFrame(list(enumerate(LINES)), "entry_id bigint, line string")
    keys = spark.createDataFrame([(k,) for k in KEYS], "key string")
    full = WithdrawableDictionary.build(sizes, entries)
    found = {}
    for name, gone in {"none": "false", "some": "entry_id in (0, 2, 4, 5)", "all": "true"}.items():
        found[name] = {r["key"]: r["categories"] for r in full.withdraw(entries.where(gone)).lookup(keys).collect()}
        rebuilt = WithdrawableDictionary.build(sizes, entries.where(f"not ({gone})")).lookup(keys)
        assert found[name] == {r["key"]: r["categories"] for r in rebuilt.collect()}
    assert found["none"]["PEAR"] == ["large", "small"]
    assert (found["some"]["PEAR"], found["some"]["plum"], found["some"]["fig"]) == (["small"], ["large"], ["UNKNOWN"])
    assert set(map(tuple, found["all"].values())) == {("UNKNOWN",)}
