"""Every query that has DuckDB check SQL equals DuckDB's answer on the same tables.

Each SQL constant is named after the job function it checks (upper case,
with a _SQL suffix) and lives beside it. Doubles are rounded to 9 significant
digits; rows are compared as sorted multisets.
"""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest

from sinoweave.plans import (clustering, corpus, corpus_words, dictionary, dictionary_audit, dictionary_withdrawal,
                             evaluation, profiles)

MODULES = [clustering, corpus, corpus_words, dictionary, dictionary_audit, dictionary_withdrawal, evaluation, profiles]
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and hasattr(m, name[:-4].lower())]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck_rows(sql, folder):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job", CASES, ids=[j for _, j in CASES])
def test_matches_duckdb_sql(spark, data_root, folder_name, module, job):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    ours = getattr(module, job)(spark, folder).collect()
    theirs = duck_rows(getattr(module, job.upper() + "_SQL"), folder)
    assert _rows([tuple(r) for r in ours]) == _rows(theirs)
