"""Every catalog job with an exactly stated result equals its reference SQL.

Reference SQL lives beside each job as ``<JOB NAME>_SQL`` and runs in DuckDB
over the same tables; results are compared as bags of rows, column names and
order included.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

from table_rows import duck, rows_of_duck, rows_of_spark, same_bag

import deliveryaudit.catalog as catalog


def _pairs():
    out = []
    for info in pkgutil.iter_modules(catalog.__path__):
        mod = importlib.import_module(f"deliveryaudit.catalog.{info.name}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                fn = getattr(mod, job, None)
                if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
                    out.append((job, fn, getattr(mod, name)))
    return sorted(out)


PAIRS = _pairs()


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.mark.parametrize("job,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, sf01, con, job, fn, sql):
    df = fn(spark, sf01)
    cols, expected = rows_of_duck(con, sql)
    assert df.columns == cols
    got = rows_of_spark(df)
    assert len(got) == len(expected)
    assert same_bag(got, expected)
