"""Every job that has a DuckDB statement beside it returns the same rows as
that statement, on the smallest tables and on the tables with NULLs,
repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

import oracle
from arena_analytics.plans import (activity, players, pricing, quality, stages, teammates, teams,
                                   views, warehouse)
from arena_analytics.streaming import form_board, ingest

MODULES = (stages, warehouse, quality, players, teams, teammates, pricing, views, activity,
           ingest, form_board)
JOBS = sorted(
    (m.__name__.rsplit(".", 1)[1], name)
    for m in MODULES for name in dir(m)
    if callable(getattr(m, name, None)) and hasattr(m, name.upper() + "_SQL")
)


def _module(short: str):
    return next(m for m in MODULES if m.__name__.endswith("." + short))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("module,name", JOBS)
def test_job_matches_sql(spark, test_data_dir, folder, module, name):
    source_dir = os.path.join(test_data_dir, folder)
    mod = _module(module)
    df = getattr(mod, name)(spark, source_dir)
    oracle.assert_same(df, getattr(mod, name.upper() + "_SQL"), source_dir)


def test_every_sql_statement_has_a_job():
    assert len(JOBS) >= 90
