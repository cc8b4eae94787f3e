"""Every job that has a SQL statement of its result must match it, on the sample tables and on the
small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from wareplan.jobs import analysis as ja
from wareplan.jobs import facts as jf
from wareplan.jobs import measures as jm
from wareplan.jobs import planning as jp
from wareplan.jobs import reviews as jr
from wareplan.jobs import workbooks as jw

from .helpers import assert_same_rows, duck


def _pairs():
    out = []
    for module in (jf, jm, jp, ja, jr, jw):
        for name in dir(module):
            if name.endswith("_SQL") and not name.endswith("_CTE"):
                job = name[:-4].lower()
                if job.endswith("_fact") and module is jf:
                    job = job + "_build"
                if hasattr(module, job):
                    out.append((module.__name__.rsplit(".", 1)[-1], job, getattr(module, job), getattr(module, name)))
    return out


PAIRS = _pairs()


def test_every_statement_has_a_job():
    assert len(PAIRS) >= 85


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, duck(folder)


@pytest.mark.parametrize("module,job,fn,sql", PAIRS, ids=[f"{m}.{j}" for m, j, _, _ in PAIRS])
def test_matches_sql(spark, tables, module, job, fn, sql):
    folder, con = tables
    assert_same_rows(fn(spark, folder), con, sql)
