"""Every job that has a DuckDB statement agrees with it on the sample tables."""

from __future__ import annotations

import datetime
import importlib
import math

import pytest

from conftest import duck

MODULES = [
    "quarry.plans.baskets", "quarry.plans.corpus", "quarry.plans.weblogs", "quarry.plans.links",
    "quarry.plans.friends", "quarry.plans.learning", "quarry.plans.films", "quarry.plans.signals",
    "quarry.streaming.jobs",
]
TABLES = [
    "baskets", "candidate_itemsets", "access_log", "corpus_lines", "page_links", "page_urls", "friend_lists", "training_points",
    "ticker_features", "films", "ratings", "profile_ratings", "signal_samples",
]


def _cases():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[:-4].lower()
                if callable(getattr(mod, job, None)):
                    out.append(pytest.param(name, job, attr, id=job))
    return out


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, round(v, 4), "") if isinstance(v, float) else (1, 0.0, repr(v)) for v in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.mark.parametrize("module,job,const", _cases())
def test_job_matches_reference_sql(spark, tables_small, module, job, const):
    mod = importlib.import_module(module)
    got = sorted((tuple(_norm(v) for v in r) for r in getattr(mod, job)(spark, tables_small).collect()), key=_key)
    con = duck(tables_small, TABLES)
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(getattr(mod, const)).fetchall()), key=_key)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not _same(g, w)]
    assert not bad, bad[:3]
