"""Every batch job compared with its reference SQL, run in DuckDB over the same tables."""

import json

import pytest

from shelfwatch.plans import  sql, store_views
from tests.oracle import duck


def test_series_json_parses_to_series(spark, sf0001):
    got = sorted((r[0], json.loads(r[1]), json.loads(r[2])) for r in store_views.series_json(spark, sf0001).collect())
    want = sorted(
        (r[0], json.loads(r[1]), json.loads(r[2])) for r in duck(sf0001).execute(sql.load("series_json")).fetchall()
    )
    assert got == want
