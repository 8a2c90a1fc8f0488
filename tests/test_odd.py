"""Every SQL-stated job again on the odd tables: NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, data_dir, duck, rows_of
from test_landed import PAIRS as LANDED
from test_reports import ORDERED, UNORDERED
from transitlake.plans import detector as D
from transitlake.plans import feeds as FD
from transitlake.plans import quality as Q

CASES = ([(job, sql, False) for job, sql in UNORDERED] + [(job, sql, True) for job, sql in ORDERED]
         + list(LANDED) + [(D.delay_history_job, D.DELAY_HISTORY_SQL, False),
                           (FD.feed_fetch_job, FD.FEED_FETCH_SQL, False),
                           (FD.feed_fetch_health_job, FD.FEED_FETCH_HEALTH_SQL, False),
                           (Q.late_vehicle_reports_job, Q.LATE_VEHICLE_REPORTS_SQL, False),
                           (Q.feed_fetch_latency_job, Q.FEED_FETCH_LATENCY_SQL, False),
                           (Q.stop_id_spelling_job, Q.STOP_ID_SPELLING_SQL, False)])


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.path.dirname(data_dir("sf0.001")), "odd")


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_odd_tables_match_sql(spark, odd_dir, job, sql, ordered):
    assert_same(rows_of(job(spark, odd_dir)), duck(odd_dir, sql), ordered=ordered)
