"""Rule TDCompleteness_0 on the real tables against reference SQL."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir
from fillgauge.operators import scoring
from fillgauge.plans import queries as jobs
from reference import assert_same, duck


@pytest.mark.parametrize("folder", [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))])
def test_td_status0_matches_reference_sql(spark, folder):
    base = data_dir(folder)
    assert_same(jobs.score_td_status0(spark, base), duck(base), scoring.SCORE_TD_STATUS0_SQL)
