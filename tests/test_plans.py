"""Tests that queries avoid eager jobs and recomputation when lookups are too large to broadcast."""

import re
import uuid

import pytest

from tests.support import data_dir, get_physical_plan, recorded_plans
from tillbook.cli import QUERIES

pytestmark = pytest.mark.usefixtures("no_broadcast")


def test_planning_uniqueness_check_triggers_no_jobs(spark):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "planning")
    failures_df = QUERIES["check_unique"](spark, data_dir("sf0.001"))
    assert sc.statusTracker().getJobIdsForGroup(job_group) == []
    assert failures_df.count() > 0
    assert sc.statusTracker().getJobIdsForGroup(job_group)


@pytest.mark.parametrize(
    ("name", "joins"), [("product_affinity", 1), ("similar_product_names", 2)]
)
def test_each_pair_join_runs_once(spark, name, joins):
    with recorded_plans() as plans:
        result_df = QUERIES[name](spark, data_dir("sf0.001"))
    combined_plans = "".join([*plans[spark], get_physical_plan(result_df)])
    assert len(re.findall(r"Join \[group#\w+, part#", combined_plans)) == joins


@pytest.mark.parametrize("name", ["gold_build", "quality_report"])
def test_gold_build_cleans_bronze_once(spark, name):
    with recorded_plans() as plans:
        QUERIES[name](spark, data_dir("sf0.001"))
    assert sum("Same Day" in plan for plan in plans[spark]) == 1
