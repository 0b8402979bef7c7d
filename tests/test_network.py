"""Tests for PageRank shuffle behavior."""

import re

import pytest

from tests.support import recorded_plans, collect_sorted_tuples
from tests.test_analytics import create_basket_lines_df
from tillbook.analytics.network import product_rank


@pytest.mark.usefixtures("no_broadcast")
def test_iteration_propagates_rank_contributions_without_shuffling_baskets(spark):
    with recorded_plans() as plans:
        ranks_df = product_rank(
            create_basket_lines_df(spark, ["ab", "bc"]), iterations=1, damping=1
        )
    (iteration_plan,) = [plan for plan in plans[spark] if "AS offered" in plan]
    assert not re.search(r"Exchange hashpartitioning\((block|basket)", iteration_plan)
    assert [score for *_, score in collect_sorted_tuples(ranks_df)] == pytest.approx(
        [1 / 6, 2 / 3, 1 / 6]
    )
