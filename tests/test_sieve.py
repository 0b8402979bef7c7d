"""Test that the join pre-filter splits off unmatched rows with no false negatives."""

import pytest

from tests.support import assert_same_rows
from tillbook.operators import sieve
from tillbook.operators.joins import Lookup


@pytest.mark.parametrize(("words", "most"), [(sieve.SIEVE_WORDS, 210), (1, 2000)])
def test_prefilter_preserves_all_rows_and_matches_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    df = spark.range(2000).selectExpr("id", "nullif(id % 1000, 7) AS key")
    lookup_df = spark.range(100).selectExpr("id * 10 AS key")
    candidate_df, unmatched_df = sieve.split_by_possible_match(
        df, Lookup(lookup_df, ["key"])
    )
    assert_same_rows(candidate_df.union(unmatched_df), df)
    assert candidate_df.filter("key % 10 = 0").count() == 200
    assert candidate_df.count() <= most
