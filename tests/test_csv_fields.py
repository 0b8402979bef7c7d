"""Tests for extracting a single field from a CSV line."""

import pytest

from tests.support import evaluate
from tillbook.functions.csv_fields import field_at, split_fields


@pytest.mark.parametrize("place", range(4))
def test_field_at_matches_split_fields(spark, place):
    lines = ["a,é,c", ",,", '"a,b",c,d', 'a,"b,""c",d', 'a,b,"c,d"', '"","",""']
    expected = evaluate(
        spark, f"get({split_fields('x')}, {place - 1})", lines, "string"
    )
    assert evaluate(spark, field_at("x", str(place)), lines, "string") == expected
