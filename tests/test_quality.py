import math

import pytest
from pyspark.sql.functions import lit

from tests.support import bronze, make_line, silver, collect_sorted_tuples
from tillbook.operators.cleaning import clean_lines
from tillbook.operators.models import plan_models
from tillbook.quality import audits, data_tests, gates, profiling, reconciliation


@pytest.mark.parametrize(
    ("values", "failed_checks"),
    [
        ({"sales": 0.0, "discount": 1.0, "ship_date": "1/8/2016", "order_id": ""}, ""),
        ({"order_id": None}, "no_null_order_ids"),
        ({"sales": -1.0}, "no_negative_sales"),
        ({"sales": None, "quantity": 0}, "no_negative_sales,no_negative_quantity"),
        ({"discount": 1.01}, "valid_discount_range"),
        ({"ship_date": "1/7/2016"}, "valid_dates,days_to_ship_positive"),
        ({"ship_date": None}, "valid_dates,days_to_ship_positive"),
    ],
)
def test_row_checks(spark, values, failed_checks):
    row = gates.route_lines(clean_lines(bronze(spark, [make_line(**values)]))).first()
    assert row.failed_checks == failed_checks
    assert row.destination == ("quarantine" if failed_checks else "silver")


def test_nan_fails_row_check(spark):
    lines = silver(spark, [make_line()]).withColumn("sales", lit(math.nan))
    assert gates.route_lines(lines).first().failed_checks == "no_negative_sales"


@pytest.mark.parametrize(
    ("row_count", "passes"), [(0, False), (1000, False), (1001, True)]
)
def test_validate_cleaned_requires_more_than_1000_rows(spark, row_count, passes):
    checks = gates.validate_cleaned(silver(spark, [make_line()] * row_count)).collect()
    assert len(checks) == 7
    failed = [check.check_name for check in checks if not check.passed]
    assert failed == ([] if passes else [gates.ROW_COUNT_CHECK])


def test_valid_lines_pass_all_data_tests(spark):
    report = data_tests.quality_report(
        plan_models(bronze(spark, [make_line(), make_line()]))
    )
    assert collect_sorted_tuples(report, "failures", "passed") == [(0, True)] * 15


def test_margin_bounds_are_inclusive(spark):
    lines = silver(
        spark, [make_line(profit=p) for p in (100.0, -100.0, 100.01, -100.01, None)]
    )
    assert collect_sorted_tuples(data_tests.margin_failures(lines), "profit") == [
        (-100.01,),
        (100.01,),
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_deduplication_counts_duplicates_and_flags_row_id_conflicts(spark):
    conflicting_rows = [make_line(row_id=2), make_line(row_id=2, city="Salem")]
    null_id_rows = [
        make_line(row_id=None, profit=profit) for profit in (0.0, -0.0, 1.0)
    ]
    lines = bronze(
        spark,
        [*[make_line()] * 500, *conflicting_rows, make_line(row_id=3), *null_id_rows],
    )
    assert collect_sorted_tuples(
        audits.deduplicate_lines(lines), "row_id", "copies", "row_id_conflict"
    ) == [
        (None, 1, False),
        (None, 2, False),
        (1, 500, False),
        (2, 1, True),
        (2, 1, True),
        (3, 1, False),
    ]


def test_diff_covers_only_months_in_restated_extract(spark):
    loaded = [make_line(row_id=n) for n in (1, 2, 3)] + [
        make_line(row_id=4, order_date="2/1/2016")
    ]
    restated = [
        make_line(city=" SALEM"),
        make_line(row_id=2),
        make_line(row_id=2),
        make_line(row_id=5, profit=None),
    ]
    assert collect_sorted_tuples(
        reconciliation.diff_extracts(silver(spark, loaded), silver(spark, restated))
    ) == [
        (2, "changed", 1, 2, 100, 25),
        (3, "removed", 1, 0, -100, -25),
        (5, "added", 0, 1, 100, 0),
    ]
    assert reconciliation.diff_extracts(
        silver(spark, loaded), silver(spark, [])
    ).isEmpty()


def test_lists_only_postal_codes_with_multiple_variants_per_location(spark):
    codes = [
        "05401",
        "5401",
        "5401",
        "5401.0",
        "05401-1234",
        "05401\xa0",
        "H2X 1Y4",
        "h2x1y4",
    ]
    lines = [make_line(postal_code=code) for code in [*codes, "K1A 0B1", "601", None]]
    lines.append(make_line(city="elsewhere", postal_code="5401"))
    variants = audits.postal_code_variants(silver(spark, lines))
    assert collect_sorted_tuples(
        variants, "postal_code", "standard_code", "line_count"
    ) == [
        ("05401", "05401", 1),
        ("05401-1234", "05401", 1),
        ("05401\xa0", "05401", 1),
        ("5401", "05401", 2),
        ("5401.0", "05401", 1),
        ("H2X 1Y4", "H2X1Y4", 1),
        ("h2x1y4", "H2X1Y4", 1),
    ]


def test_profiles_list_every_column_of_empty_table(spark):
    empty_df = bronze(spark, [])
    assert (
        collect_sorted_tuples(
            profiling.profile_columns(empty_df), "row_count", "top_count"
        )
        == [(0, 0)] * 21
    )
    assert (
        collect_sorted_tuples(
            profiling.compare_cleaning_rules(empty_df), "differing_rows"
        )
        == [(0,)] * 29
    )
