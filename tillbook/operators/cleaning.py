"""Bronze-to-silver cleaning: casts, normalizes and enriches order lines without a shuffle.

There are two profiles. ``sql`` is the model that feeds gold. ``frame`` is for manually entered
lines: it accepts more date formats, trims ids, and rounds amounts before computing derived columns.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillbook.functions import dates, numbers, text
from tillbook.schemas import BRONZE, SILVER, Columns

Expression = Callable[[str], str]

ID_COLUMNS = ("order_id", "customer_id", "product_id")
LABEL_COLUMNS = (
    "ship_mode",
    "customer_name",
    "segment",
    "city",
    "state",
    "category",
    "sub_category",
)
UPPER_CASE_COLUMNS = ("region", "country")
DATE_COLUMNS = ("order_date", "ship_date")
TYPED_COLUMNS = tuple(name for name in BRONZE if SILVER[name] != "string")

# Decimal places kept in silver.
DECIMAL_PLACES = {"sales": 2, "discount": 4, "profit": 2}

# Maximum days from order to shipment (inclusive) for fast and standard shipping.
FAST_SHIPPING_DAYS = 2
STANDARD_SHIPPING_DAYS = 5


@dataclass(frozen=True)
class CleaningProfile:
    """The normalization, parsing and rounding rules that differ between profiles."""

    tidy: Mapping[str, Expression]
    read_date: Expression
    round_amount: Callable[[str, int], str]
    round_margin: Expression
    derives_from_rounded: bool


PROFILES = {
    "sql": CleaningProfile(
        tidy={
            **dict.fromkeys(LABEL_COLUMNS, text.word_case),
            **dict.fromkeys(UPPER_CASE_COLUMNS, text.upper_case),
            "product_name": text.strip,
        },
        read_date=dates.month_first_date,
        round_amount=numbers.round_half_away,
        round_margin=partial(numbers.round_half_away, places=2),
        derives_from_rounded=False,
    ),
    "frame": CleaningProfile(
        tidy={
            **dict.fromkeys(ID_COLUMNS, text.strip),
            **dict.fromkeys(LABEL_COLUMNS, text.title_case),
            **dict.fromkeys(UPPER_CASE_COLUMNS, text.upper_case),
            "product_name": text.title_case,
        },
        read_date=dates.flexible_date,
        round_amount=numbers.round_half_even,
        round_margin=numbers.round_exact_hundredths,
        derives_from_rounded=True,
    ),
}


def clean_orders(
    bronze: DataFrame, profile: str = "sql", loaded_at: datetime | None = None
) -> DataFrame:
    """Clean ``bronze`` lines into silver rows, dropping those with a null order id."""
    return clean_lines(drop_null_keys(bronze), profile, loaded_at)


def drop_null_keys(lines: DataFrame) -> DataFrame:
    """Drop lines with a null ``order_id``."""
    return lines.filter("order_id IS NOT NULL")


def clean_lines(
    lines: DataFrame,
    profile: str = "sql",
    loaded_at: datetime | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Clean every line of a batch or a stream, passing the ``keep`` columns through.

    Numeric columns may be typed or strings. Unparseable numbers and dates become null, which the
    quality gate then reports. ``loaded_at`` defaults to the query start time.
    """
    for projection in _build_projections(
        dict(lines.dtypes), PROFILES[profile], loaded_at
    ):
        lines = lines.selectExpr(*keep, *projection)
    return lines


def cleaning_view_sql(source: str, profile: str = "sql") -> str:
    """Return view SQL equivalent to ``clean_orders`` over the bronze table or view ``source``."""
    query = f"SELECT * FROM {source} WHERE order_id IS NOT NULL"
    for projection in _build_projections(BRONZE, PROFILES[profile], None):
        query = f"SELECT {', '.join(projection)} FROM ({query})"
    return query


def cast_columns(lines: DataFrame) -> DataFrame:
    """Cast the numbers and dates of all-string lines, listing failed casts in ``bad_columns``."""
    dtypes = dict(lines.dtypes)
    output_cols = [
        name for name in BRONZE if name in TYPED_COLUMNS or name == "order_id"
    ]
    typed = lines.selectExpr(
        "order_id",
        *(
            f"{_parse_column_sql(name, dtypes[name], PROFILES['frame'])} AS {name}"
            for name in TYPED_COLUMNS
        ),
        *(f"{name} IS NOT NULL AS had_{name}" for name in TYPED_COLUMNS),
    )
    failed_casts = ", ".join(
        f"if(had_{name} AND {name} IS NULL, '{name}', NULL)" for name in TYPED_COLUMNS
    )
    return typed.selectExpr(
        *output_cols, f"concat_ws(',', {failed_casts}) AS bad_columns"
    )


def _build_projections(
    dtypes: Columns, profile: CleaningProfile, loaded_at: datetime | None
) -> list[list[str]]:
    """Build successive select lists so each value is parsed once, however many columns use it."""
    parse_exprs = {
        name: _parse_column_sql(name, dtypes[name], profile) for name in BRONZE
    }
    output_exprs = {name: name for name in BRONZE} | _derived_columns_sql(
        profile, loaded_at
    )
    exprs_to_round = parse_exprs if profile.derives_from_rounded else output_exprs
    for name, places in DECIMAL_PLACES.items():
        exprs_to_round[name] = profile.round_amount(exprs_to_round[name], places)
    return [
        [f"{parse_exprs[name]} AS {name}" for name in BRONZE],
        [f"{output_exprs[name]} AS {name}" for name in SILVER],
    ]


def _parse_column_sql(name: str, source_type: str, profile: CleaningProfile) -> str:
    """Return SQL that converts the bronze column ``name`` to its silver type."""
    string_expr = name if source_type == "string" else f"cast({name} AS string)"
    match SILVER[name], source_type:
        case "string", _:
            return (
                profile.tidy[name](string_expr) if name in profile.tidy else string_expr
            )
        case "date", "string":
            return profile.read_date(name)
        case "bigint", "string":
            return numbers.read_integer(name)
        case "double", "string":
            return numbers.read_double(name)
        case "double", _:
            return numbers.finite_or_null(f"cast({name} AS double)")
        case silver_type, _:
            return f"try_cast({name} AS {silver_type})"


def _derived_columns_sql(
    profile: CleaningProfile, loaded_at: datetime | None
) -> dict[str, str]:
    days = "datediff(ship_date, order_date)"
    return {
        "days_to_ship": f"cast({days} AS bigint)",
        "profit_margin_pct": profile.round_margin("try_divide(profit, sales) * 100D"),
        "discounted_sales": profile.round_amount(
            "sales * (1D - discount)", DECIMAL_PLACES["sales"]
        ),
        "is_loss_making": "coalesce(profit < 0D, false)",
        "shipping_speed": f"""CASE
            WHEN {days} = 0 THEN 'Same Day'
            WHEN {days} <= {FAST_SHIPPING_DAYS} THEN 'Fast'
            WHEN {days} <= {STANDARD_SHIPPING_DAYS} THEN 'Standard'
            ELSE 'Slow'
        END""",
        "order_year": "cast(year(order_date) AS bigint)",
        "order_month": "cast(month(order_date) AS bigint)",
        "order_year_month": dates.year_month("order_date"),
        "loaded_at": (
            f"TIMESTAMP '{loaded_at.isoformat()}'"
            if loaded_at
            else "current_timestamp()"
        ),
    }
