"""Tests comparing column expressions with plain Python. The malformed values are synthetic."""

import csv
import math
import random
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import lit

from tests.support import evaluate
from tillbook.functions import csv_fields, dates, money, numbers, text
from tillbook.sources.tables import create_small_dataframe


def random_texts(alphabet, max_length, count=3000):
    rng = random.Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def reference_capitalize(value, is_separator):
    value = value.strip(text.WHITE_SPACE)
    return "".join(
        char.title() if index == 0 or is_separator(value[index - 1]) else char.lower()
        for index, char in enumerate(value)
    )


TEXTS = random_texts("aabbZZéÉЖж中3'’-_(®  \t\xa0\N{EM SPACE}\x1f", 7)


def test_strip_removes_only_unicode_whitespace(spark):
    values = TEXTS + [f"{space}a{space}" for space in text.WHITE_SPACE]
    expected = [value.strip(text.WHITE_SPACE) for value in values]
    assert evaluate(spark, text.strip("x"), values, "string") == expected


def test_word_case_capitalizes_after_whitespace_and_delimiters(spark):
    values = TEXTS + [f"a{delimiter}b" for delimiter in text.WORD_DELIMITERS]
    separators = text.WHITE_SPACE + text.WORD_DELIMITERS
    expected = [
        reference_capitalize(value, separators.__contains__) for value in values
    ]
    assert evaluate(spark, text.word_case("x"), values, "string") == expected


def test_title_case_matches_python(spark):
    values = [*TEXTS, "straße ßa", "ΟΔΟΣ ΟΔΟΣ", "ǆungla", "o'brien-smith", "3m USB hub"]
    expected = [value.strip(text.WHITE_SPACE).title() for value in values]
    assert evaluate(spark, text.title_case("x"), values, "string") == expected


def test_word_case_converts_entire_long_string(spark):
    prefix = "Ab-Cd " * 20_000
    assert evaluate(spark, text.word_case("x"), [prefix + "eF"], "string") == [
        prefix + "Ef"
    ]


def test_distinct_words_ignore_case_order_and_separators(spark):
    actual = evaluate(
        spark, text.extract_distinct_words("x"), ["Lamp, DESK-lamp 3é", "--"], "string"
    )
    assert actual == [["3é", "desk", "lamp"], []]


THOUSANDTHS = [n / 1000 for n in range(-5000, 5001)] + [
    0.004999999999999999,
    4503599627370.495,
]


@pytest.mark.parametrize(
    ("rounding", "ties"),
    [
        (numbers.round_half_away, ROUND_HALF_UP),
        (numbers.round_half_even, ROUND_HALF_EVEN),
    ],
)
def test_scaled_rounding(spark, rounding, ties):
    expected = [
        int(Decimal(x * 100).to_integral_value(ties)) / 100 for x in THOUSANDTHS
    ]
    assert evaluate(spark, rounding("x", 2), THOUSANDTHS, "double") == expected


def test_exact_rounding_matches_python(spark):
    actual = evaluate(spark, numbers.round_exact_hundredths("x"), THOUSANDTHS, "double")
    assert actual == [round(x, 2) for x in THOUSANDTHS]


@pytest.mark.parametrize(
    "expression",
    [
        numbers.round_half_away("x", 2),
        numbers.round_half_even("x", 2),
        numbers.round_exact_hundredths("x"),
    ],
    ids=["away", "even", "exact"],
)
def test_rounding_never_returns_nan_or_negative_zero(spark, expression):
    actual = evaluate(
        spark, expression, [math.nan, math.inf, -math.inf, None, -0.001], "double"
    )
    assert list(map(str, actual)) == ["None", "None", "None", "None", "0.0"]


INVALID_NUMBERS = [
    "",
    " ",
    "$5",
    "1,5",
    "20%",
    "(4.1)",
    "NaN",
    "inf",
    "1e999",
    "0x1F",
    "5d",
    "٣",
    ".",
]


def test_read_double_parses_only_decimal_strings(spark):
    cases = {
        "\xa03.\t": 3.0,
        ".2": 0.2,
        "+1.2E+3": 1200.0,
        **dict.fromkeys(INVALID_NUMBERS),
    }
    assert evaluate(spark, numbers.read_double("x"), cases, "string") == list(
        cases.values()
    )


def test_read_integer_truncates_toward_zero_without_precision_loss(spark):
    cases = {
        " 7 ": 7,
        "2.9": 2,
        "-2.9": -2,
        "1.2E+3": 1200,
        "1e-400": 0,
        "2.99999999999999999999": 2,
        "-.99999999999999999999": 0,
        "+299999999999999999999999e-23": 2,
        "0.00125e5": 125,
        "9007199254740993.0": 9007199254740993,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1e19": None,
        **dict.fromkeys(INVALID_NUMBERS),
    }
    assert evaluate(spark, numbers.read_integer("x"), cases, "string") == list(
        cases.values()
    )


MONTH_FIRST_DATES = ["1/8/2023", "01/08/2023", "\t1/08/2023\xa0"]
OTHER_FORMAT_DATES = ["2023-01-08", "2023-1-8", "2023-01-08T17:30:00", "1/8/2023 9:05"]
INVALID_DATES = [
    "",
    "TBD",
    "45210",
    "25/3/2023",
    "2/29/2023",
    "1/8/23",
    "1/8/2023 24:00",
    "2023",
]


@pytest.mark.parametrize(
    ("reader", "accepted"),
    [
        (dates.month_first_date, MONTH_FIRST_DATES),
        (dates.flexible_date, MONTH_FIRST_DATES + OTHER_FORMAT_DATES),
    ],
)
def test_date_parsers_accept_only_supported_formats(spark, reader, accepted):
    values = MONTH_FIRST_DATES + OTHER_FORMAT_DATES + INVALID_DATES
    expected = [date(2023, 1, 8) if value in accepted else None for value in values]
    assert evaluate(spark, reader("x"), values, "string") == expected


def strict_fields(line):
    """Parse ``line`` into fields, or return None if it is empty or its quoting does not round-trip."""
    fields = next(csv.reader([line]), [])
    remaining = line + ","
    for field in fields:
        must_quote = remaining.startswith('"') or '"' in field
        serialized = (
            '"' + field.replace('"', '""') + '",' if must_quote else field + ","
        )
        if not remaining.startswith(serialized):
            return None
        remaining = remaining.removeprefix(serialized)
    return fields or None


def test_lines_are_split_with_strict_quoting(spark):
    lines = [*random_texts('aé ,,""', 8), ",".join(['"a""b"'] * 20_000)]
    expected = list(map(strict_fields, lines))
    unquote_expr = (
        f"transform({csv_fields.split_fields('x')}, f -> {csv_fields.unquote('f')})"
    )
    assert evaluate(spark, unquote_expr, lines, "string") == expected
    counts = evaluate(spark, csv_fields.count_fields("x"), lines, "string")
    assert counts == [fields and len(fields) for fields in expected]


def test_missing_values_are_null_whether_quoted_or_not(spark):
    cases = {
        "": None,
        '""': None,
        "N/A": None,
        '"None"': None,
        " NA": " NA",
        '"none"': "none",
    }
    assert evaluate(spark, csv_fields.parse_field_value("x"), cases, "string") == list(
        cases.values()
    )


def test_sums_are_exact_regardless_of_partitioning(spark):
    rng = random.Random(2)
    cents = [rng.randint(-(10**9), 10**9) for _ in range(5000)]
    amounts_df = create_small_dataframe(
        spark, ([n / 100] for n in cents), {"amount": "double"}
    )
    for num_partitions in (1, 7):
        total = (
            amounts_df.repartition(num_partitions)
            .agg(money.exact_sum("amount"))
            .first()[0]
        )
        assert total == sum(cents) / 100


def test_means_round_ties_away_from_zero_and_skip_nulls(spark):
    groups = {"up": [1.00, 1.01, None], "down": [-1.00, -1.01], "no": [None]}
    rows = [(key, amount) for key, amounts in groups.items() for amount in amounts]
    amounts_df = create_small_dataframe(
        spark, rows, {"key": "string", "amount": "double"}
    )
    means_df = amounts_df.groupBy("key").agg(money.exact_mean("amount", weight=lit(3)))
    assert dict(means_df.collect()) == {"up": 1.01, "down": -1.01, "no": None}


@pytest.mark.parametrize("seed", range(4))
def test_sums_beyond_double_precision_match_decimal_sums(spark, seed):
    rng = random.Random(seed)
    amounts = [Decimal(rng.randrange(10**14)) / 100 for _ in range(2000)]
    groups = {
        "large": amounts,
        "cancelling": list(map(Decimal, ["1e15", "0.01", "-1e15"])),
    }
    rows = [(key, float(amount)) for key, values in groups.items() for amount in values]
    rng.shuffle(rows)
    amounts_df = create_small_dataframe(
        spark, rows, {"key": "string", "amount": "double"}
    )
    totals_df = (
        amounts_df.repartition(1 + 3 * seed)
        .groupBy("key")
        .agg(money.exact_sum("amount"))
    )
    assert dict(totals_df.collect()) == {
        key: float(sum(values)) for key, values in groups.items()
    }
    assert sum(amounts) * 100 > 2**53
