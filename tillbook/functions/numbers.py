"""Spark SQL expressions for parsing numbers and rounding doubles.

Spark's ``round`` and ``bround`` round a double's shortest decimal representation, which is slow and
differs near ties from rounding the double itself. These rounding functions use plain double
arithmetic. They return null for NaN and infinities and never return negative zero.
"""

from tillbook.functions.text import PADDING

_NUMBER = r"[+-]?(?>\d+\.?\d*|\.\d+)(?>[eE][+-]?\d+)?"

INTEGER_PATTERN = r"\A[+-]?\d+\z"
NUMBER_PATTERN = rf"\A{_NUMBER}\z"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinities with null; only these yield NaN when multiplied by zero."""
    return f"nanvl({number} + {number} * 0D, NULL)"


def read_double(text: str) -> str:
    """Parse ``text`` as a finite double, allowing padding and an exponent; null if invalid."""
    return finite_or_null(f"try_cast({_extract_number(text)} AS double)")


def read_integer(text: str) -> str:
    """Parse ``text`` as a bigint, truncating toward zero; null if it is invalid or exceeds 64 bits.

    Truncation is done on the string. Casting to double would lose precision for IDs above 2^53,
    and casting to decimal would round up a long run of nines.
    """
    number = _extract_number(text)
    magnitude = f"abs(try_cast({number} AS double))"
    digits = rf"regexp_replace({number}, r'\A([+-]?)(\d*)\.?(\d*).*', r'$1\0$2$3')"
    integer_length = rf"length(regexp_extract({number}, r'\A[+-]?\d*', 0)) + 1"
    exponent = f"zeroifnull(try_cast(regexp_extract({number}, '[eE](.*)') AS int))"
    return f"""CASE
        WHEN {text} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({text} AS bigint)
        WHEN {magnitude} < 1 THEN 0
        WHEN {magnitude} < 1e19D
            THEN try_cast(rpad({digits}, {integer_length} + {exponent}, '0') AS bigint)
    END"""


def round_half_away(number: str, places: int) -> str:
    """Round the double ``number * 10^places`` half away from zero, then scale it back."""
    scaled = _scale_up(number, places)
    distance = f"abs({scaled} - rint({scaled}))"
    rounded = f"""CASE
        WHEN {distance} < 0.5D THEN rint({scaled})
        WHEN {distance} = 0.5D THEN {scaled} + signum({scaled}) * 0.5D
    END"""
    return _scale_down(rounded, places)


def round_half_even(number: str, places: int) -> str:
    """Round the double ``number * 10^places`` half to even, then scale it back."""
    return _scale_down(f"rint({finite_or_null(_scale_up(number, places))})", places)


def round_exact_hundredths(number: str) -> str:
    """Round the exact value of the double ``number`` to two places, like Python's ``round``.

    Multiplying by 100 may produce a tie even when the exact product is not one. Since
    100 = 64 + 32 + 4 and multiplication by a power of two is exact, the rounding error can be
    recovered exactly, and its sign breaks the tie.
    """
    scaled = _scale_up(number, 2)
    rounding_error = (
        f"(({number}) * 64D - {scaled} + ({number}) * 32D + ({number}) * 4D)"
    )
    distance = f"abs({scaled} - rint({scaled}))"
    rounded = f"""CASE
        WHEN {distance} < 0.5D THEN rint({scaled})
        WHEN {distance} = 0.5D THEN rint({scaled} + signum({rounding_error}) * 0.5D)
    END"""
    return _scale_down(rounded, 2)


def _extract_number(text: str) -> str:
    return rf"regexp_extract({text}, r'\A{PADDING}({_NUMBER}){PADDING}\z', 1)"


def _scale_up(number: str, places: int) -> str:
    return f"(({number}) * {10**places}D)"


def _scale_down(rounded: str, places: int) -> str:
    return f"({rounded} / {10**places}D + 0D)"
