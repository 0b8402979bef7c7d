"""Spark SQL expression builders for trimming text and normalizing its case."""

from collections.abc import Callable
from string import ascii_letters

# Characters with the Unicode White_Space property. Spark's trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

# Regex matching zero or more Unicode whitespace characters.
PADDING = r"\p{IsWhite_Space}*+"

# Punctuation that word_case treats as a word boundary. Apostrophes and digits are not boundaries.
WORD_DELIMITERS = '[](){}/|\\<>!?@"^#$&~_,.:;*%+-'

_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace from ``text``.

    A fast path checks the first and last byte, handling most values 5x faster than ``btrim``.
    """
    last_byte = f"substring(binary({text}), -1)"
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return (
        f"if({is_trimmed}, {text}, btrim({text}, '{_escape_characters(WHITE_SPACE)}'))"
    )


def upper_case(text: str) -> str:
    """Trim ``text`` and convert it to uppercase."""
    return f"upper({strip(text)})"


def word_case(text: str, delimiters: str = WORD_DELIMITERS) -> str:
    """``text`` stripped, with a capital after white space or a delimiter: ``O'brien-Smith``."""
    boundary_pattern = rf"[^{ascii_letters} ](?<=[{_escape_characters(delimiters)}\p{{IsWhite_Space}}])"
    return _capitalize(text, boundary_pattern, lambda char: char in delimiters + " ")


def title_case(text: str) -> str:
    """Trim ``text`` and capitalize after every uncased character, e.g. ``O'Brien``, ``3M Usb``."""
    boundary_pattern = f"[^{ascii_letters} ](?<!{_CASED})"
    return _capitalize(text, boundary_pattern, lambda char: not char.isalpha())


def extract_distinct_words(text: str) -> str:
    """Extract the sorted, distinct, lowercased tokens (runs of letters and decimal digits)."""
    tokens = rf"regexp_extract_all(lower({text}), r'[\p{{L}}\p{{Nd}}]+', 0)"
    return f"sort_array(array_distinct({tokens}))"


def _capitalize(
    text: str, boundary_pattern: str, is_delimiter: Callable[[str], bool]
) -> str:
    """Capitalize each word in ``text``, splitting on spaces and ``boundary_pattern`` matches.

    ``initcap`` only splits on spaces, so a tab-space marker is inserted after all other boundaries
    and removed afterwards. Tabs are boundaries too, so an input tab is never mistaken for a marker.
    Most values are already normalized and skip these steps after one cheap regex match.
    """
    with_markers = rf"regexp_replace({strip(text)}, r'{boundary_pattern}', '$0\t ')"
    capitalized = rf"replace(initcap({with_markers}), '\t ')"
    return f"if({text} RLIKE r'{_already_capitalized_pattern(is_delimiter)}', {text}, {capitalized})"


def _already_capitalized_pattern(is_delimiter: Callable[[str], bool]) -> str:
    """Build a regex matching Latin-1 text that is already trimmed and capitalized."""
    printable = [char for char in map(chr, range(256)) if char.isprintable()]
    word_chars = [char for char in printable if not is_delimiter(char)]
    delimiter_chars = _escape_characters("".join(filter(is_delimiter, printable)))
    initial_chars = _escape_characters(
        "".join(char for char in word_chars if not char.islower())
    )
    trailing_chars = _escape_characters(
        "".join(char for char in word_chars if not char.isupper())
    )
    word_pattern = f"[{initial_chars}][{trailing_chars}]*"
    return (
        rf"\A(?>{word_pattern}(?:[{delimiter_chars}]+(?:{word_pattern}|\z(?<! )))*+)\z"
    )


def _escape_characters(characters: str) -> str:
    """Escape characters so they are safe in both SQL string literals and regex patterns."""
    return "".join(c if c.isalnum() else f"\\u{ord(c):04x}" for c in characters)
