"""Spark SQL expressions for parsing a CSV line with strict RFC 4180 quoting.

Spark's CSV reader applies one column order to a whole directory and is lenient about malformed
quotes. Exports have different headers and corrupt lines must be distinguished from valid records,
so exports are read as text and parsed with these expressions.
"""

from collections.abc import Sequence

# Null markers written by the source systems.
MISSING_VALUES = ("", "NA", "N/A", "NULL", "null", "None", "NaN")

# An escaped (doubled) quote matches as two adjacent quoted runs. These patterns never backtrack,
# so matching takes linear time and cannot overflow the stack on long lines.
_QUOTED_RUN = '"(?>[^"]*)"'
_QUOTED_FIELD = f"(?:{_QUOTED_RUN})++"
_FIELD = f"{_QUOTED_FIELD}|(?>[^,]*)"
_WELL_QUOTED_LINE = rf'\A(?>[^"]*)(?:(?<![^,]){_QUOTED_FIELD}(?![^,])(?>[^"]*))*+\z'


def split_fields(line: str) -> str:
    """Split ``line`` into fields, preserving quotes; null if it is empty or has invalid quoting."""
    return _branch_on_quoting(
        line,
        plain=f"split({line}, ',')",
        with_quotes=f"regexp_extract_all(concat({line}, ','), r'({_FIELD}),')",
    )


def count_fields(line: str) -> str:
    """Count the fields in ``line``; much cheaper than taking the size of ``split_fields``."""
    return _branch_on_quoting(
        line,
        plain=f"octet_length({line}) - octet_length(replace({line}, ',')) + 1",
        with_quotes=f"size(split(regexp_replace({line}, r'{_QUOTED_RUN}', ''), ','))",
    )


def field_at(line: str, position: str) -> str:
    """Return the field at the 1-based ``position``, or null for position 0.

    ``line`` must have valid quoting and at least that many fields. It is split only if a quote
    occurs in or before the requested field.
    """
    prefix = f"substring_index({line}, ',', {position})"
    return f"""CASE
        WHEN contains({prefix}, '"') THEN get({split_fields(line)}, {position} - 1)
        WHEN {position} > 0 THEN substring_index({prefix}, ',', -1)
    END"""


def unquote(field: str) -> str:
    """Strip the outer quotes and unescape doubled quotes in a field from ``split_fields``."""
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def parse_field_value(
    field: str, missing_values: Sequence[str] = MISSING_VALUES
) -> str:
    """Return the unquoted field, or null if it is one of ``missing_values``, quoted or not."""
    null_literals = ", ".join(f"'{value}', '\"{value}\"'" for value in missing_values)
    return f"if({field} IN ({null_literals}), NULL, {unquote(field)})"


def parse_header_names(header: str) -> str:
    """Parse raw column names; an empty header or invalid quoting yields an empty array."""
    return f"transform(coalesce({split_fields(header)}, array()), field -> {unquote('field')})"


def normalize_header_names(names: str) -> str:
    """Lowercase header ``names`` and replace each space and hyphen with ``_``, without trimming."""
    return f"transform({names}, name -> translate(lower(name), ' -', '__'))"


def _branch_on_quoting(line: str, plain: str, with_quotes: str) -> str:
    return f"""CASE
        WHEN {line} = '' THEN NULL
        WHEN NOT contains({line}, '"') THEN {plain}
        WHEN {line} RLIKE r'{_WELL_QUOTED_LINE}' THEN {with_quotes}
    END"""
