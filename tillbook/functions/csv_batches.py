"""Vectorized Arrow implementation of the ``csv_fields`` rules, for full scans of exports.

SQL expressions allocate a Java string per line and field for each regex they evaluate. Here a
task locates the commas and quotes of a whole batch at once and copies only the values it needs.
"""

import sys
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tillbook.functions.csv_fields import MISSING_VALUES

_FIELD = '(?:(?:"[^"]*")+|[^",]*)'
_WELL_QUOTED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*\z"

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class CsvFieldBatch:
    """Parsed fields of a batch of CSV ``lines``.

    ``counts`` holds the field count per line, or 0 if the line is empty or has invalid quoting.
    """

    def __init__(self, lines: pa.Array):
        lines = lines.cast(pa.large_string())
        empty, comma = pa.array(["", ","], lines.type)
        has_valid_quoting = pc.match_substring_regex(lines, _WELL_QUOTED_LINE)
        is_valid = pc.and_(has_valid_quoting, pc.not_equal(lines, empty)).fill_null(
            False
        )
        terminated_lines = pc.binary_join_element_wise(
            pc.if_else(is_valid, lines, empty), empty, comma
        )
        _, offsets, self._text = terminated_lines.buffers()
        line_starts = np.frombuffer(offsets, np.int64, len(lines) + 1)
        self._codes = np.frombuffer(self._text, np.uint8, line_starts[-1])
        comma_offsets, quote_offsets = (
            np.flatnonzero(self._codes == ord(char)) for char in ',"'
        )
        # All remaining lines have balanced quotes, so quote parity can be computed batch-wide.
        self._ends = comma_offsets[
            np.searchsorted(quote_offsets, comma_offsets) & 1 == 0
        ]
        self._firsts = np.searchsorted(self._ends, line_starts)
        self.counts = np.diff(self._firsts) * np.array(is_valid, bool)

    def values(self, row_indices: np.ndarray, places: np.ndarray) -> pa.Array:
        """Return the values at the 1-based field positions ``places`` in lines ``row_indices``.

        Values follow the rules of ``parse_field_value``. Position 0 yields null.
        """
        fields = self._pieces.take(
            pa.array(2 * (self._firsts[row_indices] + places - 1), mask=places == 0)
        )
        is_missing = pc.is_in(fields, pa.array(MISSING_VALUES, fields.type))
        return pc.if_else(is_missing, None, pc.replace_substring(fields, '""', '"'))

    @cached_property
    def _pieces(self) -> pa.Array:
        """Fields without their outer quotes, interleaved with the delimiters between them."""
        starts = np.append(0, self._ends[:-1] + 1)
        is_quoted = self._codes[starts] == ord('"')
        offsets = np.column_stack([starts + is_quoted, self._ends - is_quoted]).ravel()
        return pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), self._text
        )
