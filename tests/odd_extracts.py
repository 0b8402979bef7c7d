"""The smallest-scale extracts, extended with synthetic edge cases and deliberately invalid rows."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    EXTRACTS,
    HEADER,
    as_text,
    make_change,
    data_dir,
    make_line,
    record,
)
from tillbook.schemas import BRONZE

_ALL_NULL_VALUES = dict.fromkeys(BRONZE)

_EDGE_CASE_VALUES = [
    *({name: None} for name in BRONZE),
    *(
        {name: blank}
        for name in BRONZE
        if BRONZE[name] == "string"
        for blank in ("", " \t\xa0")
    ),
    *(
        {name: value}
        for name in ("sales", "discount", "profit")
        for value in (math.nan, math.inf, -math.inf, -0.0, -0.004, 0.125, -1.005, 2.675)
    ),
    {"quantity": 0},
    {"quantity": -3},
    {"row_id": -7},
    {"row_id": 2**63 - 1},
    {"order_date": "2/30/2023"},
    {"order_date": "2023-01-08"},
    {"order_date": "\N{EM SPACE}2/29/2024 ", "ship_date": "2/29/2024"},
    {"order_date": "12/31/2018", "ship_date": "1/2/2019"},
    {"order_date": "3/1/2026", "ship_date": "2/1/2026"},
    {"ship_date": "6/1/2025"},
    {"customer_name": "ñandú o'vrel-ÉTÉ (3m)", "city": "port\tsaint_jean"},
    {"product_id": "P-\U0001f4e6", "customer_id": "C-\N{FULLWIDTH DIGIT ONE}"},
    {"product_name": "-- !! --"},
    _ALL_NULL_VALUES,
    {**_ALL_NULL_VALUES, "order_id": "only an order id"},
]


def write_edge_case_extracts(output_dir: Path) -> str:
    """Write all five extracts to ``output_dir`` with edge cases added and rows in random order."""
    rng = random.Random(7)
    raw_rows = _read_sample("raw_order_lines").to_pylist()
    edge_case_rows = [
        {**rng.choice(raw_rows), **overrides} for overrides in _EDGE_CASE_VALUES
    ]
    extra_rows_by_extract = {
        "raw_order_lines": [
            *edge_case_rows,
            *edge_case_rows[::3],
            *[raw_rows[0]] * 300,
        ],
        "restated_order_lines": [*edge_case_rows[::9], *edge_case_rows[-2:]],
        "branch_order_lines": [as_text(row) for row in edge_case_rows],
        "order_line_updates": _make_edge_case_changes(edge_case_rows, rng),
        "order_csv_lines": _make_edge_case_exports(),
    }
    for name, rows in extra_rows_by_extract.items():
        sample = _read_sample(name)
        rows = sample.to_pylist() + rows
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, sample.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_extracts(output_dir: Path) -> str:
    """Write all five extracts to ``output_dir`` with their schemas but no rows."""
    for name in EXTRACTS:
        pq.write_table(_read_sample(name).slice(0, 0), output_dir / f"{name}.parquet")
    return str(output_dir)


def _read_sample(name: str) -> pa.Table:
    return pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet")


def _make_edge_case_changes(lines: list[dict], rng: random.Random) -> list[dict]:
    """Build CDC events with hot keys, tied timestamps, late arrivals and unknown change types."""
    row_ids = [row["row_id"] for row in lines[1:9]] + [-1, 10**12]
    changes = [
        make_change(
            10**9 + index,
            rng.choice(["insert", "insert", "update", "delete", "DELETE", "upsert"]),
            hour=rng.randrange(0, 600, 60),
            delay=rng.choice([-2, 0, 0, 1, 1.01, 900]),
            **{**row, "row_id": rng.choice(row_ids)},
        )
        for index, row in enumerate(lines + [make_line(ship_date=None)] * 10)
    ]
    return changes + changes[::4]


def _make_edge_case_exports() -> list[dict]:
    malformed_lines = [
        "",
        " ",
        '"open,',
        'a"b',
        '"a"b',
        record() + ",",
        "1,2",
        "," * 20,
        '""',
    ]
    valid_lines = [
        record(row_id=n, product_name=f'café {n % 7}", x', profit="NA")
        for n in range(1001)
    ]
    files = {
        -1: ["", record()],
        901: ['"Order ID', record()],
        902: [HEADER, HEADER, *malformed_lines, record(postal_code="05401")],
        903: [
            'ORDER-ID,"order id",,Größe',
            "1,9223372036854775808,1e999,007",
            '"NA",-1,.5,+1',
        ],
        904: ["Order ID,Padded,Comma", '1, 5,"5,"', "2,2.5\xa0,6"],
        905: [HEADER, *valid_lines[:1000], "1,2"],
        906: [HEADER, *valid_lines],
    }
    return [
        {
            "file_id": file_id,
            "line_no": 5 + 2 * index,
            "line_bytes": text.encode("latin-1"),
        }
        for file_id, lines in files.items()
        for index, text in enumerate(lines)
    ]
