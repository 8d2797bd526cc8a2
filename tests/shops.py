"""Small retail datasets for tests. All rows are synthetic, and invalid values are intentional."""

import csv
import io
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillroll.schemas import INPUT_TABLES

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"

DIRTY_EXTRACT = f"""{HEADER}
1001,A1,"  RED MUG ",2,2011-01-03 17:00:00,2.50,1.0," France "
1001,A1,RED MUG,2,2011-01-03 17:00:00,2.50,1.0,France
1001,B2,,1,2011-01-03 17:05:00,10.00,1.0,France
1002,B2,"CAFÉ 7"" TRAY, BLUE",3,2011-02-01 09:00:00,10.00,1.0,Spain
1003,A1,RED MUG,4,2011-09-11 12:00:00,2.50,2.0,United Kingdom
1004,C3,PAD,1,2011-09-12 12:00:00,0.001,3.0,Germany
C1005,A1,RED MUG,-1,2011-09-13 10:00:00,2.50,,France
C1006,A1,RED MUG,-1,2011-09-13 10:00:00,2.50,1.0,France
1007,A1,RED MUG,x,2011-09-13 10:00:00,2.50,1.0,France
1008,A1,RED MUG,1,2011-09-13 10:00:00,0,1.0,France
1009,A1,RED MUG,1,not a date,2.50,1.0,France
1010,A1,RED MUG,1,2011-09-13 10:00:00,2.50,NA,France
1011,NA,RED MUG,3000000000,2011-09-13 10:00:00,2.50,4,France
""".encode("latin-1")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}

_COUNTRIES = ["United Kingdom"] * 6 + [
    "France",
    "FRANCE",
    " France",
    "Côte d'Ivoire",
    "",
    None,
    "x" * 101,
]
_DESCRIPTIONS = [
    "MUG",
    "MUG",
    "mug",
    'TRAY, 7"',
    "back\\slash",
    "two\nlines",
    "",
    None,
    "é" * 255,
    "é" * 256,
]

# Boundary values for the cleaning and schema rules, one list per raw field.
_DIRTY_VALUES = [
    ["C900", "c900", " C900", "9" * 20, "9" * 21, "NA", "", None],
    ["p1", "P1 ", "é" * 20, "é" * 21, "N/A", None],
    ["\xa0 padded\t", "  ", " NA", "NULL", "é" * 256, " " + "é" * 255, None],
    [
        "0",
        "-1",
        "0.4",
        "2.5",
        " 3 ",
        "+4",
        "5.",
        ".5",
        "1e3",
        "1,200",
        "\t6",
        "2147483647.4",
        "2147483647.5",
        None,
    ],
    [
        "2011-02-29 10:00:00",
        "2011-03-01 24:00:00",
        "2011-3-1 10:00:00",
        "2011-03-01",
        "01/03/2011 10:00",
        None,
    ],
    [
        "0",
        "0.000",
        "0.001",
        "0.005",
        "-2.5",
        "£2.40",
        "3,75",
        "NaN",
        "Infinity",
        "99999999.995",
        None,
    ],
    ["07", "7.9", " 7.0 ", "-7.9", "-.5", "9" * 14, "9" * 15, "guest", "NaN", "", None],
    ["\xa0Spain\t", " ", "NA", "x" * 100, "x" * 101, None],
]


def write_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    columns = [column.split() for column in INPUT_TABLES[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_input_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def to_csv(
    header: str, records: Iterable[Iterable], line_terminator: str = "\n"
) -> bytes:
    buffer = io.StringIO(newline="")
    buffer.write(header + line_terminator)
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue().encode("latin-1")


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, ties, orphans, refunds, late sales, boundary dates and hot keys on a third of the rows."""
    rng = random.Random(7)

    def random_timestamp() -> datetime:
        return datetime(2009, 12, 1) + timedelta(
            days=rng.randrange(739), hours=rng.choice([0, 9, 17, 23])
        )

    def sample_skewed_key(hot_key, keys):
        return hot_key if rng.random() < 1 / 3 else rng.choice(keys)

    stock_codes = [f"P{i}" for i in range(16)]
    boundary_timestamps = [
        datetime(2011, 9, 11, 23, 59, 59),
        datetime(2011, 9, 12),
        datetime(2011, 9, 11),
        datetime(2011, 9, 2, 12),
        datetime(2010, 12, 31, 23, 59, 59),
        datetime(2011, 3, 13, 2, 30),
        datetime(2012, 1, 2, 8),
        datetime(2008, 12, 29, 8),
    ]
    invoices = [
        (f"I{i}", random_timestamp(), sample_skewed_key(1, [*range(2, 63), None]))
        for i in range(300)
    ]
    invoices += [
        (f"B{i}", timestamp, 100 + i) for i, timestamp in enumerate(boundary_timestamps)
    ]
    invoice_numbers = [invoice_no for invoice_no, _, _ in invoices[10:]] + ["NO HEADER"]
    line_items = [
        (
            invoice_no,
            sample_skewed_key("SHIP", stock_codes),
            rng.choice([1, 1, 2, 3, 12, 0]),
            Decimal(rng.randrange(0, 900, 25)) / 100,
        )
        for invoice_no in invoice_numbers
        + [sample_skewed_key("I20", invoice_numbers) for _ in range(900)]
    ]
    line_items += [
        ("B0", "P1", -1000, Decimal("1.01")),
        ("B1", "P2", 2**31 - 1, Decimal("0.01")),
        *line_items[:20],
    ]

    raw_rows = []
    for _ in range(700):
        row = [
            sample_skewed_key("R1", [f"R{i}" for i in range(90)] + ["I11", "I12"]),
            sample_skewed_key("SHIP", [*stock_codes, "NEW1", "NEW2"]),
            rng.choice(_DESCRIPTIONS[:-1]),
            str(rng.randrange(1, 9)),
            str(random_timestamp()),
            f"{rng.randrange(1, 900) / 100}",
            f"{sample_skewed_key(1, range(40, 90))}.0",
            rng.choice(_COUNTRIES[:-1]),
        ]
        raw_rows.append(row)
    dirty_values = [
        (field_index, value)
        for field_index, values in enumerate(_DIRTY_VALUES)
        for value in values
    ]
    for row, (field_index, value) in zip(raw_rows[::3], dirty_values * 3):
        row[field_index] = value

    defaults = (5, 500.0, 20, 3.5, 180, 150.0, 0.03, 25.0)
    requests = [
        (1, *defaults),
        (1, *defaults),
        (2, *defaults),
        (3, 1, 10.0, 1, 0.1, 1, 1.0, 0.001, 0.1),
        (4, 100, 1e5, 200, 500.0, 730, 5000.0, 1.0, 5000.0),
        (5, 101, *defaults[1:]),
        (6, None, *defaults[1:]),
        (7, *defaults[:-1], float("nan")),
        (7, *defaults[:-1], float("nan")),
    ]
    score_values = [
        0.0,
        0.1,
        0.4,
        0.4,
        0.5,
        0.6,
        0.97,
        1.0,
        -0.1,
        57.0,
        None,
        float("nan"),
    ]
    scores = [
        (customer_id, scorer, rng.choice(score_values))
        for customer_id in range(110)
        for scorer in ("baseline", "challenger")
    ]
    scores += [(100, "one guess", 0.3), *scores[:15]]

    reversed_header = " COUNTRY ,customer_id,Unit Price,Invoice Date,Quantity,Description,Stock Code,Invoice No"
    tables = {
        "customers": [
            (customer_id, rng.choice(_COUNTRIES))
            for customer_id in [*range(60), *range(100, 112)]
        ],
        "products": [
            (code, rng.choice(_DESCRIPTIONS))
            for code in ["SHIP", "UNSOLD", "p1", *stock_codes[1:]]
        ],
        "invoices": invoices,
        "invoice_items": [(3 * i + 1, *row) for i, row in enumerate(line_items)],
        "raw_transactions": [
            (2 * i, *row) for i, row in enumerate(raw_rows + raw_rows[:10])
        ],
        "extract_files": [
            ("a.csv", to_csv(HEADER, raw_rows[:300])),
            ("B 100%+[x].csv", to_csv(HEADER, raw_rows[290:500], "\r\n")[:-2]),
            (
                "_late/é:1.csv.gz",
                to_csv(reversed_header, [row[::-1] for row in raw_rows[500:]])
                + b"\nFrance,12",
            ),
            ("header only.csv", to_csv(HEADER, [])),
            ("nothing.csv", b""),
        ],
        "churn_requests": [
            (request_id, datetime(2011, 12, request_id), *values)
            for request_id, *values in requests
        ],
        "outside_scores": scores,
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
