"""Generate a small synthetic export of deliberately corrupted rows for tests.

Columns have low cardinality so that every kind of tie and collision occurs many times.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

CLIENTS = [
    "CLI0000007",
    "CLI0000007",
    " CLI0000007 ",
    "cli0000007",
    "\tñ😀",
    "",
    "  ",
    None,
]
RAW_VALUES = {
    "id_cliente": CLIENTS,
    "date": [
        "2025-01-05",
        "05/01/2025",
        "2025-01-05T23:59",
        "31/02/2025",
        "0000-01-01",
        None,
    ],
    "product": ["CDT", " CDT", "CDT|x", "~", None],
    "amount": [
        "5",
        "005.004",
        "-0.001",
        "1e3",
        "9999999999999999.99",
        "5",
        "5",
        "5\n",
        None,
    ],
    "description": ["~", None, None, None, " "],
    "fund": ["x|y", "y", " Y\x0b", "~", None],
    "type": ["IN", " entrada", "Out", "otro", "\tin"],
    "commercial_name": [
        *[None] * 20,
        "~",
        "ÓPTICA",
        "optica",
        "ópica",
        "óp ica",
        "a",
        "😀",
        "ab",
    ],
}
INSTANTS = [
    datetime(2025, 1, 28, 23, 59, 59, 999999, UTC),
    datetime(2025, 1, 29, tzinfo=UTC),
    datetime(2025, 2, 1, tzinfo=UTC),
    datetime(2025, 2, 10, 12, tzinfo=UTC),
    datetime(2025, 2, 15, tzinfo=UTC),
    datetime(2025, 2, 15, 0, 0, 0, 1, UTC),
]
VERSION_VALUES = {
    "id_cliente": ["CLI0000007", "CLI0000007", "cli0000007", "～", "😀", *"ABCDEFGH"],
    "movement_date": [
        None,
        *(date(2025, 1, day) for day in (1, 1, 8, 9, 31)),
        date(2025, 2, 1),
    ],
    "product": ["CDT", "CDT", "cdt", None],
    "amount": [
        None,
        *map(Decimal, ["0", "5", "5", "5", "-5", "0.05", "500", "9" * 16 + ".99"]),
    ],
    "description": ["Aporte uno", "aporte", "", None],
    "fund": ["renta fija", "renta fija", "dólar global", None],
    "type": ["entrada", "entrada", "salida", "salida", "otro", None],
    "commercial_name": [None, *(f"comercio {number}" for number in range(14))],
    "row_hash": ["a", "b", "c", "d"],
    "_source_file": ["f1", "f2"],
    "_batch_id": ["b1", "b2"],
    "_loaded_at": INSTANTS[:2],
    "valid_from": INSTANTS,
    "valid_to": [None, None, None, *INSTANTS],
}
REQUEST_VALUES = {
    "requested_at": [datetime(2025, 1, 1, tzinfo=UTC), *INSTANTS],
    "endpoint": ["/transactions", "/transactions_by_client", "/transactions/"],
    "id_cliente": CLIENTS,
    "page_limit": [None, 0, -1, 1, 7, 2**63 - 1],
    "page_offset": [None, 0, -(2**63), 5, 190, 10**6, 2**63 - 1],
}
TYPED_CUT_VALUES = {
    "cut_20250304": {},
    "cut_20250306": {
        "date": [date(2025, 1, 5), date(1, 1, 1), None],
        "amount": [
            5.0,
            5.004,
            -0.0,
            12345678.9,
            1e12,
            float("nan"),
            float("-inf"),
            None,
        ],
    },
    "cut_20250307": {
        "date": [
            datetime(2025, 1, 5, 23, 59, 59, 120),
            datetime(2025, 3, 9, 2, 30),
            None,
        ],
        "amount": [Decimal("5"), Decimal("0"), Decimal("100.0050"), None],
    },
    "cut_20250308": {"id_cliente": ["", None]},
}


def write_edge_case_export(
    output_dir: Path, reference_dir: str, seed: int = 7, hot: bool = False
) -> str:
    """Write every table using its schema from the export in `reference_dir`.

    If `hot` is set, skew the data so that a single transaction has half of all versions.
    """
    rng = random.Random(seed)

    def generate_rows(count: int, id_column: str, values: dict) -> list[dict]:
        return [
            {
                id_column: row_id,
                **{name: rng.choice(options) for name, options in values.items()},
            }
            for row_id in rng.sample(range(count * 3), count)
        ]

    # Loads share timestamps in pairs and cross a month boundary. File names repeat, out of order.
    start = datetime(2025, 2, 28, 20, tzinfo=UTC)
    loads = [
        (f"f{n * 3 % 5}", f"b{9 - n}", start + timedelta(hours=n // 2 * 3))
        for n in range(7)
    ]
    raw_rows = generate_rows(1500, "_row_index", RAW_VALUES)
    for row in raw_rows:
        row["_source_file"], row["_batch_id"], row["_loaded_at"] = rng.choice(loads)
        if row["_batch_id"] == "b7":
            row["_loaded_at"] += timedelta(minutes=rng.randrange(300))
            row["_source_file"] += rng.choice("abc")
        elif row["_batch_id"] == "b5":
            row["id_cliente"] = " "

    ledger = [
        (f"g{n}", batch_id, ts) for n, (_, batch_id, ts) in enumerate(loads) if n != 1
    ]
    ledger += [(f"h{n}", f"old{n}", ts) for n, ts in enumerate(INSTANTS[2:] * 2)]
    ledger += [("cut_20250304.parquet", "b9", start + timedelta(days=1))]
    transaction_ids = [f"{number:03x}"[::-1] for number in range(150)]
    if hot:
        transaction_ids += transaction_ids[:1] * len(transaction_ids)
    tables = {
        "raw_transactions": raw_rows,
        "processed_files": [
            dict(zip(("filename", "batch_id", "processed_at"), e)) for e in ledger
        ],
        "snapshot_transactions": generate_rows(
            600, "version_id", {"transaction_id": transaction_ids, **VERSION_VALUES}
        ),
        "api_requests": generate_rows(300, "request_id", REQUEST_VALUES),
    }
    for name, values in TYPED_CUT_VALUES.items():
        tables[name] = generate_rows(200, "_row_index", {**RAW_VALUES, **values})
    for name, rows in tables.items():
        schema = pq.read_schema(f"{reference_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
