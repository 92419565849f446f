"""Small synthetic test tables with far more data quality issues than real data.

Values are sampled from small pools, so ties, duplicates, null keys and boundary timestamps are common. The
malformed CSV records are also generated deliberately.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tollkeep.tables import (
    BILLING,
    BUSINESS_TABLES,
    CUSTOMERS,
    DEVICES,
    PLANS,
    RATINGS,
    Table,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
_ONE_MICROSECOND = timedelta(microseconds=1)
_WATERMARK = datetime(2024, 12, 13, 10, 0, 28, 500)
_BOUNDARY_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 1),
    datetime(2024, 8, 26, 10),
    datetime(2024, 8, 30, 10),
    datetime(2024, 10, 1),
    datetime(2024, 10, 30),
    datetime(2024, 12, 1),
    _WATERMARK - timedelta(days=7),
    _WATERMARK,
    datetime(2024, 12, 31, 10),
    datetime(2025, 1, 2),
]
_TIMESTAMPS = [
    boundary + offset * _ONE_MICROSECOND
    for boundary in _BOUNDARY_TIMESTAMPS
    for offset in (-1, 0, 1)
]
_RUN_TIMES = [
    *(datetime(2024, month, 1) for month in (4, 7, 10, 12)),
    *(datetime(2024, month, 20, 10, 0, 5) for month in (3, 6, 9, 11)),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 12, 1, 0, 0, 0, 250000),
    datetime(2024, 12, 31, 10),
    datetime(2025, 1, 1),
]
_DATES = [
    date(2023, 11, 5),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
    *(
        date(2024, 12, 13) - timedelta(age_days)
        for age_days in (-1, 0, 1, 30, 31, 60, 61, 90, 91)
    ),
    date(2024, 12, 31),
    date(2025, 2, 1),
]
_NON_ASCII = ["\uffee", "😀", "e\u0301"]
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "n/a",
    " N/A",
    "None",
    'a "b", c',
    "\\",
    '\\"',
    "x\r\ny",
    "\n",
    "z\r",
    "#1",
    *_NON_ASCII,
]
_AMOUNTS = [
    Decimal(text)
    for text in (
        "-5.00",
        "0.00",
        "0.01",
        "10.00",
        "10.01",
        "30.00",
        "30.02",
        "99999999.99",
    )
]
_SEGMENTS = [
    "Gold",
    "Gold",
    "Gold ",
    "gold",
    "Silver",
    "Silver",
    "Bronze",
    "unknown",
    "",
    "N/A",
    'A,"B"\n',
]
_VALUE_POOLS = {
    "billing_id": [*range(-2, 400), *[7] * 60],
    "customer_id": [*range(-1, 40), *[3] * 20],
    "rating_id": range(250),
    "device_id": range(80),
    "bill_amount": _AMOUNTS,
    "monthly_fee": _AMOUNTS,
    "due_date": _DATES,
    "payment_date": _DATES,
    "created_at": _TIMESTAMPS,
    "updated_at": _TIMESTAMPS,
    "value_segment": _SEGMENTS,
    "tier": [segment for segment in _SEGMENTS if segment != "Bronze"],
    "connection_type": [
        "Prepaid",
        "Prepaid",
        "Fibre",
        " Fibre",
        "",
        "null",
        "\uffee",
        "😀",
    ],
    "full_name": _EDGE_CASE_STRINGS,
    "billing_address": [*_EDGE_CASE_STRINGS, 'long, "text" ' * 4000],
    "feedback": _EDGE_CASE_STRINGS,
    "brand": _EDGE_CASE_STRINGS,
    "rating": [-1, 1, 2, 3, 4, 5, 10],
    "handset_serial": ["", "000", "0 ", "00\n", *(f"S{i}" for i in range(90))],
}
_ROW_COUNTS = {BILLING: 900, CUSTOMERS: 130, RATINGS: 400, DEVICES: 70, PLANS: 25}

_EDGE_CASE_FIELDS = {
    "int": ["4.0", "4.00", "+4", " 4", "2147483648", "007", "-0.0", "٤"],
    "bigint": [
        "12.0",
        "12.",
        "1e3",
        "9223372036854775807",
        "9223372036854775808",
        "12\n",
        "-",
        "NaN",
    ],
    "decimal(18,2)": [
        "1.5",
        "1.234",
        ".5",
        "9999999999999999.99",
        "10000000000000000",
        "1,000",
        "-1.#IND",
    ],
    "date": ["2024-02-30", "2024-1-5", "2024-01-05 00:00:00", "0000-01-01", "#N/A N/A"],
    "timestamp_ntz": [
        "2024-05-05",
        "2024-05-05T10:00:00",
        "2024-05-05 24:00:00",
        "2024-05-05 10:00:60",
        "2024-05-05 10:00",
        "2024-05-05 10:00:00.5",
        "2024-05-05 10:00:00.1234567",
        "soon",
        "<NA>",
    ],
    "string": ["NULL", "Null", '"', '""', ","],
}
_FILE_TIMESTAMPS = [
    "20240301_100000",
    "2024-03-01_10-00-00",
    "20240310_023000",
    "2024-11-30_23-59-59",
    "20241130_235959",
]
_INVALID_OBJECT_KEYS = [
    "{root}/{name}/",
    "{root}/{name}/{name}_20240301_100000.csv.tmp",
    "{root}/{name}/{name}_20240230_100000.csv",
    "{root}/{name}/{name}_20251301_100000.csv",
    "{root}/{name}/{name}_2024-03-01_100000.csv",
    "{root}/{name}/{name}_20240301_100000.CSV",
    "{root}/{name}/other_20240301_100000.csv",
    "{root}/{name}_old/{name}_old_20240301_100000.csv",
    "{root}/deeper/{name}/{name}_20240301_100000.csv",
]


def write_tables(output_dir: Path, seed: int = 0, *, empty: bool = False) -> str:
    """Write all query input tables with edge-case rows (no rows if ``empty``) and return the directory path."""
    rng = random.Random(seed)

    def write_table(name: str, columns: dict[str, str], rows: list[list]) -> None:
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns.items()]
        )
        rng.shuffle(rows)
        records = (
            [] if empty else [dict(zip(columns, row, strict=True)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )

    for table in BUSINESS_TABLES:
        row_pool = [_random_row(rng, table) for _ in range(_ROW_COUNTS[table])]
        write_table(
            f"{table.name}_source",
            dict(table.columns),
            rng.choices(row_pool, k=len(row_pool)),
        )
        if table is not DEVICES:
            history = [
                [*row, rng.choice(_RUN_TIMES)]
                for row in rng.choices(row_pool, k=len(row_pool))
            ]
            write_table(
                f"{table.name}_history", table.history_columns, history + history[::10]
            )

    watermarks = [
        ["billing", _WATERMARK],
        ["Billing", None],
        ["customer_rating", None],
        ["plans", _RUN_TIMES[-1]],
    ]
    write_table(
        "etl_last_run_metadata",
        {"table_name": "string", "last_run_date": "timestamp_ntz"},
        watermarks,
    )
    notification_columns = {
        "batch_ts": "timestamp_ntz",
        "table_name": "string",
        "data_path": "string",
        "posted_at_utc": "timestamp_ntz",
    }
    write_table(
        "delta_notices",
        notification_columns,
        [_random_notification(rng) for _ in range(110)],
    )
    write_table(
        "backup_files",
        {"object_key": "string", "record_no": "bigint", "record_text": "string"},
        _generate_raw_records(rng),
    )
    objects = [["site/", ""], *map(list, generate_random_files(rng).items())]
    write_table(
        "backup_objects", {"object_key": "string", "content": "string"}, objects
    )
    return str(output_dir)


def generate_random_files(rng: random.Random) -> dict[str, str]:
    """Map edge-case file paths to random content consisting mostly of quotes, commas and line endings."""
    fragments = [
        '"',
        '"',
        ',"',
        '",',
        ",",
        "a",
        "a",
        "\n",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\u2028",
        '"\n',
    ]
    prefix_suffix_pairs = [
        (prefix, suffix)
        for prefix in ("", "\ufeff")
        for suffix in ("", "a\r", "a\r\n", "\n\r")
    ]
    files = {
        f"a b/[{i}]+%20/x.csv": prefix
        + "".join(rng.choices(fragments, k=3 * i**3))
        + suffix
        for i, (prefix, suffix) in enumerate(prefix_suffix_pairs)
    }
    return files | {
        "only a mark.csv": "\ufeff",
        "x.CSV": "ignored",
        "x.csv.tmp": "ignored",
    }


def _random_row(rng: random.Random, table: Table) -> list:
    return [
        None if rng.random() < 0.08 else rng.choice(_VALUE_POOLS[name])
        for name in table.columns
    ]


def _random_notification(rng: random.Random) -> list:
    batch_ts = rng.choice([*_RUN_TIMES[1:], datetime(2024, 5, 17, 10)])
    delay = rng.choice(
        [
            timedelta(seconds=-5),
            timedelta(seconds=300),
            timedelta(seconds=300) + _ONE_MICROSECOND,
            timedelta(1),
        ]
    )
    table_names = [
        "billing",
        "plans",
        "Customer_Rating",
        *["customer_rating", "customer_information"] * 2,
    ]
    paths = ["no new data", "No new data", "", "main/file.csv"]
    return [
        batch_ts,
        rng.choice(table_names),
        rng.choice(paths),
        batch_ts + delay - timedelta(hours=5, minutes=30),
    ]


def _generate_raw_records(rng: random.Random) -> list[list]:
    rows = []
    for root in ("north", "site 2"):
        for table in BUSINESS_TABLES:
            valid_keys = [
                f"{root}/{table.name}/{table.name}_{timestamp}.csv"
                for timestamp in _FILE_TIMESTAMPS
            ]
            for key in valid_keys + [
                template.format(root=root, name=table.name)
                for template in _INVALID_OBJECT_KEYS
            ]:
                records = list(
                    enumerate(
                        _random_file(
                            rng,
                            table,
                            rng.choice([0, 25, 25, 25]) if key in valid_keys else 2,
                        )
                    )
                )
                drop_header = len(records) > 1 and rng.random() < 0.08
                rows += [
                    [key, record_no, text] for record_no, text in records[drop_header:]
                ]
    return rows


def _random_file(rng: random.Random, table: Table, record_count: int) -> list[str]:
    header = [name for name in table.columns if rng.random() < 0.95]
    extra_columns = [
        "contact_channel",
        "Contact_Channel",
        "a.b`c",
        "${env:HOME}",
        "",
        "fault",
        "bill_amount",
        table.key,
    ]
    header += rng.sample(extra_columns, rng.choice([0, 0, 1, 3]))
    if rng.random() < 0.3:
        rng.shuffle(header)

    def generate_field(name: str) -> str:
        if rng.random() < 0.06:
            return rng.choice(_EDGE_CASE_FIELDS[table.columns.get(name, "string")])
        return (
            ""
            if rng.random() < 0.05
            else str(
                rng.choice(
                    _VALUE_POOLS[name] if name in table.columns else _EDGE_CASE_STRINGS
                )
            )
        )

    def format_record(fields: list[str]) -> str:
        escaped_fields = [
            (
                '"' + text.replace('"', '""') + '"'
                if set(text) & set('",\r\n') or rng.random() < 0.1
                else text
            )
            for text in fields
        ]
        corrupt_suffix = (
            rng.choice(['"', ",", 'x"y', "\r", ',"open']) if rng.random() < 0.06 else ""
        )
        return ",".join(escaped_fields) + corrupt_suffix

    rows = [
        header if rng.random() < 0.02 else [generate_field(name) for name in header]
        for _ in range(record_count)
    ]
    return [format_record(fields) for fields in [header, *rows]]
