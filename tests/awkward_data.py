"""A small test dataset with many edge cases and hot keys.

All data here, including the corrupted files and the error messages, is synthetic.
"""

import codecs
import json
import math
import random
import zipfile
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import orders_json, zip_bytes

TEXT = pa.string()
LONG = pa.int64()
INSTANT = pa.timestamp("us", "UTC")
_ORDER_FIELDS = {"order_id": TEXT, "customer": TEXT, "amount": pa.float64()}
_FILE_FIELDS = {"table_name": TEXT, "file_name": TEXT, "modification_time": INSTANT}
SCHEMAS = {
    "landing_files": {
        "delivery_id": LONG,
        "path": TEXT,
        "modification_time": INSTANT,
        "length": LONG,
        "content": pa.binary(),
    },
    "order_documents": {"document_id": LONG, "file_name": TEXT, "payload": pa.binary()},
    "stored_orders": {**_ORDER_FIELDS, "source": TEXT},
    "write_requests": {
        "request_id": LONG,
        "table_name": TEXT,
        "app_id": TEXT,
        "task": TEXT,
        "txn_version": LONG,
        "requested_at": INSTANT,
        "declared_columns": pa.list_(
            pa.struct({"column_name": TEXT, "data_type": TEXT})
        ),
    },
    "write_rows": {"request_id": LONG, **_ORDER_FIELDS},
    "lake_tables": {"table_name": TEXT, "copy_of": TEXT},
    "log_files": {**_FILE_FIELDS, "content": TEXT},
    "data_files": {
        **_FILE_FIELDS,
        "length": LONG,
        "records": pa.list_(pa.struct(_ORDER_FIELDS)),
    },
    "stream_runs": {
        "run_id": TEXT,
        "query_id": TEXT,
        "table_name": TEXT,
        "started_at": INSTANT,
        "ended_at": INSTANT,
        "error_text": TEXT,
    },
    "checkpoint_files": {"query_id": TEXT, **_FILE_FIELDS},
    "events": {
        "event_id": LONG,
        "ts": pa.timestamp("us"),
        "user_id": LONG,
        "event_type": TEXT,
        "value": pa.float64(),
        "props": TEXT,
    },
}

# (payload, expected validation status) pairs.
DOCUMENTS = [
    (None, "empty"),
    (b"", "empty"),
    ('[{"customer": "Zoë"}]'.encode("latin-1"), "bad_encoding"),
    (codecs.BOM_UTF16_LE + b"[", "bad_encoding"),
    (b'[{"customer": "\xed\xa0\x80"}]', "bad_encoding"),
    (codecs.BOM_UTF8, "bad_syntax"),
    (codecs.BOM_UTF8 * 2 + b"[]", "bad_syntax"),
    ("[]".encode("utf-16-le"), "bad_syntax"),
    (b"  ", "bad_syntax"),
    (b'[{"order_id": "a"}, {"order_id": ', "bad_syntax"),
    (b'[{"order_id": "a"}] x', "bad_syntax"),
    (b'[{"order_id": "a"},]', "bad_syntax"),
    (b'{"order_id": "a"}\n{"order_id": "b"}', "bad_syntax"),
    (b"[{'order_id': 'a'}]", "bad_syntax"),
    (b'[{"amount": 01}]', "bad_syntax"),
    (b'[{"amount": nan}]', "bad_syntax"),
    (b'[{"customer": "two\nlines"}]', "bad_syntax"),
    (b'{"order_id": "a"}', "not_array"),
    (b"7", "not_array"),
    (b"null", "not_array"),
    (b"[null]", "bad_element"),
    (b'[{"amount": "1"}, []]', "bad_element"),
    (b'[{"amount": "1"}]', "bad_type"),
    (b'[{"amount": "NaN"}]', "bad_type"),
    (b'[{"amount": true}]', "bad_type"),
    (b'[{"order_id": 1.0}]', "bad_type"),
    (b'[{"order_id": 1e2}]', "bad_type"),
    (b'[{"order_id": 1}, {"order_id": false}]', "bad_type"),
    (b'[{"customer": {"name": "a"}}]', "bad_type"),
    (b'[{"amount": 1, "amount": "1"}]', "bad_type"),
    (b"[]", "ok"),
    (b" \r\n\t[{}, {}]\n", "ok"),
    (b'[{"amount": "1", "amount": 2}]', "ok"),
    (
        b'[{"order_id": 7, "customer": -123456789012345678901234567890, "amount": 75}]',
        "ok",
    ),
    (b'[{"order_id": -0, "amount": 9007199254740993}]', "ok"),
    (
        b'[{"amount": NaN}, {"amount": -Infinity}, {"amount": 1e999}, {"amount": -0.0}]',
        "ok",
    ),
    (b'[{"Order_ID": [1], "": null, "extra": {"amount": "x"}, "paid": true}]', "ok"),
    (b'[{"\\u006frder_id": " a\\n\\u0000", "customer": "\\ud83d\\ude00"}]', "ok"),
    (codecs.BOM_UTF8 + '[{"customer": "Zoë"}]'.encode(), "ok"),
    (codecs.BOM_UTF16_LE + '[{"customer": "Zoë"}]'.encode("utf-16-le"), "ok"),
    (codecs.BOM_UTF16_BE + '[{"customer": "😀"}]'.encode("utf-16-be"), "ok"),
]

_TABLE_NAMES = ["hot"] * 5 + ["Hot", "", "a/b=c", "ﬁ", "😀" * 100]
_START_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def write(folder, rows_by_table):
    """Write each table as a directory of three Parquet files and return the dataset path."""
    for name in SCHEMAS:
        rows = rows_by_table.get(name, [])
        for part in range(3):
            write_part(folder / f"{name}.parquet", name, part, rows[part::3])
    return str(folder)


def write_part(folder, table, part, rows):
    columns = SCHEMAS[table]
    folder.mkdir(exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    pq.write_table(arrow_table, folder / f"part-{part}.parquet")


def tables(seed):
    """Generate randomly ordered rows for every table, keyed by table name."""
    rng = random.Random(seed)
    requests = _generate_write_requests(rng)
    rows_by_table = {
        "landing_files": _generate_landing_files(rng),
        "order_documents": [
            (n, f"{n % 9}.json", doc) for n, (doc, _) in enumerate(DOCUMENTS * 2)
        ],
        "stored_orders": _generate_stored_orders(rng),
        "write_requests": requests,
        "write_rows": _generate_write_rows(rng, [row[0] for row in requests]),
        "lake_tables": _generate_lake_tables(rng),
        "log_files": _generate_log_files(rng),
        "data_files": _generate_data_files(rng),
        "stream_runs": _generate_stream_runs(rng),
        "checkpoint_files": _generate_checkpoint_files(rng),
        "events": _generate_events(rng),
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def make_delivery(delivery_id, path, content):
    return (
        delivery_id,
        path,
        _START_TIME - timedelta(hours=delivery_id % 50),
        len(content),
        content,
    )


def _random_order(rng):
    return (
        rng.choice(["o-1", "", None]),
        rng.choice(["é", "é", None]),
        rng.choice([0.0, -0.0, math.nan, math.inf, -2.5, None]),
    )


def _random_orders(rng):
    return [
        _random_order(rng) for _ in range(rng.choice([0, 1, 1, 2, 4]))
    ] * rng.choice([1, 1, 2])


def _random_timestamp(rng):
    return _START_TIME + timedelta(microseconds=rng.randrange(40) * 250)


def _random_archive(rng):
    names = ["a.json", "B.json", "b.zip/a.json", "ﬁ.json", "😀.dat", "folder/"]
    entries = [
        (
            name,
            (
                orders_json(*_random_orders(rng))
                if rng.random() < 0.7
                else _random_edge_case_member(rng)
            ),
        )
        for name in rng.choices(names, k=rng.choice([0, 2, 3, 4, 5, 6]))
    ]
    content = zip_bytes(entries, rng.choice([zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED]))
    content = content.replace(b"checksummed", b"overwritten")
    return rng.choices([content, content[:-9], b""], [12, 1, 1])[0]


def _random_edge_case_member(rng):
    return rng.choice(
        [rng.choice(DOCUMENTS)[0] or b"", b'[{"customer": "checksummed"}]']
    )


def _generate_landing_files(rng):
    folders = ["", "s=1/", "s=2/", "s=2/deep/", "_hidden/", "../", "/", "a.zip/"]
    names = ["a.zip", "b.zip", "Día 1+%41:*.zip", ".zip", "a.ZIP", "a.zip.partial"]
    paths = [folder + name for folder in folders for name in names]
    delivery_ids = rng.sample(range(-50, 5000), 190)
    rows = [
        make_delivery(n, rng.choice(paths), _random_archive(rng))
        for n in delivery_ids[:130]
    ]
    for n in delivery_ids[130:]:
        failing_archive = {
            f"{n % 7}.json": orders_json(*_random_orders(rng)),
            "5-cut.json": "[{",
        }
        rows.append(make_delivery(n, "s=1/hot.zip", zip_bytes(failing_archive)))
    # A member too large for one row, re-delivered with a change near its end.
    orders = [(f"big-{n}", None, 1.0) for n in range(2100)]
    rows.append(
        make_delivery(
            5500, "l/l.zip", zip_bytes({"a.json": orders_json(*orders), "z": "["})
        )
    )
    rows.append(
        make_delivery(
            5501, "l/l.zip", zip_bytes({"a.json": orders_json(*orders[:2000])})
        )
    )
    # Two members whose archive path and member name collide when concatenated.
    document = orders_json(("twin", None, 1.0))
    rows.append(make_delivery(6000, "t.zip", zip_bytes({"u.zip/a.json": document})))
    rows.append(make_delivery(6001, "t.zip/u.zip", zip_bytes({"a.json": document})))
    return rows


def _generate_stored_orders(rng):
    rows = [("hot", "hot", 1.5, "a.zip/a.json")] * 150
    for source in [None, "", "a.zip/a.json", "b.zip/B.json", "ﬁ", "😀", *"pqrstu"]:
        rows += [(*order, source) for order in _random_orders(rng) * 2] * rng.choice(
            [1, 2, 3]
        )
    for copies in (21 * 2, 34 * 2):
        rows += [(f"n{copies}", None, None, "fibonacci")] * copies
    chain = rng.sample(range(100), 40)
    for edge_id, edge in enumerate(zip(chain, chain[1:])):
        rows += [
            (f"link-{edge_id}", "c", 1.0, f"chain-{n}") for n in edge if edge_id != 25
        ]
    return rows


def _generate_write_requests(rng):
    valid = [("order_id", "STRING"), ("Customer", "string"), ("AMOUNT", "Double")]
    invalid = [
        None,
        (None, "STRING"),
        ("amount", None),
        ("amount", "STRING"),
        ("order_ıd", "ſtring"),
    ]
    declared_schemas = [
        None,
        [],
        valid,
        valid[::-1],
        valid[:1],
        valid[1:],
        valid[:1] * 2,
    ]
    declared_schemas += [[valid[1], column] for column in invalid] + [valid] * 6
    return [
        (
            request_id,
            rng.choice(_TABLE_NAMES),
            rng.choice(["a", "a", "a/b", "A", "", None]),
            rng.choice(["b", "b/c", "c", "", None]),
            rng.choice([None, -1, *range(position // 30, position // 30 + 6)]),
            rng.choice([None, _random_timestamp(rng)]),
            rng.choice(declared_schemas),
        )
        for position, request_id in enumerate(
            sorted(rng.sample(range(-(10**6), 10**15), 500))
        )
    ]


def _generate_write_rows(rng, request_ids):
    payloads = [_random_orders(rng) for _ in range(60)]
    return [(n, *order) for n in [*request_ids, 7] for order in rng.choice(payloads)]


def _generate_lake_tables(rng):
    rows = [
        ("hot", None),
        ("Hot", "hot"),
        ("", "hot"),
        ("a/b=c", "unlisted"),
        ("ﬁ", "ﬁ"),
    ]
    rows += [(f"chain-{n}", f"chain-{n + 1}" if n < 18 else "") for n in range(19)]
    rows += [(f"ring-{n}", f"ring-{(n + 1) % 11}") for n in range(11)]
    for n in range(40):
        rows.append((f"leaf-{n}", rng.choice([None, *(name for name, _ in rows)])))
    return rows


def _random_log_line(rng):
    path = f"part-{rng.randrange(25)}"
    txn = {
        "appId": rng.choice(["a", "a/b", "a/b/c", "q-0", "q-1", "", "5", 5, None]),
        "version": rng.choice([*range(-1, 9), "3", 3.0, True, None, 2**70]),
        "lastUpdated": rng.choice([1735689600000, "noon"]),
    }
    stats = [
        '{"numRecords":3}',
        '{"numRecords":"3"}',
        '{"numRecords":3} x',
        {"numRecords": 3},
    ]
    add = {
        "path": rng.choice([path] * 6 + [None, 5]),
        "dataChange": rng.choice([True] * 4 + [False, "true", None]),
        "stats": rng.choice([*stats, stats[0], '{"numRecords":', None]),
    }
    actions = [
        *[{"txn": txn}, {"add": add}] * 5,
        {"remove": {"path": path}},
        {"txn": txn, "add": add, "remove": {"path": path}},
        {"txn": rng.choice([[txn], "", 5, None, {}]), "add": add},
        {"commitInfo": {"txn": txn}, "TXN": txn},
    ]
    line = json.dumps(rng.choice(actions))
    edge_cases = [
        "",
        " \t",
        "\f",
        "7",
        f"[{line}]",
        line[:-1],
        line * 2,
        f"{line},{line}",
        f"{line}] x",
    ]
    edge_cases += [
        line.replace('"', "'"),
        f" {line}\t",
        line.replace('"txn"', '"\\u0074xn"'),
    ]
    return rng.choice(edge_cases) if rng.random() < 0.2 else line


def _generate_log_files(rng):
    rows = [("side-files-only", "_last_checkpoint", _START_TIME, "{")]
    rows.append(("far-ahead", f"{2**62:020d}.json", _START_TIME, ""))
    rows.append(("whole", f"{0:020d}.json", _START_TIME, '{"protocol": {}}\n'))
    for table in sorted(set(_TABLE_NAMES)):
        versions = [
            n for n in range(90 if table == "hot" else 12) if rng.random() < 0.9
        ]
        non_commit_files = [
            "1.json",
            f"{1:020d}.crc",
            f"{1:021d}.json",
            f"{99:020d}.json\n",
            "z.json",
        ]
        for name in [*(f"{n:020d}.json" for n in versions), *non_commit_files]:
            lines = [_random_log_line(rng) for _ in range(rng.randrange(7))]
            rows.append(
                (
                    table,
                    name,
                    _random_timestamp(rng),
                    rng.choice(["\n", "\r\n"]).join(lines),
                )
            )
    return rows


def _generate_data_files(rng):
    return [
        (
            table,
            name,
            _random_timestamp(rng),
            rng.randrange(99),
            _random_orders(rng) + [None] * (rng.random() < 0.2),
        )
        for table in [*sorted(set(_TABLE_NAMES)), "never-committed"]
        for name in ["5", *(f"part-{n}" for n in range(28))]
        if rng.random() < 0.85
    ]


def _generate_stream_runs(rng):
    lines = [
        "",
        "  stopped ",
        "Error: x",
        "Caused by: OSError: x",
        "ValueError : x",
        ".aError: x",
    ]
    lines += ["\t a.b.KeyError: x  ", " Größe²Error:", "x IOError: y", "_Error: \f"]
    rows = []
    for n in range(160):
        error = rng.choice(["\n", "\r\n", "\r"]).join(
            rng.choices(lines, k=rng.randrange(4))
        )
        rows.append(
            (
                f"{rng.choice('rRﬁ😀')}-{n}",
                f"q-{rng.choice([0, rng.randrange(60)])}",
                rng.choice(_TABLE_NAMES),
                _random_timestamp(rng),
                rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
                rng.choice([None, error]),
            )
        )
    return rows + rows[:20]


def _generate_checkpoint_files(rng):
    names = [
        f"{kind}/{n}"
        for kind in ("offsets", "commits")
        for n in ("0", "2", "007", "8", "10")
    ]
    names += [
        "metadata",
        "offsets/.9.crc",
        "offsets/99\n",
        "commits/" + "1" * 19,
        "x/offsets/50",
    ]
    return [
        (query_id, table, name, _random_timestamp(rng))
        for query_id, table in zip(
            ["q-0", "q-1", "a", "a/b", "a/b/c", "", "5", "x"], _TABLE_NAMES
        )
        for name in rng.sample(names, rng.randint(1, 5))
    ]


def _generate_events(rng):
    event_types = ["view", "View", "", None, "untyped", "a/b", "😀" * 100]
    timestamps = [None, datetime(2025, 3, 30, 2, 30, 0, 123456)]
    return [
        (
            n % 30,
            rng.choice(timestamps),
            n % 3 or None,
            rng.choice(event_types),
            _random_order(rng)[2],
            None,
        )
        for n in range(60)
    ]
