"""Sequential pure-Python reference implementations used to verify the set-based archive jobs."""

import codecs
import hashlib
import io
import json
import math
import zipfile
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cache
from itertools import takewhile

import numpy as np
import pyarrow.parquet as pq

from tests.support import to_tuples


@dataclass
class Member:
    name: str
    source: str
    payload: bytes | None
    records: list | None

    @property
    def good(self):
        return self.records is not None

    @property
    def rows(self):
        return [(*record, self.source) for record in self.records]

    @property
    def digest(self):
        return (
            None if self.payload is None else hashlib.sha256(self.payload).hexdigest()
        )


@dataclass
class Archive:
    delivery_id: int
    path: str
    entry_names: list | None
    members: list

    @property
    def readable(self):
        return self.entry_names is not None

    @property
    def good(self):
        return [member for member in self.members if member.good]

    @property
    def bad(self):
        return [member for member in self.members if not member.good]

    @property
    def leading(self):
        return list(takewhile(lambda member: member.good, self.members))

    @property
    def sound(self):
        return self.readable and not self.bad


def table(data_dir, name):
    return to_tuples(pq.read_table(f"{data_dir}/{name}.parquet"))


def parse_objects(payload):
    """Parse a payload as a JSON array of objects, or return None if it is not one."""
    encodings = {
        codecs.BOM_UTF8: "utf-8",
        b"\xff\xfe": "utf-16-le",
        b"\xfe\xff": "utf-16-be",
    }
    payload = payload or b""
    bom = next((bom for bom in encodings if payload.startswith(bom)), b"")
    try:
        value = json.loads(payload[len(bom) :].decode(encodings.get(bom, "utf-8")))
    except ValueError:
        return None
    is_object_array = isinstance(value, list) and all(
        isinstance(element, dict) for element in value
    )
    return value if is_object_array else None


def parse_records(payload):
    """Parse a payload into order records, or return None if it is invalid."""
    objects = parse_objects(payload)
    if objects is None:
        return None
    records = []
    for obj in objects:
        string_fields, amount = [obj.get("order_id"), obj.get("customer")], obj.get(
            "amount"
        )
        if any(
            value is not None and type(value) not in (str, int)
            for value in string_fields
        ):
            return None
        if amount is not None and type(amount) not in (int, float):
            return None
        string_fields = [
            None if value is None else str(value) for value in string_fields
        ]
        records.append((*string_fields, None if amount is None else float(amount)))
    return records


@cache
def archives(data_dir):
    """Return all archive deliveries in arrival order."""
    deliveries = sorted(table(data_dir, "landing_files"))
    return [
        _unpack(n, path, content)
        for n, path, *_, content in deliveries
        if path[-4:] == ".zip"
    ]


def _unpack(delivery_id, path, content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return Archive(delivery_id, path, None, [])
    members = []
    for name in sorted({name for name in archive.namelist() if not name.endswith("/")}):
        try:
            payload = archive.read(name)
        except (zipfile.BadZipFile, zlib.error):
            payload = None
        members.append(
            Member(
                name, f"{path.split('/')[-1]}/{name}", payload, parse_records(payload)
            )
        )
    return Archive(delivery_id, path, archive.namelist(), members)


def first_deliveries(data_dir):
    return list(
        {archive.path: archive for archive in reversed(archives(data_dir))}.values()
    )


def last_deliveries(data_dir):
    return list({archive.path: archive for archive in archives(data_dir)}.values())


def iter_attempts(data_dir):
    completed_paths = set()
    for archive in archives(data_dir):
        if archive.path not in completed_paths:
            yield archive
            if archive.sound:
                completed_paths.add(archive.path)


def writes(attempts, get_members=lambda archive: archive.leading):
    """Yield (archive, member, is_first), flagging the first write of each (path, member name)."""
    written_keys = set()
    for archive in attempts:
        for member in get_members(archive):
            yield archive, member, (archive.path, member.name) not in written_keys
            written_keys.add((archive.path, member.name))


def record_count(members):
    return sum(len(member.records) for member in members)


def _multiset(records):
    return Counter(
        (
            order_id,
            customer,
            "NaN" if amount is not None and math.isnan(amount) else amount,
        )
        for order_id, customer, amount in records
    )


def zip_ingest_exactly_once(data_dir):
    return [
        row
        for _, member, is_first in writes(iter_attempts(data_dir))
        if is_first
        for row in member.rows
    ]


def zip_ingest_plain_append(data_dir):
    return [
        row for _, member, _ in writes(iter_attempts(data_dir)) for row in member.rows
    ]


def zip_ingest_atomic_archives(data_dir):
    valid_archives = [archive for archive in iter_attempts(data_dir) if archive.sound]
    return [
        row
        for archive in valid_archives
        for member in archive.members
        for row in member.rows
    ]


def zip_ingest_write_outcomes(data_dir):
    return [
        (
            a.delivery_id,
            m.name,
            m.source,
            len(m.records),
            "appended" if is_first else "skipped",
        )
        for a, m, is_first in writes(iter_attempts(data_dir))
    ]


def zip_ingest_writer_identities(data_dir):
    return [
        (a.path, m.name, f"zip-ingest/{a.path}/{m.name}", len(m.records), 0)
        for a, m, is_first in writes(iter_attempts(data_dir))
        if is_first
    ]


def zip_ingest_quarantine(data_dir):
    for a, m, is_first in writes(archives(data_dir), lambda archive: archive.good):
        outcome, row_count = (
            ("appended", len(m.records)) if is_first else ("skipped", 0)
        )
        yield a.delivery_id, m.name, outcome, None, row_count
    for archive in archives(data_dir):
        if not archive.readable:
            yield archive.delivery_id, None, "quarantined", "unreadable_archive", 0
        for member in archive.bad:
            reason = "damaged" if member.payload is None else "invalid_document"
            yield archive.delivery_id, member.name, "quarantined", reason, 0


def zip_ingest_duplicate_check(data_dir):
    def count_occurrences(rows):
        return Counter((*_multiset([row[:3]]).popitem()[0], row[3]) for row in rows)

    exactly_once_counts = count_occurrences(zip_ingest_exactly_once(data_dir))
    for row, count in count_occurrences(zip_ingest_plain_append(data_dir)).items():
        if count > 1:
            amount = math.nan if row[2] == "NaN" else row[2]
            yield row[0], row[1], amount, row[3], count, exactly_once_counts[row]


def _latest_valid_members(data_dir):
    return {(a.path, m.name): (a, m) for a in archives(data_dir) for m in a.good}


def zip_ingest_apply_corrections(data_dir):
    return [
        (*row, a.delivery_id)
        for a, m in _latest_valid_members(data_dir).values()
        for row in m.rows
    ]


def zip_ingest_checkpoint_loss(data_dir):
    first_archives = first_deliveries(data_dir)
    first_ids = {archive.delivery_id for archive in first_archives}
    for archive, member, is_first in writes(first_archives + last_deliveries(data_dir)):
        if is_first:
            yield from (
                (*row, 1 if archive.delivery_id in first_ids else 2)
                for row in member.rows
            )


def zip_ingest_failed_batch_state(data_dir):
    failed_folders = set()
    for archive in sorted(first_deliveries(data_dir), key=lambda archive: archive.path):
        folder = archive.path.rpartition("/")[0]
        if folder not in failed_folders:
            yield from (
                (folder, *row) for member in archive.leading for row in member.rows
            )
        if not archive.sound:
            failed_folders.add(folder)


def zip_backfill_existing_table(data_dir):
    stored_sources = {row[3] for row in table(data_dir, "stored_orders")}
    members = [
        member for archive in last_deliveries(data_dir) for member in archive.good
    ]
    return [
        row
        for member in members
        if member.source not in stored_sources
        for row in member.rows
    ]


def zip_member_unpack(data_dir):
    for archive in archives(data_dir):
        for position, m in enumerate(archive.members, start=1):
            size = None if m.payload is None else len(m.payload)
            yield archive.delivery_id, m.name, position, m.source, size, m.digest


def archive_preflight_check(data_dir):
    for a in archives(data_dir):
        if not a.readable:
            yield a.delivery_id, False, *[None] * 6, False
            continue
        folder_count = sum(name.endswith("/") for name in a.entry_names)
        duplicate_count = len(a.entry_names) - folder_count - len(a.members)
        counts = folder_count, duplicate_count, len(a.good), len(a.bad)
        first_invalid_name = a.bad[0].name if a.bad else None
        yield a.delivery_id, True, *counts, first_invalid_name, record_count(
            a.good
        ), a.sound


def zip_ingest_delivery_status(data_dir):
    outcomes, attempt_counts = {}, Counter()
    for a in iter_attempts(data_dir):
        attempt_counts[a.path] += 1
        status = "completed" if a.sound else "failed"
        failed_member = a.bad and a.bad[0].name
        outcomes[a.delivery_id] = (
            status,
            attempt_counts[a.path],
            failed_member or None,
            len(a.leading),
        )
    for delivery_id, path, *_ in table(data_dir, "landing_files"):
        default_outcome = (
            "ignored" if path.endswith(".zip") else "filtered",
            None,
            None,
            0,
        )
        yield delivery_id, path, *outcomes.get(delivery_id, default_outcome)


def stuck_archive_report(data_dir):
    attempts_by_path = defaultdict(list)
    for archive in iter_attempts(data_dir):
        attempts_by_path[archive.path].append(archive)
    for path, (*previous, latest) in attempts_by_path.items():
        summary = path, len(previous) + 1, latest.delivery_id
        if not latest.readable:
            yield *summary, None, "unreadable_archive", None, None
        elif latest.bad:
            reason = "damaged" if latest.bad[0].payload is None else "invalid_document"
            blocked_count = len(latest.good) - len(latest.leading)
            yield *summary, latest.bad[0].name, reason, len(latest.bad), blocked_count


def resent_member_report(data_dir):
    occurrences_by_payload = defaultdict(list)
    for archive in archives(data_dir):
        for member in archive.good:
            occurrences_by_payload[member.payload].append((archive, member))
    for occurrences in occurrences_by_payload.values():
        (archive, member), location_count = occurrences[0], len(
            {(a.path, m.name) for a, m in occurrences}
        )
        if (row_count := len(member.records)) and location_count > 1:
            yield member.digest, location_count, archive.delivery_id, row_count, row_count * (
                location_count - 1
            )


def lost_correction_report(data_dir):
    latest_members = _latest_valid_members(data_dir)
    for archive, member, is_first in writes(iter_attempts(data_dir)):
        latest_archive, latest_member = latest_members[archive.path, member.name]
        ingested = _multiset(member.records)
        latest = _multiset(latest_member.records)
        if is_first and ingested != latest:
            ids = archive.delivery_id, latest_archive.delivery_id
            yield archive.path, member.name, *ids, (latest - ingested).total(), (
                ingested - latest
            ).total()


def landing_table_reconciliation(data_dir):
    expected_by_source = defaultdict(list)
    stored_by_source = defaultdict(list)
    for archive in last_deliveries(data_dir):
        for member in archive.good:
            expected_by_source[member.source] += member.records
    for *order, source in table(data_dir, "stored_orders"):
        stored_by_source[source].append(order)
    for source, records in expected_by_source.items():
        expected = _multiset(records)
        actual = _multiset(stored_by_source[source])
        yield source, expected.total(), actual.total(), (expected - actual).total(), (
            actual - expected
        ).total()


def json_record_parse(data_dir):
    for document_id, file_name, payload in table(data_dir, "order_documents"):
        for position, record in enumerate(parse_records(payload) or [], start=1):
            yield document_id, position, file_name, *record


def json_field_drift(data_dir):
    json_types = {
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    occurrences = defaultdict(list)
    for document_id, _, payload in table(data_dir, "order_documents"):
        for obj in parse_objects(payload) or []:
            for key, value in obj.items():
                occurrences[key, json_types.get(type(value), "number")].append(
                    document_id
                )
    for (key, json_type), ids in occurrences.items():
        is_declared = key in ("order_id", "customer", "amount")
        yield key, json_type, len(ids), len(set(ids)), min(ids), is_declared


def _detailed_fields(record):
    def parse_field(value, *types, convert=lambda value: value):
        if value is not None and type(value) not in types:
            raise TypeError
        return None if value is None else convert(value)

    tags = parse_field(record.get("tags"), list)
    shipping = parse_field(record.get("shipping"), dict) or {}
    return (
        parse_field(record.get("gift"), bool),
        parse_field(
            record.get("discount"),
            int,
            float,
            convert=lambda number: float(np.float32(number)),
        ),
        tags and [parse_field(tag, str, int, convert=str) for tag in tags],
        parse_field(shipping.get("amount"), int, float, convert=float),
        parse_field(
            shipping.get("zone"), int, convert=lambda number: int(np.int32(number))
        ),
    )


def declared_schema_ingest(data_dir):
    ingested_files, rows = set(), []
    for document_id, file_name, payload in sorted(table(data_dir, "order_documents")):
        if file_name in ingested_files or (records := parse_records(payload)) is None:
            continue
        try:
            details = [_detailed_fields(obj) for obj in parse_objects(payload)]
        except (TypeError, OverflowError):
            continue
        ingested_files.add(file_name)
        rows += [
            (document_id, i + 1, *records[i], *details[i]) for i in range(len(records))
        ]
    return rows
