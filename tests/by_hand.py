"""Unoptimized, row-by-row Python reference implementations of the business rules, used to verify the Spark jobs."""

import csv
import hashlib
import html
import io
import json
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterable
from datetime import date, timedelta
from itertools import groupby

import pyarrow.parquet as pq

from funnelmart.queries.defaults import SETTINGS
from funnelmart.schemas import BUSINESS_FIELDS, INVOICE_FIELDS


def read(data_dir: str, table: str) -> list[dict]:
    """Read a raw table, sorted by its first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def phone(text: str | None) -> str | None:
    digits = "".join(
        c for c in (text or "").partition(".")[0] if c in "0123456789"
    ).removeprefix("00")
    national_number = {
        11: digits[2:] if digits.startswith("84") else None,
        9: digits,
    }.get(len(digits))
    for number in ("0" + national_number if national_number else "", digits):
        if (
            len(number) == 10
            and number[:2] in ("02", "03", "05", "07", "08", "09")
            or (len(number), number[:2]) == (11, "02")
        ):
            return number
    return "+" + digits if len(digits) in range(10, 16) else None


def day(text: str | None) -> date | None:
    date_text = re.split("[ T]", (text or "").strip())[0]
    parts = re.split("[/.-]", date_text)
    if len(parts) != 3 or not all(part.isascii() and part.isdigit() for part in parts):
        return None
    if len(parts[0]) == 4 and date_text.count("-") == 2:
        parts.reverse()
    if len(parts[0]) > 2 or len(parts[1]) > 2 or len(parts[2]) not in (2, 4):
        return None
    try:
        return date(
            int(parts[2]) + (2000 if len(parts[2]) == 2 else 0),
            int(parts[1]),
            int(parts[0]),
        )
    except ValueError:
        return None


def amount(text: str | None) -> int | None:
    cleaned = (text or "").replace(".", "").replace(",", "").strip()
    return (
        int(cleaned)
        if re.fullmatch("[+-]?[0-9]+", cleaned) and -(2**63) <= int(cleaned) < 2**63
        else None
    )


def checksum(row: dict) -> str:
    row_json = json.dumps(
        {name: row.get(name) or "" for name in BUSINESS_FIELDS},
        ensure_ascii=False,
        separators=(",", ":"),
    )
    return hashlib.md5(row_json.encode()).hexdigest()


def components(edges: Iterable[tuple]) -> list[set]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    connected_components = []
    unvisited = set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - component
        ):
            component = component | frontier
        unvisited -= component
        connected_components.append(component)
    return connected_components


def read_file_records(file: dict) -> list[list[str]] | None:
    """Return the records of a sample export file, or ``None`` if it is unreadable."""
    if file["file_name"].lower().endswith(".csv"):
        return list(
            csv.reader(io.StringIO(file["content"].decode("utf-8-sig"), newline=""))
        )
    try:
        workbook = zipfile.ZipFile(io.BytesIO(file["content"]))
    except zipfile.BadZipFile:
        return None
    xml = {
        name.removeprefix("xl/"): workbook.read(name).decode()
        for name in workbook.namelist()
    }
    relationship_id = re.search('r:id="(.*?)"', xml["workbook.xml"])[1]
    sheet_path = re.search(
        f'Id="{relationship_id}"[^>]*Target="(.*?)"', xml["_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", xml.get("sharedStrings.xml", ""), re.S
    )
    cells = {}
    for letter, row, attributes, cell_xml in re.findall(
        r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', xml[sheet_path], re.S
    ):
        cell_xml = (
            shared_strings[int(re.sub("<.*?>", "", cell_xml))]
            if 't="s"' in attributes
            else cell_xml
        )
        if value := html.unescape(re.sub("<.*?>", "", cell_xml)):
            cells[int(row) - 1, ord(letter) - ord("A")] = value
    num_rows, num_columns = (
        max(position[axis] for position in cells) + 1 if cells else 0 for axis in (0, 1)
    )
    return [
        [cells.get((row, column), "") for column in range(num_columns)]
        for row in range(num_rows)
    ]


def load_invoices(
    files: list[dict], stored_rows: list[dict]
) -> tuple[list[dict], list[dict]]:
    """Return a log entry for each point-of-sale export, and the appended invoice lines."""
    seen_keys = {
        (row["invoice_id"].strip(), (row["sku"] or "").strip()) for row in stored_rows
    }
    log, appended, accepted_contents = [], [], set()
    for file in (file for file in files if file["folder"] == "invoices"):
        is_csv = file["file_name"].lower().endswith(".csv")
        header, *records = (is_csv and read_file_records(file)) or [[]]
        header = [name.strip() for name in header]
        missing_columns = ",".join(
            name for name in INVOICE_FIELDS if name not in header
        )
        lines = [
            row
            for row in (dict(zip(header, record)) for record in records)
            if row.get("invoice_id", "").strip()
        ]
        days = sorted(filter(None, (day(row.get("time_raw")) for row in lines)))
        rejection_checks = {
            "skipped": file["file_name"].startswith("~"),
            "not_csv": not is_csv,
            "duplicate": file["content"] in accepted_contents,
            "empty": not records,
            "missing_columns": missing_columns,
            "no_invoice_ids": not lines,
            "no_dates": not days,
        }
        status = next(
            (reason for reason, failed in rejection_checks.items() if failed),
            "accepted",
        )
        entry = file | {
            "verdict": status,
            "content_md5": hashlib.md5(file["content"]).hexdigest(),
        }
        entry["missing"] = missing_columns if status == "missing_columns" else None
        if status == "accepted":
            accepted_contents.add(file["content"])
            count_before = len(appended)
            for row in lines:
                row |= {
                    "invoice_id": row["invoice_id"].strip(),
                    "sku": row["sku"].strip(),
                }
                if (row["invoice_id"], row["sku"]) not in seen_keys:
                    seen_keys.add((row["invoice_id"], row["sku"]))
                    appended.append(
                        row
                        | {
                            "file_id": file["file_id"],
                            "loaded_on": file["dropped_at"].date(),
                        }
                    )
            added_count = len(appended) - count_before
            entry |= {
                "rows_read": len(lines),
                "rows_added": added_count,
                "rows_skipped": len(lines) - added_count,
            }
            entry |= {"first_day": days[0], "last_day": days[-1], "lines": lines}
        log.append(entry)
    return log, appended


def file_warnings(entry: dict, monthly_counts: dict[str, int]) -> tuple:
    """Return the warnings for one accepted :func:`load_invoices` log entry, given the invoice count per month."""
    days = {day(row["time_raw"]) for row in entry["lines"]} - {None}
    date_range = [
        min(days) + timedelta(offset)
        for offset in range((max(days) - min(days)).days + 1)
    ]
    gap_lengths = [
        len(list(run))
        for is_gap, run in groupby(
            date_range, lambda d: d not in days and d not in SETTINGS.holidays
        )
        if is_gap
    ]
    last_month = str(max(days))[:7]
    recent_counts = [
        monthly_counts[month] for month in sorted(monthly_counts) if month < last_month
    ][-3:]
    invoice_ids = {
        row["invoice_id"]
        for row in entry["lines"]
        if str(day(row["time_raw"]))[:7] == last_month
    }
    age_days = (entry["dropped_at"].date() - max(days)).days
    missing_months = ",".join(
        sorted({str(d)[:7] for d in date_range} - {str(d)[:7] for d in days})
    )
    is_low_volume = len(recent_counts) == 3 and 6 * len(invoice_ids) < sum(
        recent_counts
    )
    return (
        entry["file_id"],
        age_days,
        age_days > 8,
        missing_months,
        sum(n for n in gap_lengths if n >= 3),
        is_low_volume,
    )


def reconcile(log: list[dict], stored_rows: list[dict]) -> Iterable[tuple]:
    """Reconcile the latest export of each invoice in the :func:`load_invoices` log against the stored lines."""
    latest_exports = {}
    stored_lines = defaultdict(list)
    for entry in log:
        for row in entry.get("lines", ()):
            if latest_exports.get(row["invoice_id"], [None])[0] != entry["file_id"]:
                latest_exports[row["invoice_id"]] = [entry["file_id"]]
            latest_exports[row["invoice_id"]].append(row)
    for row in stored_rows:
        stored_lines[row["invoice_id"].strip()].append(row)
    for invoice_id, (file_id, *exported_lines) in latest_exports.items():
        sides = (exported_lines, stored_lines[invoice_id])
        days = [day(lines[0]["time_raw"]) if lines else None for lines in sides]
        totals = [
            amount(lines[0]["total_raw"]) or 0 if lines else None for lines in sides
        ]
        exported_skus, stored_skus = (
            {(row["sku"] or "").strip() for row in lines} for lines in sides
        )
        mismatch_checks = {
            "missing": not stored_skus,
            "total_differs": totals[0] != totals[1],
            "day_differs": days[0] != days[1],
            "lines_differ": exported_skus != stored_skus,
        }
        status = next(filter(mismatch_checks.get, mismatch_checks), "same")
        difference = totals[0] - (totals[1] or 0)
        yield invoice_id, file_id, status, *days, *totals, difference, len(
            exported_skus - stored_skus
        ), len(stored_skus - exported_skus)


def load_contacts(
    files: list[dict], stored_rows: list[dict]
) -> tuple[list[tuple], list[tuple]]:
    """Return a log entry for each chat-tool export, and the appended contacts."""
    seen_phones = {phone(row["phone_raw"]) for row in stored_rows} | {None}
    log, appended = [], []
    for file in (file for file in files if file["folder"] == "contacts"):
        records = read_file_records(file)
        rows = [
            dict(zip(map(str.strip, records[0]), record))
            for record in (records or [])[1:]
        ]
        rejection_checks = {
            "skipped": file["file_name"].startswith("~"),
            "unreadable": records is None,
            "empty": not rows,
            "missing_columns": rows and "Phone" not in rows[0],
        }
        if status := next(
            (reason for reason, failed in rejection_checks.items() if failed), None
        ):
            log.append((file["file_id"], status, None, None, None))
            continue
        count_before = len(appended)
        for row in rows:
            if (phone_number := phone(row["Phone"])) not in seen_phones:
                seen_phones.add(phone_number)
                details = (row.get(name, "") for name in ("Customer", "Page", "Date"))
                appended.append(
                    (phone_number, *details, file["file_id"], file["dropped_at"].date())
                )
        invalid_phone_count = sum(phone(row["Phone"]) is None for row in rows)
        log.append(
            (
                file["file_id"],
                "accepted",
                len(rows),
                invalid_phone_count,
                len(appended) - count_before,
            )
        )
    return log, appended
