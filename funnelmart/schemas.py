"""Raw table schemas: column types, required columns and spreadsheet header mappings.

``row_seq`` is a row's position in its source. It is unique and determines which row is "first" or "latest".
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

BUSINESS_FIELDS = (
    "date_raw",
    "name",
    "phone_raw",
    "no_phone_reason",
    "message_type",
    "group_raw",
    "chat_page",
    "source",
    "ad_id",
    "interest",
    "contact_status",
    "process_status",
    "seller",
    "customer_info",
    "appt_time",
    "appt_date_raw",
    "notes",
)

# The Vietnamese headers of the lead sheet, covering both the current and legacy layouts.
LEAD_HEADERS = {
    "NGÀY": "date_raw",
    "TÊN KHÁCH HÀNG": "name",
    "SỐ ĐT": "phone_raw",
    "LÝ DO CHƯA CÓ SĐT": "no_phone_reason",
    "LOẠI TIN NHẮN": "message_type",
    "NHÓM SP": "group_raw",
    "CHATPAGE": "chat_page",
    "NGUỒN": "source",
    "BÀI QC": "ad_id",
    "QUAN TÂM": "interest",
    "TÌNH TRẠNG": "contact_status",
    "TRẠNG THÁI": "process_status",
    "TƯ VẤN - SALE": "seller",
    "THÔNG TIN KHÁCH": "customer_info",
    "GIỜ HẸN": "appt_time",
    "NGÀY HẸN": "appt_date_raw",
    "GHI CHÚ": "notes",
    "_LEAD_ID": "lead_id",
    "_REVISION": "revision",
    "_BATCH_ID": "batch_id",
    "_SUBMITTED_AT": "submitted_at",
    "_SOURCE_SALE_ID": "seller_id",
    "Cột 1": "marker",
    "GHI CHÚ CHI TIẾT": "detail_note",
    "CHỐT/RỚT/HỦY LỊCH": "outcome",
    "DỊCH VỤ/KHÓA HỌC MUA": "purchased",
    "TÊN CHUYÊN GIA\nTƯ VẤN": "specialist",
    "LÝ DO KHÔNG CHỐT SALE": "loss_reason",
    "DOANH THU": "revenue_raw",
}

# The Vietnamese headers of a point-of-sale (POS) export.
INVOICE_HEADERS = {
    "Mã hóa đơn": "invoice_id",
    "Thời gian": "time_raw",
    "Mã khách hàng": "customer_code",
    "Tên khách hàng": "customer_name",
    "Điện thoại": "phone_raw",
    "Người bán": "seller",
    "Khách cần trả": "total_raw",
    "Mã hàng": "sku",
    "Tên hàng": "item_name",
    "Số lượng": "quantity",
}
INVOICE_FIELDS = tuple(INVOICE_HEADERS.values())

# The Vietnamese headers of the ad spend sheet.
COST_HEADERS = {
    "tháng": "month",
    "kênh": "channel",
    "mã bài QC": "ad_id",
    "chi phí": "cost",
}

# The legacy lead export has three columns under a single status header: unused data, the process status and the seller.
LEGACY_STATUS_COLUMNS = ("status_1", "status_2", "status_3")
LEGACY_COLUMN_RENAMES = {"status_2": "process_status", "status_3": "seller"}
LEGACY_NOTE_COLUMNS = ("detail_note", "outcome", "purchased", "specialist")
LEGACY_DROPPED_COLUMNS = ("marker", "status_1", "loss_reason", "revenue_raw")
LEGACY_RETAINED_COLUMNS = tuple(
    f
    for f in BUSINESS_FIELDS
    if f not in ("no_phone_reason", "notes", *LEGACY_COLUMN_RENAMES.values())
)


class MissingColumnsError(ValueError):
    """Raised when a source lacks required columns. Failing fast avoids publishing metrics computed from nulls."""

    def __init__(self, missing: Mapping[str, list[str]]):
        self.missing = dict(missing)
        super().__init__(
            "; ".join(
                f"{table} lacks {', '.join(columns)}"
                for table, columns in missing.items()
            )
        )


@dataclass(frozen=True)
class Table:
    """A raw table definition. Columns that are not ``required`` are read as null when a source lacks them."""

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...]
    headers: Mapping[str, str] = field(default_factory=dict)
    may_be_absent: bool = False

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def _build_column_types(*text: str, **typed: str) -> dict[str, str]:
    return {"row_seq": "bigint", **dict.fromkeys(text, "string"), **typed}


LEADS = Table(
    "leads",
    _build_column_types(
        *BUSINESS_FIELDS,
        "lead_id",
        revision="int",
        batch_id="string",
        submitted_at="timestamp_ntz",
        seller_id="string",
    ),
    required=(
        "date_raw",
        "name",
        "phone_raw",
        "message_type",
        "group_raw",
        "chat_page",
        "source",
        "interest",
        "contact_status",
        "appt_date_raw",
    ),
    headers=LEAD_HEADERS,
)
LEGACY_LEADS = Table(
    "legacy_leads",
    _build_column_types(
        *LEGACY_RETAINED_COLUMNS,
        *LEGACY_COLUMN_RENAMES,
        *LEGACY_NOTE_COLUMNS,
        *LEGACY_DROPPED_COLUMNS,
    ),
    required=(*LEGACY_RETAINED_COLUMNS, *LEGACY_COLUMN_RENAMES, *LEGACY_NOTE_COLUMNS),
    headers=LEAD_HEADERS,
)
APPOINTMENTS = Table(
    "appointments",
    _build_column_types("phone_raw", "appt_date_raw"),
    required=("phone_raw", "appt_date_raw"),
    headers=LEAD_HEADERS,
    may_be_absent=True,
)
INVOICE_LINES = Table(
    "invoice_lines",
    _build_column_types(*INVOICE_FIELDS, loaded_on="date"),
    required=(
        "invoice_id",
        "time_raw",
        "customer_code",
        "phone_raw",
        "total_raw",
        "sku",
        "item_name",
    ),
    headers=INVOICE_HEADERS,
)
AD_COSTS = Table(
    "ad_costs",
    _build_column_types("month", "channel", "ad_id", "cost"),
    required=("month", "channel", "cost"),
    headers=COST_HEADERS,
    may_be_absent=True,
)
CONTACTS = Table(
    "contacts",
    _build_column_types("phone_raw", "name", "page", "contact_date", loaded_on="date"),
    required=(),
    may_be_absent=True,
)
SUBMISSIONS = Table(
    "submissions",
    {
        **LEADS.columns,
        "status": "string",
        "error": "string",
        "close_action": "boolean",
        "synced_revision": "int",
        "base_checksum": "string",
        "duplicate_reason": "string",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "imported_at": "timestamp_ntz",
    },
    required=(
        *LEADS.required,
        "lead_id",
        "seller_id",
        "status",
        "revision",
        "created_at",
        "updated_at",
    ),
    headers=LEAD_HEADERS,
)
LEAD_EVENTS = Table(
    "lead_events",
    {
        "event_id": "bigint",
        "lead_id": "string",
        "seller_id": "string",
        "event_at": "timestamp_ntz",
        "event_type": "string",
    },
    required=("event_id", "lead_id", "event_at", "event_type"),
)
EXPORT_FILES = Table(
    "export_files",
    {
        "file_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "dropped_at": "timestamp_ntz",
        "content": "binary",
    },
    required=("file_id", "folder", "file_name", "dropped_at", "content"),
)
SELLERS = Table(
    "sellers",
    _build_column_types(
        "seller_id", "name", "active", last_sync="timestamp_ntz", last_error="string"
    ),
    required=("seller_id", "name", "active"),
)
VALUE_CATALOG = Table(
    "value_catalog", _build_column_types("field", "value"), required=("field", "value")
)
SOURCE_ALIASES = Table(
    "source_aliases",
    _build_column_types("alias", "canonical"),
    required=("alias", "canonical"),
    may_be_absent=True,
)
CELL_EDITS = Table(
    "cell_edits",
    {"lead_row": "bigint", "field": "string", "value": "string"},
    required=("lead_row", "field", "value"),
)
RULE_VERSIONS = Table(
    "rule_versions",
    _build_column_types(
        "kind",
        "label",
        version="int",
        keywords="array<string>",
        valid_from="date",
        valid_to="date",
    ),
    required=("version", "kind", "keywords", "label"),
    may_be_absent=True,
)

# Metadata columns that a store adds to the source columns. They are ignored when checking whether a row is empty.
STORE_METADATA_COLUMNS = ("row_seq", "origin_seq", "appended_seq")
