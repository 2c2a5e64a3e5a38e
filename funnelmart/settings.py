"""Business settings that can be changed without modifying a job: dates, keyword rules and thresholds."""

from collections.abc import Mapping
from dataclasses import dataclass, field, is_dataclass, replace
from datetime import date, datetime
from decimal import Decimal
from typing import Any, get_args, get_origin, get_type_hints

from funnelmart.schemas import INVOICE_HEADERS


@dataclass(frozen=True)
class KeywordRule:
    """Assigns ``label`` to text containing every ``all_of`` keyword and at least one ``any_of`` keyword, if given."""

    label: str
    any_of: tuple[str, ...] = ()
    all_of: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.any_of and not self.all_of:
            raise ValueError(f"the rule for {self.label!r} has no keywords")


@dataclass(frozen=True)
class Rules:
    """Rules for classifying free text into channels, product categories, product groups and entry offers."""

    # Matched against a lead's inbox or source. INSTGRAM is a common typo.
    channels: tuple[KeywordRule, ...] = (
        KeywordRule("Tiktok", ("TIKTOK",)),
        KeywordRule("Facebook", ("FANPAGE", "FACEBOOK")),
        KeywordRule("Instagram", ("INSTGRAM", "INSTAGRAM")),
        KeywordRule("Hotline/Zalo", ("HOTLINE", "ZALO")),
        KeywordRule("returning", ("KHÁCH CŨ", "DATA CŨ", "FILE CŨ")),
        KeywordRule("referral", ("GIỚI THIỆU",)),
    )
    # Matched against the purchased item or the lead's inquiry.
    products: tuple[KeywordRule, ...] = (
        KeywordRule("laser_removal", ("XOÁ", "XÓA")),
        KeywordRule("brows", ("MÀY", "TẠO SỢI", "ĐIÊU KHẮC")),
        KeywordRule("lips", ("MÔI",)),
        KeywordRule("scar_treatment", ("CO2", "BÓC TÁCH")),
        KeywordRule("eyelids", ("MÍ", "EYELINER")),
        KeywordRule("course", all_of=("PLASMA", "KHÓA")),
    )
    # Matches training items; all other items are services.
    product_groups: tuple[KeywordRule, ...] = (
        KeywordRule("ĐÀO TẠO", ("KHÓA HỌC", "ĐÀO TẠO", "PLASMA ONLINE")),
    )
    default_product_group: str = "DỊCH VỤ"
    # Introductory items sold to acquire new customers.
    entry_offers: tuple[str, ...] = ("GÓI TIẾT KIỆM", "XÓA LẦN 01", "CO2 FRACTIONAL")


@dataclass(frozen=True)
class RuleVersion:
    """An incremental change to the previous rules, with its effective date.

    New channel rules are appended and new product rules are prepended. Once a version has set ``correct_sources``,
    source spellings are normalized with the alias table before classification.
    """

    name: str
    effective_from: date
    correct_sources: bool = False
    new_channels: tuple[KeywordRule, ...] = ()
    new_products: tuple[KeywordRule, ...] = ()
    new_offers: tuple[str, ...] = ()
    ended_offers: tuple[str, ...] = ()

    def amend(self, rules: Rules) -> Rules:
        """Return a copy of ``rules`` with this version's changes applied."""
        return replace(
            rules,
            channels=(*rules.channels, *self.new_channels),
            products=(*self.new_products, *rules.products),
            entry_offers=(
                *(item for item in rules.entry_offers if item not in self.ended_offers),
                *self.new_offers,
            ),
        )


@dataclass(frozen=True)
class Outlook:
    """Cutoff dates that split the data into training and evaluation periods.

    The one-month gap between training and scoring lets the last training leads complete their 30-day outcome window.
    Likewise, only leads before ``judge_before`` have a complete window, so only they can be used to evaluate scores.
    """

    train_before: date = date(2026, 9, 1)
    score_from: date = date(2026, 10, 1)
    judge_before: date = date(2026, 12, 1)
    forecast_from: date = date(2026, 12, 1)


@dataclass(frozen=True)
class Limits:
    """Thresholds for data quality checks, file warnings and alerts."""

    invoice_age_days: int = 3
    export_age_days: int = 8
    heartbeat_hours: int = 26
    revenue_drift_pct: float = 1.0
    reversed_bookings_pct: float = 5.0
    known_sources_pct: float = 98.0
    swap_min_leads: int = 5
    swap_min_months: int = 2
    empty_run_days: int = 3
    volume_months: int = 3
    volume_drop_pct: float = 50.0
    small_sample: int = 20


@dataclass(frozen=True)
class Settings:
    """Settings for a single run. ``as_of`` is the run's local wall-clock time; jobs never read the system clock."""

    as_of: datetime
    window_start: date = date(2026, 1, 1)
    history_start: date = date(2025, 11, 1)
    blank_lead_date: date = date(2026, 1, 1)
    earliest_valid_date: date = date(2025, 1, 1)
    latest_valid_date: date = date(2027, 12, 31)
    known_gaps: tuple[str, ...] = ("2025-12",)
    holidays: tuple[date, ...] = (
        date(2026, 2, 17),
        date(2026, 2, 18),
        date(2026, 2, 19),
        date(2026, 2, 20),
    )
    rules: Rules = Rules()
    # Proposed rules for restating history: correct sources; then add flyers, signs, creams, masks and end the CO2 offer.
    rule_versions: tuple[RuleVersion, ...] = (
        RuleVersion("corrected_sources", date(2026, 5, 1), correct_sources=True),
        RuleVersion(
            "offline_and_retail",
            date(2026, 9, 1),
            new_channels=(KeywordRule("offline", ("TỜ RƠI", "BIỂN HIỆU")),),
            new_products=(KeywordRule("retail", ("KEM DƯỠNG", "MẶT NẠ")),),
            ended_offers=("CO2 FRACTIONAL",),
        ),
    )
    limits: Limits = Limits()
    outlook: Outlook = Outlook()
    # Day of the month on which the previous month is signed off.
    sign_off_day: int = 5
    # Statuses that indicate an appointment exists: booked, served, rescheduled.
    booked_statuses: tuple[str, ...] = ("ĐẶT HẸN", "ĐÃ LÀM DV", "DỜI LỊCH")
    # Options offered in both status columns after a catalog rebuild.
    status_values: tuple[str, ...] = (
        "Nhắn Qua Zalo",
        "CẦN GỌI LẠI",
        "KHÁCH CHỈ NT",
        "CHỜ TRẢ LỜI",
        "KHÔNG TƯƠNG TÁC",
        "BẤM QC TỰ ĐỘNG",
        "GẤP",
        "Ứng tuyển",
        "ĐẶT HẸN",
        "ĐÃ LÀM DV",
        "DỜI LỊCH",
    )
    # Sellers that are always on the roster: front desk and customer care.
    default_sellers: tuple[str, ...] = ("Lễ Tân", "CSKH")
    # Maps alternative headers in point-of-sale (POS) exports to store columns.
    invoice_header_aliases: Mapping[str, str] = field(
        default_factory=INVOICE_HEADERS.copy
    )
    # Maps each contact store column to its header in the chat tool's export.
    contact_headers: Mapping[str, str] = field(
        default_factory=lambda: {
            "phone_raw": "Phone",
            "name": "Customer",
            "page": "Page",
            "contact_date": "Date",
        }
    )
    # What-if budgets: the assumed cost per lead for each paid channel, and each scenario's multiplier.
    assumed_cost_per_lead: Mapping[str, int] = field(
        default_factory=lambda: {
            "Facebook": 70_000,
            "Tiktok": 55_000,
            "Instagram": 90_000,
        }
    )
    spend_scenarios: Mapping[str, Decimal] = field(
        default_factory=lambda: {
            "baseline": Decimal("1"),
            "efficiency": Decimal("0.85"),
            "growth": Decimal("1.25"),
        }
    )

    @property
    def today(self) -> date:
        return self.as_of.date()

    @property
    def open_month(self) -> date:
        """The first day of the current month. Revenue before this date is closed and should no longer change."""
        return self.today.replace(day=1)

    @property
    def sign_off_days(self) -> list[date]:
        """The twelve most recent monthly sign-off dates."""
        latest = (
            12 * self.today.year
            + self.today.month
            - 1
            - (self.today.day < self.sign_off_day)
        )
        return [
            date(month // 12, month % 12 + 1, self.sign_off_day)
            for month in range(latest - 11, latest + 1)
        ]

    @classmethod
    def from_json(cls, values: Mapping[str, Any]) -> "Settings":
        """Build settings from parsed JSON, with dates as ISO strings. Omitted fields keep their defaults."""
        return from_json(cls, values)


def from_json(target_type: Any, value: Any) -> Any:
    """Recursively deserialize parsed JSON into ``target_type``, such as a settings dataclass or a tuple of them."""
    if is_dataclass(target_type):
        hints = get_type_hints(target_type)
        if unknown_fields := sorted(value.keys() - hints.keys()):
            raise ValueError(
                f"{target_type.__name__} has no field {', '.join(unknown_fields)}"
            )
        return target_type(
            **{name: from_json(hints[name], item) for name, item in value.items()}
        )
    if get_origin(target_type) is tuple:
        if not isinstance(value, list):
            raise ValueError(f"expected a list, got {value!r}")
        return tuple(from_json(get_args(target_type)[0], item) for item in value)
    if get_origin(target_type) is Mapping:
        return {
            name: from_json(get_args(target_type)[1], item)
            for name, item in value.items()
        }
    if target_type in (date, datetime):
        return target_type.fromisoformat(value)
    return Decimal(str(value)) if target_type is Decimal else target_type(value)
