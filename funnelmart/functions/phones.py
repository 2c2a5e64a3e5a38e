"""Normalize phone numbers, the join key for leads, bookings, invoices and contacts."""

# Vietnamese mobile (3, 5, 7, 8, 9) or landline (2) numbers. The country code or trunk prefix 0 is optional,
# since spreadsheets strip leading zeros. The longer landline format is only accepted with its trunk prefix.
_DOMESTIC = r"r'^(?:00)?+(?:(?:84|0)?([235789]\d{8})|0(2\d{9}))$'"
_INTERNATIONAL = r"r'^(?:00)?+(\d{10,15})$'"
_ALREADY_CLEAN = r"r'^0[235789]\d{8}\z'"


def phone_key(raw: str) -> str:
    """Normalize a phone number to digits prefixed with ``0`` (domestic) or ``+`` (international), or null if invalid.

    Only digits before the first period are used, to handle numbers exported as floats, such as ``912345678.0``.
    """
    digits = rf"regexp_replace(substring_index({raw}, '.', 1), r'\D+', '')"
    return f"""CASE
        WHEN {raw} RLIKE {_ALREADY_CLEAN} THEN {raw}
        WHEN {digits} RLIKE {_DOMESTIC} THEN regexp_replace({digits}, {_DOMESTIC}, '0$1$2')
        WHEN {digits} RLIKE {_INTERNATIONAL} THEN regexp_replace({digits}, {_INTERNATIONAL}, '+$1')
    END"""


def phone_kind(raw: str, key: str) -> str:
    """Classify a phone number as ``vn`` or ``intl`` if valid; otherwise ``invalid`` if it has digits, else ``empty``."""
    return rf"""CASE
        WHEN startswith({key}, '+') THEN 'intl'
        WHEN {key} IS NOT NULL THEN 'vn'
        WHEN {raw} RLIKE r'^[^.\d]*+\d' THEN 'invalid'
        ELSE 'empty'
    END"""
