"""Row images (JSON snapshots) and checksums for detecting changes to leads.

Nulls are treated as empty strings. Case and whitespace are significant.
"""

from collections.abc import Sequence

from funnelmart.schemas import BUSINESS_FIELDS


def record_struct(fields: Sequence[str] = BUSINESS_FIELDS) -> str:
    """Combine the row's fields into a struct."""
    return (
        "named_struct("
        + ", ".join(f"'{field}', coalesce({field}, '')" for field in fields)
        + ")"
    )


def row_image(fields: Sequence[str] = BUSINESS_FIELDS) -> str:
    """Serialize the row's fields as compact JSON in a fixed order."""
    return f"to_json({record_struct(fields)})"


def checksum(fields: Sequence[str] = BUSINESS_FIELDS) -> str:
    """Compute the MD5 hash of the row image. Intended for change detection, not security."""
    return f"md5({row_image(fields)})"


def empty_row_image(fields: Sequence[str] = BUSINESS_FIELDS) -> str:
    """Return a row image with all fields empty, representing a row that does not exist yet."""
    return "'{" + ",".join(f'"{field}":""' for field in fields) + "}'"


def record_from_image(image_json: str, fields: Sequence[str] = BUSINESS_FIELDS) -> str:
    """Parse a JSON row image into a struct."""
    return (
        f"from_json({image_json}, '{', '.join(f'{field} string' for field in fields)}')"
    )


def changed_fields(
    before: str, after: str, fields: Sequence[str] = BUSINESS_FIELDS
) -> str:
    """Return the names of the fields that differ between two :func:`record_struct` values, joined by ``", "``."""
    names = ", ".join(
        f"IF({before}.{field} != {after}.{field}, '{field}', NULL)" for field in fields
    )
    return f"concat_ws(', ', {names})"
