"""Detect duplicate leads. Two leads with the same phone and date are usually one chat recorded by two sellers.

The deduplication key (``slot``) combines phone and date. Each row with both yields ``(slot, lead_id, row_seq)``.
"""

from pyspark.sql import DataFrame

from funnelmart.functions.dates import parse_day
from funnelmart.functions.literals import literal
from funnelmart.functions.phones import phone_key
from funnelmart.functions.text import is_blank
from funnelmart.operators.frames import (
    aggregate,
    derive,
    derive_once,
    project,
    union_all,
)
from funnelmart.operators.skew import (
    NO_HOT_KEYS,
    detect_hot_keys,
    join_lookup,
    semi_join,
)
from funnelmart.operators.validation import DUPLICATE_ERROR_CODE
from funnelmart.session import checkpoint

DEDUP_KEY_MONTH = "left(substring_index(slot, '@', -1), 7)"
VALID_DEDUP_KEY = "IF(errors = '', phone || '@' || string(lead_date), NULL)"


def get_central_dedup_keys(raw_leads: DataFrame) -> DataFrame:
    """Return the dedup keys of the rows in a central lead table."""
    return _extract_dedup_keys(
        raw_leads, f"{phone_key('phone_raw')} || '@' || string({parse_day('date_raw')})"
    )


def get_submitted_dedup_keys(validated: DataFrame) -> DataFrame:
    """Return the dedup keys of the submissions that passed validation."""
    return _extract_dedup_keys(validated, VALID_DEDUP_KEY)


def find_first_matches(validated: DataFrame, **key_sets: DataFrame) -> DataFrame:
    """Return the valid rows that have a phone, adding each key set's first matching ``row_seq`` from another lead.

    Only the first two leads per dedup key are needed, since at most one of them is the row's own lead. This avoids
    a pairwise join and lets Spark limit each key to two rows on the map side, before shuffling by key.
    """
    result = candidates = derive(validated, slot=VALID_DEDUP_KEY).filter(
        "slot IS NOT NULL"
    )
    hot_keys = detect_hot_keys(candidates, "slot")
    for name, key_set in key_sets.items():
        matches = aggregate(
            semi_join(key_set, candidates, "slot"),
            ["slot", "lead_id"],
            row_seq="min(row_seq)",
        )
        ranked = derive(
            matches, place="row_number() OVER (PARTITION BY slot ORDER BY row_seq)"
        )
        first_matches = aggregate(
            ranked.filter("place <= 2"),
            ["slot"],
            _first="min(struct(row_seq, lead_id))",
            _second="max(IF(place = 2, row_seq, NULL))",
        )
        result = join_lookup(result, first_matches, "slot", hot=hot_keys)
        result = derive(
            result, **{name: "IF(_first.lead_id = lead_id, _second, _first.row_seq)"}
        ).drop("_first", "_second")
    return result


def find_duplicates(
    validated: DataFrame, central_keys: DataFrame, prior_keys: DataFrame | None = None
) -> DataFrame:
    """Return the valid submissions that duplicate another lead in ``central_keys`` or an earlier submission.

    ``central_seq`` and ``earlier_seq`` identify the first match in each. A row is ``blocked`` unless its seller gave a
    reason. ``prior_keys`` holds the dedup keys of earlier batches.
    """
    submitted_keys = get_submitted_dedup_keys(validated)
    if prior_keys is not None:
        submitted_keys = union_all(submitted_keys, prior_keys)
    matches = find_first_matches(
        validated, central_seq=central_keys, earlier_seq=submitted_keys
    )
    matches = derive(
        matches, earlier_seq="IF(earlier_seq < row_seq, earlier_seq, NULL)"
    )
    return project(
        matches.filter("central_seq IS NOT NULL OR earlier_seq IS NOT NULL"),
        "row_seq",
        "lead_id",
        "phone",
        "lead_date",
        "central_seq",
        "earlier_seq",
        blocked=is_blank("duplicate_reason"),
    )


def reject_blocked(validated: DataFrame, blocked: DataFrame) -> DataFrame:
    """Set the duplicate error on the validated rows whose ``row_seq`` is in ``blocked``."""
    duplicate_errors = checkpoint(
        project(blocked, "row_seq", _duplicate=literal(DUPLICATE_ERROR_CODE))
    )
    return derive(
        join_lookup(validated, duplicate_errors, "row_seq", hot=NO_HOT_KEYS),
        errors="coalesce(_duplicate, errors)",
    ).drop("_duplicate")


def _extract_dedup_keys(df: DataFrame, key_expr: str) -> DataFrame:
    return project(
        derive_once(df, "slot", key_expr).filter("slot IS NOT NULL"),
        "slot",
        "lead_id",
        "row_seq",
    )
