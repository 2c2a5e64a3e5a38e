"""Diff two snapshots of a sheet whose rows have no stable position and may contain duplicates.

Rows are matched by content. Identical rows are matched by occurrence: the nth in one snapshot matches the nth in the
other. Sorting a sheet therefore produces no changes, and a row entered twice counts as two rows.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from funnelmart.functions.literals import quoted
from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.operators.groups import with_group_aggregates
from funnelmart.operators.skew import add_row_numbers_per_key
from funnelmart.session import checkpoint, save

_SNAPSHOT_FILTERS = {"before": "NOT is_after", "after": "is_after"}


def fingerprint(columns: Iterable[str]) -> str:
    """Return SQL that hashes ``columns`` as strings. Null equals empty; case and whitespace are significant."""
    values = ", ".join(f"coalesce(string({quoted(name)}), '')" for name in columns)
    return f"md5(to_json(array({values})))"


def compare_snapshots(
    before: DataFrame, after: DataFrame, content: str, key: str = "string(NULL)"
) -> DataFrame:
    """Return one row per insert, update or delete. ``content`` and ``key`` are SQL expressions on either snapshot.

    The result has ``key``, ``before`` (null for an insert) and ``after`` (null for a delete). The last two are
    structs of the row's ``row_seq`` in its snapshot, its ``content``, and the ``copies_before`` and
    ``copies_after`` counts of that content. Unmatched rows with the same non-null key are paired, also by occurrence,
    and each pair is reported as one update.

    Identical rows are counted before they are numbered, so unchanged rows cost one aggregation and one join on
    narrow columns, and content found in only one snapshot is never numbered. Any number of rows may be identical or
    share a key.
    """
    before, after = (
        project(df, "row_seq", content=content, key=key) for df in (before, after)
    )
    combined = save(
        union_all(derive(before, is_after="false"), derive(after, is_after="true"))
    )
    counts = {
        f"copies_{side}": f"count_if({condition})"
        for side, condition in _SNAPSHOT_FILTERS.items()
    }
    changed = checkpoint(
        with_group_aggregates(
            combined, ["content"], "row_seq", "copies_before != copies_after", **counts
        )
    )
    matched_count = "least(copies_before, copies_after)"
    extra_copies = _with_occurrence_numbers(
        changed.filter(f"{matched_count} > 0"), "content"
    ).filter(f"turn > {matched_count}")
    unmatched = union_all(
        changed.filter(f"{matched_count} = 0"), checkpoint(extra_copies.drop("turn"))
    )

    row_struct = "struct(row_seq, content, copies_before, copies_after)"
    side_columns = {
        side: f"IF({condition}, {row_struct}, NULL)"
        for side, condition in _SNAPSHOT_FILTERS.items()
    }
    unmatched = project(unmatched, "key", "row_seq", "is_after", **side_columns)
    keyed = _with_occurrence_numbers(unmatched.filter("key IS NOT NULL"), "key")
    paired = aggregate(
        keyed, ["key", "turn"], **{side: f"max({side})" for side in _SNAPSHOT_FILTERS}
    )
    return union_all(paired, unmatched.filter("key IS NULL")).select(
        "key", *_SNAPSHOT_FILTERS
    )


def _with_occurrence_numbers(df: DataFrame, group_key: str) -> DataFrame:
    """Add ``turn``, each row's occurrence number within its group and snapshot."""
    grouped = derive(df, _group=f"struct({group_key}, is_after)")
    return add_row_numbers_per_key(grouped, "_group", "row_seq", "turn").drop("_group")
