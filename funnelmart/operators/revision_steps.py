"""Replay the order-dependent submissions of a lead that has too many of them for a single task.

These functions run inside Spark tasks, on rows that Spark has partitioned and sorted. The module is pickled by
value for the executors, so it imports nothing from the package.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa

APPLIED_ACTIONS = ("APPEND", "UPDATE")

VERSION_TRANSITION_SCHEMA = pa.schema(
    {
        "lead_id": pa.string(),
        "piece": pa.int32(),
        "run": pa.int32(),
        "is_first": pa.bool_(),
        "base_checksum": pa.string(),
        "floor": pa.int32(),
        "revision": pa.int32(),
        "exit_seq": pa.int64(),
        "exit_revision": pa.int32(),
        "exit_checksum": pa.string(),
    }
)
CHUNK_START_SCHEMA = pa.schema(
    {"lead_id": pa.string(), "piece": pa.int32(), "held_seq": pa.int64()}
)


def action_for(central: dict | None, base_checksum: str | None, revision: int) -> str:
    """Return the merge action for a valid submission, given the lead's current central version."""
    if central is None:
        return "APPEND"
    if base_checksum not in (None, central["checksum"]):
        return "CONFLICT"
    return "UPDATE" if revision > central["revision"] else "IGNORE"


def applied_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``row_seq`` of each valid submission that becomes the central version.

    Input must be sorted by lead, chunk (``piece``) and ``row_seq``. A row with a null ``row_seq`` holds its chunk's
    starting version.
    """
    chunk_key = central = None
    for batch in batches:
        applied_seqs = []
        for row in batch.to_pylist():
            if (row["lead_id"], row["piece"]) != chunk_key:
                chunk_key = (row["lead_id"], row["piece"])
                central = None
            if (
                action_for(central, row["base_checksum"], row["revision"])
                in APPLIED_ACTIONS
            ):
                central = row
                applied_seqs.append(row["row_seq"])
        yield pa.record_batch({"row_seq": pa.array(applied_seqs, pa.int64())})


def find_shortcuts(piece: pa.Table) -> pa.Table:
    """Compute the version transitions for one chunk of a lead's valid submissions, for any starting version.

    The first applied row determines the rest of the chunk, including its *exit*, the last applied row. A row is a
    candidate to apply first only if no earlier row with the same base checksum has an equal or higher revision.
    Consecutive candidates with the same exit form a *run*. Each run needs one transition per base checksum, which
    maps a central revision in ``[floor, revision)`` to that exit.
    """
    rows = piece.sort_by("row_seq").to_pylist()
    stacks_by_base = defaultdict(list)
    for row in reversed(rows):
        # One monotonic stack of later rows per base checksum: highest revision at the bottom, nearest row on top.
        successors = []
        for stack in (stacks_by_base.get(None), stacks_by_base.get(row["checksum"])):
            if num_higher := stack and bisect_left(
                stack, -row["revision"], key=lambda entry: -entry["revision"]
            ):
                successors.append(stack[num_higher - 1])
        own_version = (row["row_seq"], row["revision"], row["checksum"])
        row["exit"] = (
            min(successors, key=itemgetter("row_seq"))["exit"]
            if successors
            else own_version
        )
        stack = stacks_by_base[row["base_checksum"]]
        while stack and stack[-1]["revision"] <= row["revision"]:
            stack.pop()
        stack.append(row)

    transitions, lower_bounds = [], {}
    candidates = sorted(
        chain.from_iterable(stacks_by_base.values()), key=itemgetter("row_seq")
    )
    for run, (exit_version, run_rows) in enumerate(
        groupby(candidates, key=itemgetter("exit"))
    ):
        for base, row in {
            run_row["base_checksum"]: run_row for run_row in run_rows
        }.items():
            exit_cols = dict(
                zip(("exit_seq", "exit_revision", "exit_checksum"), exit_version)
            )
            transitions.append(
                row
                | exit_cols
                | {
                    "run": run,
                    "is_first": not transitions,
                    "floor": lower_bounds.get(base),
                }
            )
            lower_bounds[base] = row["revision"]
    return pa.Table.from_pylist(transitions, VERSION_TRANSITION_SCHEMA)


def follow_shortcuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``row_seq`` of the last submission applied before each chunk, or null if there is none.

    Input must be sorted by lead, chunk and run. A row with a null ``run`` marks the start of a chunk. The stored
    central row, if any, is the only transition of chunk 0.
    """
    lead_id = central = None
    for batch in batches:
        chunk_starts = []
        for row in batch.to_pylist():
            if row["lead_id"] != lead_id:
                lead_id, central = row["lead_id"], None
            if row["run"] is None:
                chunk_starts.append(row | {"held_seq": central and central["row_seq"]})
            elif not (central and central["piece"] == row["piece"]):
                if (
                    action_for(central, row["base_checksum"], row["revision"])
                    in APPLIED_ACTIONS
                ):
                    central = {"piece": row["piece"], "row_seq": row["exit_seq"]}
                    central |= {
                        "revision": row["exit_revision"],
                        "checksum": row["exit_checksum"],
                    }
        yield pa.RecordBatch.from_pylist(chunk_starts, CHUNK_START_SCHEMA)
