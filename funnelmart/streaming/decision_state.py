"""State functions for the decision feed, each processing one key's rows in a micro-batch.

These functions run inside Spark tasks and are pickled by value. Each row is passed as its ``row_seq`` and a JSON
``step``, since pandas adds overhead for every column of every group. Steps that initialize state from the central
table have no ``row_seq`` of their own, and sort first.
"""

import json
import sys
from collections.abc import Iterable, Iterator
from itertools import batched
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

from funnelmart.operators.revision_steps import APPLIED_ACTIONS, action_for
from funnelmart.operators.validation import DUPLICATE_ERROR_CODE

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[action_for.__module__])

SLOTS_STATE_SCHEMA = "sole_claimants string"
LEAD_STATE_SCHEMA = "revision int, checksum string"


def screen_slots(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Flag submissions as duplicates if another lead already has the same phone and day, unless they give a reason.

    The state is a JSON object mapping each dedup key (``slot``) in the group to its only lead so far, or to null once
    multiple leads share it. Rows with a null dedup key pass through.
    """

    def flag_duplicates() -> Iterator[dict]:
        owner_by_key = json.loads(state.get[0]) if state.exists else {}
        for step, dedup_key in _iter_sorted_steps(frames, "slot"):
            if isinstance(dedup_key, str):
                is_duplicate = dedup_key in owner_by_key and owner_by_key[
                    dedup_key
                ] != step.get("lead_id")
                owner_by_key[dedup_key] = None if is_duplicate else step.get("lead_id")
                if is_duplicate and not step.get("has_reason"):
                    step["errors"] = DUPLICATE_ERROR_CODE
            if "row_seq" in step:
                yield step
        if owner_by_key:
            state.update((json.dumps(owner_by_key),))

    return _to_pandas_batches(flag_duplicates())


def decide_lead(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Decide the action for each of a lead's screened submissions in order, carrying the central version forward."""

    def iter_decisions() -> Iterator[dict]:
        current = initial = (
            dict(zip(("revision", "checksum"), state.get)) if state.exists else None
        )
        for (step,) in _iter_sorted_steps(frames):
            previous = current
            incoming = {name: step[name] for name in ("revision", "checksum")}
            if "row_seq" not in step:
                current = incoming
                continue
            action = (
                "REJECT"
                if step["errors"]
                else action_for(current, step.get("base_checksum"), step["revision"])
            )
            current = incoming if action in APPLIED_ACTIONS else current
            yield step | {"action": action, "before": previous, "after": current}
        if current != initial:
            state.update(tuple(current.values()))

    return _to_pandas_batches(iter_decisions())


def _iter_sorted_steps(
    frames: Iterable[pd.DataFrame], *extra_cols: str
) -> Iterator[tuple]:
    """Yield each parsed step with its ``extra_cols`` values, in ``row_seq`` order."""
    rows = (
        row
        for frame in frames
        for row in zip(
            *(frame[col].tolist() for col in ("row_seq", "step", *extra_cols))
        )
    )
    return (
        (json.loads(step), *values)
        for _, step, *values in sorted(rows, key=itemgetter(0, 1))
    )


def _to_pandas_batches(steps: Iterable[dict]) -> Iterator[pd.DataFrame]:
    return (
        pd.DataFrame({"step": batch})
        for batch in batched(map(json.dumps, steps), 10_000)
    )
