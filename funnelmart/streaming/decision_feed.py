"""Stream sync decisions for incoming submissions, using Spark's keyed state instead of stored tables.

A decision depends on two keys, and Spark allows one arbitrary stateful operator per query, so two queries are chained:

1. *Screening* validates each submission and checks for a same-day duplicate, with each day's dedup keys as its state.
2. *Deciding* replays each lead's submissions, with the lead's central revision and checksum as its state.

Both states are initialized once from the central table, in the first batch. After that, a batch's cost depends only on
its own size, not on the history. Both queries write to Spark's file sink, which commits each batch exactly once.

State never expires. For many millions of leads, set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB
provider before the first run.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from funnelmart import schemas
from funnelmart.functions import images
from funnelmart.functions.text import is_filled
from funnelmart.operators import duplicates
from funnelmart.operators.frames import (
    aggregate,
    derive,
    derive_once,
    project,
    union_all,
)
from funnelmart.operators.skew import deduplicate_by_row_seq
from funnelmart.plans import sync
from funnelmart.settings import Settings
from funnelmart.sources.store import Replace, Store
from funnelmart.sources.tables import Sources
from funnelmart.streaming.decision_state import (
    LEAD_STATE_SCHEMA,
    SLOTS_STATE_SCHEMA,
    decide_lead,
    screen_slots,
)
from funnelmart.streaming.feeds import NO_FILE_AGE_LIMIT, start_query

_MIN_ROW_SEQ = f"{-(2**63)}L"
# Rows without a dedup key (``slot``) need no state. Screening groups them into ``row_seq`` ranges of this size.
_SLOTLESS_GROUP = 1000
# Groups cost far more than rows, so a day's dedup keys hash into this many. Per-group state does not grow with history.
_GROUPS_PER_DAY = 64
_SLOT_GROUP_KEY = (
    f"substring_index(slot, '@', -1) || '/' || pmod(xxhash64(slot), {_GROUPS_PER_DAY})"
)
_VERSION_TYPE = "struct<revision: int, checksum: string>"
_DECISION_SCHEMA = f"""
    row_seq bigint, lead_id string, seller_id string, action string, errors string, before {_VERSION_TYPE}, after {_VERSION_TYPE}
"""


@dataclass(frozen=True)
class DecisionFeed:
    """A handle for awaiting and stopping the two streaming queries together."""

    screening: StreamingQuery
    deciding: StreamingQuery

    def awaitTermination(self) -> None:
        """Block until the feed terminates, raising the exception if either query fails."""
        try:
            while not self.deciding.awaitTermination(1):
                if error := self.screening.exception():
                    raise error
        finally:
            self.stop()

    def stop(self) -> None:
        self.screening.stop()
        self.deciding.stop()


def stream_decision_feed(
    submissions: DataFrame,
    sources: Sources,
    output: str,
    settings: Settings,
    every: str | None = None,
    batch_bytes: int = 128 << 20,
) -> DecisionFeed:
    """Append a decision for each streamed submission to the feed at ``output``; see :func:`read_decision_feed`.

    Applies the batch sync rules in ``row_seq`` order within each batch, so batch boundaries and restarts do not affect
    the result. Late rows are decided on arrival. Redelivered rows are dropped unless their content has changed.
    The source ``leads`` table is snapshotted on the first run, and the lookup tables are reloaded on each start.

    A single task sorts a key's rows in a batch, at about 400 bytes each, so batch size bounds the cost of a hot key.
    The ``submissions`` source sets the screening batch size. Deciding processes any backlog ``batch_bytes`` at a time.
    """
    store = _snapshot_initial_state(Store(sources.spark, output), sources)
    deduplicated = derive(
        submissions, _content=sync.TRACKING_SOURCE.content
    ).dropDuplicates(["row_seq", "_content"])
    steps = project(
        derive(
            sync.prepare_sync_batch(deduplicated, sources, settings),
            slot=duplicates.VALID_DEDUP_KEY,
        ),
        "row_seq",
        "slot",
        group=f"coalesce({_SLOT_GROUP_KEY}, string(row_seq DIV {_SLOTLESS_GROUP}))",
        step=f"""to_json(struct(row_seq, lead_id, seller_id, errors, base_checksum, coalesce(revision, 0) AS revision,
            md5(image) AS checksum, {is_filled("duplicate_reason")} AS has_reason))""",
    )
    initial_keys = derive(
        _read_table_as_stream(store, "starting_claims"), group=_SLOT_GROUP_KEY
    )
    screened = _apply_with_state(
        union_all(initial_keys, steps), ["group"], screen_slots, SLOTS_STATE_SCHEMA
    )
    # Write each lead's rows to one file per batch, so they stay in order wherever the downstream batch ends.
    screened = project(
        _parse_steps(screened), "fields.lead_id", "fields.row_seq", "step"
    ).repartition("lead_id")
    screening_query = _start_append_stream(screened, output, "screened", every)
    if not every:
        screening_query.awaitTermination()

    reader = store.spark.readStream.schema(screened.schema).options(
        **NO_FILE_AGE_LIMIT, maxBytesPerTrigger=batch_bytes
    )
    steps = reader.parquet(f"{output}/screened")
    initial_versions = _read_table_as_stream(store, "starting_versions")
    decided = _apply_with_state(
        union_all(initial_versions, steps), ["lead_id"], decide_lead, LEAD_STATE_SCHEMA
    )
    decisions = project(
        project(_parse_steps(decided), "fields.*"),
        "row_seq",
        "lead_id",
        "seller_id",
        "action",
        revision_before="before.revision",
        checksum_before="before.checksum",
        central_revision="after.revision",
        central_checksum="after.checksum",
        errors="IF(action = 'CONFLICT', action, errors)",
    )
    return DecisionFeed(
        screening_query, _start_append_stream(decisions, output, "decisions", every)
    )


def read_decision_feed(spark: SparkSession, output: str) -> DataFrame:
    """Read all decisions: the submission, its ``action`` and ``errors``, and the central version before and after.

    The ``decisions`` folder can also be read as a stream. Either way, Spark sees only fully committed batches.
    """
    return spark.read.parquet(f"{output}/decisions")


def _snapshot_initial_state(store: Store, sources: Sources) -> Store:
    """Snapshot the initial state of both queries, so that later changes to the source cannot alter a decision."""
    if "starting_versions" not in store:
        leads = sources[schemas.LEADS]
        owner_expr = "IF(min(lead_id) = max(lead_id) AND count(lead_id) = count(*), min(lead_id), NULL)"
        initial_keys = aggregate(
            duplicates.get_central_dedup_keys(leads),
            ["slot"],
            step=f"to_json(struct({owner_expr} AS lead_id))",
        )
        version_expr = f"to_json(struct(coalesce(revision, 0) AS revision, {images.checksum()} AS checksum))"
        initial_versions = project(
            deduplicate_by_row_seq(leads, "lead_id", "max"),
            "lead_id",
            step=version_expr,
        )
        store.commit(
            Replace("starting_claims", initial_keys),
            Replace("starting_versions", initial_versions),
        )
    return store


def _read_table_as_stream(store: Store, table: str) -> DataFrame:
    """Read a stored table as a stream that delivers all rows in the first batch."""
    (path,) = store.paths(table)
    df = (
        store.spark.readStream.schema(store.read(table).schema)
        .options(**NO_FILE_AGE_LIMIT)
        .parquet(path)
    )
    return derive(df, row_seq=_MIN_ROW_SEQ)


def _apply_with_state(
    steps: DataFrame, key_columns: list[str], func: Callable, state_schema: str
) -> DataFrame:
    return steps.groupBy(*key_columns).applyInPandasWithState(
        func, "step string", state_schema, "append", "NoTimeout"
    )


def _parse_steps(steps: DataFrame) -> DataFrame:
    return derive_once(steps, "fields", f"from_json(step, '{_DECISION_SCHEMA}')")


def _start_append_stream(
    df: DataFrame, output: str, name: str, every: str | None
) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", f"{output}/{name}")
    return start_query(writer, f"{output}/progress/{name}", every)
