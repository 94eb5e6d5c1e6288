"""Incremental silver updates for incoming events, changed users and revised boundaries.

Each update first computes a *change set*: the new version of every affected event, plus an ``old``
struct with at least its previous ``fecha`` and ``barrio`` (``old`` is null for inserts). Inserts
are appended. For updates, only the events' previous and new partitions are rewritten. All updates
are idempotent.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, struct, xxhash64

from geostrata import schemas
from geostrata.operators.dedup import clean_events, precedence_key
from geostrata.operators.joins import Lookup
from geostrata.operators.locate import AreaIndex
from geostrata.operators.validation import CITY_VALIDATOR, EventValidator
from geostrata.plans.silver import Enrichment, quarantine
from geostrata.session import run_concurrently, materialize, materialize_with_metrics
from geostrata.sources.lake import Lake
from geostrata.sources.layout import (
    ROWS_PER_FILE,
    find_fragmented_partitions,
    size_based_layout,
)
from geostrata.sources.partitions import Partitions, PendingPartitions
from geostrata.sources.table import Transform, Table

log = logging.getLogger(__name__)

_PARTITION_COLUMNS = ("fecha", "barrio")

# Candidate duplicates are first matched on a hash of the event id. The estimated broadcast size
# of each hash covers one row and one hash table slot.
_ID_HASH = "_id_hash"
_HASH_BYTES = 32


def get_pending_dates(table: Table) -> PendingPartitions:
    """Return the dates whose located events have changed since the last gold refresh.

    Updates mark their dates as pending before writing. A retry after an interruption may find no
    remaining changes, which would otherwise leave those dates stale in gold.
    """
    return PendingPartitions(table.spark, f"{table.path}_changed_dates", ("fecha",))


def merge_events(table: Table, incoming: DataFrame, enrich: Transform) -> DataFrame:
    """Upsert the ``incoming`` events that are new or take precedence over the stored version.

    Expects one row per ``event_id``. Enriches only the upserted events and returns them as a
    change set.
    """
    upserts = enrich(_find_events_to_upsert(table, incoming)).select(
        *table.schema.names, "old"
    )
    changes = Lookup.build(upserts, "event_id")
    updates = changes.rows.where("old IS NOT NULL")

    def apply_updates(existing: DataFrame) -> DataFrame:
        ids = Lookup.scan(updates.select("event_id"), "event_id")
        return ids.join(existing, "left_anti", spread_by=()).unionByName(
            updates.drop("old")
        )

    _mark_dates_pending(table, changes.rows)
    if table.exists():
        _rewrite_affected_partitions(table, updates, apply_updates)
    inserted_count = table.append(changes.rows.where("old IS NULL"))["rows"]
    log.info("added %d events to %s", inserted_count, table.path)
    return changes.rows


def find_candidate_partitions(
    table: Table, ids: Lookup, with_hash: bool = False
) -> DataFrame:
    """Return the partition values of stored events that match ``ids`` on the event id hash.

    A duplicate can have any date and location, so all partitions are scanned, reading only the id.
    """
    existing = _hashed(table.read_for_update()).select(_ID_HASH, *table.partition_by)
    matches = _build_hash_lookup(_hashed(ids.rows), ids.size_bytes).join(
        existing, "left_semi", spread_by=()
    )
    return matches if with_hash else matches.drop(_ID_HASH)


def _find_events_to_upsert(table: Table, incoming: DataFrame) -> DataFrame:
    """Return the ``incoming`` events that are new or take precedence over the stored version.

    Precedence columns are read only from partitions with candidate duplicates. Only rows whose
    hash appears on both sides are shuffled; joining those on ``event_id`` resolves hash collisions.
    """
    existing = table.read_for_update()
    if not table.exists():
        return _filter_new_or_earlier(incoming, existing)
    batch = Lookup.build(incoming, "event_id")
    hash_matches, metrics = materialize_with_metrics(
        find_candidate_partitions(table, batch.select(), with_hash=True).hint(
            "rebalance"
        ),
        rows=count("*"),
    )
    hash_lookup = _build_hash_lookup(hash_matches, metrics["rows"] * _HASH_BYTES)

    def join_on_hash(rows: DataFrame, how: str) -> DataFrame:
        return hash_lookup.join(_hashed(rows), how, spread_by=()).drop(_ID_HASH)

    pruned = existing.where(Partitions.of(hash_matches, table.partition_by).condition())
    resolved = _filter_new_or_earlier(
        join_on_hash(batch.rows, "left_semi"), join_on_hash(pruned, "left_semi")
    )
    unmatched = join_on_hash(batch.rows, "left_anti")
    return unmatched.unionByName(materialize(resolved), allowMissingColumns=True)


def _filter_new_or_earlier(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep ``incoming`` events that have no match in ``existing`` or take precedence over it.

    The matching row's partition values are added as ``old``.
    """
    existing_keys = existing.select(
        "event_id",
        precedence_key().alias("rival"),
        struct(*_PARTITION_COLUMNS).alias("old"),
    )
    joined = incoming.join(existing_keys.hint("merge"), "event_id", "left")
    return joined.where(isnull("rival") | (precedence_key() < col("rival"))).drop(
        "rival"
    )


def _hashed(events: DataFrame) -> DataFrame:
    return events.withColumn(_ID_HASH, xxhash64("event_id"))


def _build_hash_lookup(rows: DataFrame, size_bytes: int) -> Lookup:
    return Lookup(rows.select(_ID_HASH), (_ID_HASH,), {_ID_HASH: size_bytes})


def merge_increment(
    bronze: DataFrame,
    lake: Lake,
    enrich: Enrichment,
    validator: EventValidator = CITY_VALIDATOR,
) -> DataFrame:
    """Merge new bronze rows into silver, with the same result as a full rebuild.

    Returns silver with each event's ``outcome``: inserted, replaced or kept.
    """
    bronze = materialize(bronze)
    changes, _ = run_concurrently(
        lake.spark,
        lambda: merge_events(lake.silver, clean_events(bronze, validator), enrich),
        lambda: quarantine(bronze, lake, validator),
    )
    return _with_outcomes(lake.silver.read(), changes).fillna({"outcome": "kept"})


def _with_outcomes(silver: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each event's merge ``outcome``, which is null for unchanged events.

    Events that arrived before the earliest of ``changes`` cannot match, so they skip the shuffle.
    """
    labelled = changes.selectExpr(
        "event_id", "nvl2(old, 'replaced', 'inserted') AS outcome"
    )
    outcomes = Lookup.scan(labelled, "event_id")
    if outcomes.fits_broadcast:
        return outcomes.join(silver)
    (min_timestamp,) = changes.agg(F.min("kafka_timestamp").cast("string")).first()
    is_older = col("kafka_timestamp") < lit(min_timestamp).cast(schemas.TIME)
    recent = outcomes.join(silver.where(~is_older.eqNullSafe(True)), spread_by=())
    return recent.unionByName(silver.where(is_older), allowMissingColumns=True)


def refresh_users(silver: Table, users: DataFrame) -> DataFrame:
    """Update the user attributes on all events of ``users`` without repeating the spatial join.

    Returns the changed events, with their previous attributes in ``old``.
    """
    attributes = schemas.USER_ATTRIBUTES.names
    updates = Lookup.build(
        users.select("user_id", struct(*attributes).alias("new")), "user_id"
    )
    update_exprs = {name: expr(f"nvl2(new, new.{name}, {name})") for name in attributes}
    return _update_columns(
        silver,
        attributes,
        lambda events: updates.join(events).withColumns(update_exprs),
    )


def filter_retargeted_events(changed_events: DataFrame) -> DataFrame:
    """Return the events from :func:`refresh_users` whose campaign targeting attributes changed."""
    return changed_events.where(_differs("old", ("segmento", "rango_etario")))


def relocate(table: Table, areas: AreaIndex) -> DataFrame:
    """Reassign stored events to neighbourhoods using revised boundaries.

    Returns the events whose ``barrio`` or ``comuna`` changed, with the previous values in ``old``.
    """
    area_columns = ("barrio", "comuna")
    return _update_columns(
        table, area_columns, lambda events: areas.locate(events.drop(*area_columns))
    )


def compact_small_files(table: Table, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Compact partitions that have accumulated small files from appended batches."""
    columns = table.partition_by
    partitions = Partitions.of(
        find_fragmented_partitions(table.read_settled(), columns, rows_per_file),
        columns,
    )
    replace(table, layout=size_based_layout(rows_per_file)).rewrite(
        partitions, lambda rows: rows
    )
    log.info("merged the files of %d partitions of %s", len(partitions), table.path)


def _differs(struct_name: str, columns: Sequence[str]) -> Column:
    """Check whether any of ``columns`` differs from the same field in the struct (null-safe)."""
    return ~expr(" AND ".join(f"{name} <=> {struct_name}.{name}" for name in columns))


def _update_columns(
    table: Table, columns: Sequence[str], transform: Transform
) -> DataFrame:
    """Update ``columns`` of the stored events with ``transform`` and return the changed events.

    A column-pruned scan finds the changes, then the affected partitions are rewritten in full.
    """
    tracked_columns = list(dict.fromkeys([*_PARTITION_COLUMNS, *columns]))
    updated = transform(
        table.read_settled().withColumn("old", struct(*tracked_columns))
    )
    changes = materialize(
        updated.where(_differs("old", columns)).select(
            "event_id", "user_id", *tracked_columns, "old"
        )
    )
    _mark_dates_pending(table, changes)
    _rewrite_affected_partitions(table, changes, transform)
    return changes


def _get_affected_partitions(changes: DataFrame) -> DataFrame:
    """Return the current and previous ``fecha`` and ``barrio`` of the changed events."""
    previous = changes.where("old IS NOT NULL").select("old.*")
    return changes.select(*_PARTITION_COLUMNS).union(
        previous.select(*_PARTITION_COLUMNS)
    )


def _mark_dates_pending(table: Table, changes: DataFrame) -> None:
    pending = get_pending_dates(table)
    pending.add(
        Partitions.of(
            _get_affected_partitions(changes).where("barrio IS NOT NULL"),
            pending.columns,
        )
    )


def _rewrite_affected_partitions(
    table: Table, changes: DataFrame, transform: Transform
) -> None:
    partitions = Partitions.of(_get_affected_partitions(changes), table.partition_by)
    table.rewrite(partitions, transform)
    log.info("rewrote %d partitions of %s", len(partitions), table.path)
