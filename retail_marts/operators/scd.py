"""Dimension merges: latest record per key, SCD1 upsert, SCD2 history and the literal
expire-or-insert variant.

Design for skew: picking a key's latest row is a hash aggregate of ``max(struct(order...,
values...))``, so partial aggregation collapses a hot key on the map side before the
shuffle. Version chains use a window per key only after records are reduced to one row per
key and batch, which bounds a key's window by the number of batches, not by its rows.

Keys compare with ``=``: a NULL key never matches, so callers quarantine NULL keys first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


IS_CURRENT = "is_current"
UPDATED_AT = "updated_at"


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """One row per key holding ``values`` (and ``order_by``) of the row greatest in
    ``order_by`` (compared left to right). NULL keys form one group."""
    order_alias = [f"_o{i}" for i in range(len(order_by))]
    latest = F.max(F.struct(
        *[F.col(c).alias(a) for c, a in zip(order_by, order_alias)],
        *[F.col(c).alias(f"_v_{c}") for c in values],
    )).alias("_latest")
    out = df.groupBy(*keys).agg(latest)
    return out.select(
        *keys,
        *[F.col(f"_latest._v_{c}").alias(c) for c in values],
        *[F.col(f"_latest.{a}").alias(c) for c, a in zip(order_by, order_alias) if c not in values],
    )


def scd1_upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """SCD type 1: source rows (one per key) overwrite matching target rows, new keys are
    inserted, absent keys are kept. Nothing is deleted. No target means an initial load."""
    if target is None:
        return source
    source_keys = source.select(*keys)
    kept = target.join(source_keys, list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def upsert_latest(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                  order_by: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Keyed upsert that keeps each key's latest row by ``order_by``, whichever batch it came
    in, so merging any split of the input (or the same batch twice) gives the same table."""
    rows = batch if target is None else target.select(*batch.columns).unionByName(batch)
    return latest_per_key(rows, keys, order_by, values)


def _split_existing(existing: DataFrame, batches: DataFrame, keys: Sequence[str], cols: Sequence[str]):
    """(current rows of keys in the batch, every other existing row): only the former can
    change, so only they join the per-key sequence."""
    batch_keys = batches.select(*keys).distinct()
    current = existing.where(F.col(IS_CURRENT))
    touched = current.join(batch_keys, list(keys), "left_semi").select(
        *cols, F.col(UPDATED_AT).alias("_clock"), F.lit(True).alias("_existing"))
    untouched = current.join(batch_keys, list(keys), "left_anti").unionByName(
        existing.where(~F.col(IS_CURRENT))).select(*cols, IS_CURRENT, UPDATED_AT)
    return touched, untouched


def _changed(cols: Sequence[str], w) -> Column:
    same = [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in cols]
    all_same = same[0]
    for s in same[1:]:
        all_same = all_same & s
    return ~all_same


def scd2_history(batches: DataFrame, keys: Sequence[str], compare: Sequence[str], clock: str,
                 existing: DataFrame | None = None) -> DataFrame:
    """SCD type 2 over a sequence of batches, in one pass.

    ``batches`` holds at most one record per key and ``clock`` (a batch's time). Applying the
    batches in clock order to ``existing`` (rows with ``is_current``/``updated_at``) gives:
    a record whose ``compare`` values differ (NULL equals NULL) from the key's current version
    closes it (``is_current`` false, ``updated_at`` = the record's clock) and becomes current
    with ``updated_at`` = its clock; an equal record changes nothing; nothing is deleted.
    Records not newer than a key's current version are ignored, so re-merging a batch is a
    no-op. Equal to merging batch by batch, because the current version always carries the
    values of the key's latest record.
    """
    cols = list(keys) + list(compare)
    seq = batches.select(*cols, F.col(clock).alias("_clock"), F.lit(False).alias("_existing"))
    closed = None
    if existing is not None:
        current, closed = _split_existing(existing, batches, keys, cols)
        seq = current.unionByName(seq)
        by_key = Window.partitionBy(*keys)
        seq = seq.withColumn("_cur_clock", F.max(F.when(F.col("_existing"), F.col("_clock"))).over(by_key))
        seq = seq.where(F.col("_existing") | F.col("_cur_clock").isNull() | (F.col("_clock") > F.col("_cur_clock")))
        seq = seq.drop("_cur_clock")
    ordered = Window.partitionBy(*keys).orderBy(F.col("_clock"), F.col("_existing").desc())
    starts = seq.withColumns({
        "_rn": F.row_number().over(ordered), "_changed": _changed(compare, ordered),
    }).where((F.col("_rn") == 1) | F.col("_changed")).drop("_rn", "_changed")
    versions = Window.partitionBy(*keys).orderBy("_clock")
    starts = starts.withColumn("_next", F.lead("_clock").over(versions))
    out = starts.select(
        *cols,
        F.col("_next").isNull().alias(IS_CURRENT),
        F.coalesce(F.col("_next"), F.col("_clock")).alias(UPDATED_AT),
    )
    return out if closed is None else closed.unionByName(out)


def scd2_expire_or_insert(batches: DataFrame, keys: Sequence[str], values: Sequence[str], clock: str,
                          existing: DataFrame | None = None) -> DataFrame:
    """The expire-or-insert merge, batch by batch in clock order: a record whose key has a
    current version closes that version (``updated_at`` = clock) whether or not anything
    changed and inserts nothing; a record whose key has no current version is inserted as
    current. Nothing is deleted. Computed in one pass: along a key's sequence (its current
    version first), every odd position is an inserted row and the next position closes it.
    """
    cols = list(keys) + list(values)
    seq = batches.select(*cols, F.col(clock).alias("_clock"), F.lit(False).alias("_existing"))
    closed = None
    if existing is not None:
        current, closed = _split_existing(existing, batches, keys, cols)
        seq = current.unionByName(seq)
    ordered = Window.partitionBy(*keys).orderBy(F.col("_existing").desc(), F.col("_clock"))
    seq = seq.withColumn("_rn", F.row_number().over(ordered)).withColumn(
        "_next", F.lead("_clock").over(ordered))
    out = seq.where(F.col("_rn") % 2 == 1).select(
        *cols,
        F.col("_next").isNull().alias(IS_CURRENT),
        F.coalesce(F.col("_next"), F.col("_clock")).alias(UPDATED_AT),
    )
    return out if closed is None else closed.unionByName(out)


def current_rows(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The live version of each key of an SCD2 table."""
    return history.where(F.col(IS_CURRENT)).select(*columns)


def version_periods(batches: DataFrame, keys: Sequence[str], values: Sequence[str], clock: str) -> DataFrame:
    """Every version of each key with ``starts_at``, the ``clock`` of the batch that made it current, and ``ends_at``, when the
    next one started (NULL: still current). ``batches`` is that of ``scd2_history``."""
    ordered = Window.partitionBy(*keys).orderBy(clock)
    changed = batches.withColumn("_new", (F.row_number().over(ordered) == 1) | _changed(values, ordered)).where("_new")
    return changed.select(*keys, *values, F.col(clock).alias("starts_at"), F.lead(clock).over(ordered).alias("ends_at"))
