"""Sinks: keyed delete+insert into a month, incremental loads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ledgerloom.operators.history import null_safe_join


def delete_insert(existing: DataFrame, batch: DataFrame, keys: Sequence[str],
                  nulls_match: bool = False) -> DataFrame:
    """Rows of ``existing`` whose key is not in ``batch``, plus the whole batch.

    Keys match as tuples.  With plain equality a NULL key part matches nothing,
    so such rows are never deleted; with ``nulls_match`` NULL matches NULL and
    the same batch can be loaded again without adding rows.  Existing rows whose
    key left the batch stay.
    """
    batch_keys = batch.select(*keys).distinct()
    kept = null_safe_join(existing, batch_keys, keys, "left_anti") if nulls_match \
        else existing.join(batch_keys, list(keys), "left_anti")
    kept = kept.select(*existing.columns)
    return kept.unionByName(batch)


def counting_repeats(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Observation]:
    """``df``, and an observation that counts its rows with a repeated key once it is written.

    Keys with a NULL part don't count.  No second scan is needed: the rows meet
    by key on their way to the files.
    """
    seen = Observation(f"rows with a repeated {' and '.join(keys)}")
    copies = df.withColumn("__copies", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    repeated = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys], F.col("__copies") > 1)
    return copies.observe(seen, F.coalesce(F.sum(F.when(repeated, 1)), F.lit(0)).alias("rows")).drop("__copies"), seen


def incremental_load(existing: DataFrame | None, batch: DataFrame,
                     keys: Sequence[str] | None = None) -> DataFrame:
    """Next content of an incremental table: append, or upsert on ``keys``.

    Without keys the batch is appended.  With keys, existing rows whose key is
    in the batch are replaced (see ``delete_insert``); the batch itself must
    carry one row per key (``one_row_per_key``).
    """
    if existing is None:
        return batch
    if not keys:
        return existing.unionByName(batch)
    return delete_insert(existing, batch, keys)


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per non-NULL key: the largest row by value, an arbitrary one among equals.

    A map-side-combined ``max`` over a struct of the other columns, so a key
    repeated on a large share of rows is reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    cond = None
    for k in keys:
        term = F.col(k).isNotNull()
        cond = term if cond is None else cond & term
    if not others:
        return df.filter(cond).select(*keys).distinct()
    best = df.filter(cond).groupBy(*keys).agg(F.max(F.struct(*others)).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in others]).select(*df.columns)
