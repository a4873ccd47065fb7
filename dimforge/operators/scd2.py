"""Type-2 slowly changing dimensions, applied from a full source snapshot.

One call turns the previous dimension snapshot and a staged copy of the
source into the next snapshot:

* staged rows whose natural key no version holds are **new**, effective
  from the low date;
* staged rows that differ from a current version in a tracked column are
  **changed**, effective today; the versions they supersede expire
  yesterday;
* versions whose natural key left the source are **soft-deleted** by
  expiring them yesterday (every version by default, see ``preserve_history``).

New and changed rows take dense surrogate keys after the old maximum, in
natural-key order. The plan is a handful of joins on the natural key, so
it scales with the dimension; only the rows being inserted are materialised
(to make their keys repeatable).

Defaults reproduce the warehouse's established behaviour, which differs
from textbook type 2 in three ways, each with an option:

* ``null_safe``: by default a change to or from NULL is not a change
  (three-valued ``<>``); with the option NULL is a value.
* ``preserve_history``: by default every version of a missing key is
  re-expired (and recounted) on every run; with the option only the
  current version is closed, once.
* ``reactivate``: by default a key that returns after deletion is neither
  new nor changed and stays expired; with the option it opens a version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.text import text_key
from dimforge.operators.dimensions import current_rows, stamp_lineage
from dimforge.operators.keys import assign_surrogate_keys, max_key
from dimforge.settings import HIGH_DATE, LOW_DATE, UNKNOWN_SK, LoadClock


@dataclass(frozen=True)
class Scd2Spec:
    """How a dimension is versioned."""

    sk: str
    nk: str
    tracked: tuple[str, ...]
    # Tracked text columns compare as text keys (case and trailing blanks ignored).
    text_tracked: tuple[str, ...] = ()
    system: str = "FMS"
    validity_type: str = "date"


@dataclass(frozen=True)
class Scd2Options:
    null_safe: bool = False
    preserve_history: bool = False
    reactivate: bool = False


# Helper columns the merged frame carries for counting; the writer drops them.
KIND = "_scd2_kind"
EXPIRED_MISSING = "_scd2_deleted"
SCD2_FLAGS = (KIND, EXPIRED_MISSING)


def _differs(left: Column, right: Column, text: bool, null_safe: bool) -> Column:
    if text:
        left, right = text_key(left), text_key(right)
    if null_safe:
        return ~left.eqNullSafe(right)
    return F.coalesce(left != right, F.lit(False))


def any_differs(spec: Scd2Spec, prefix: str, null_safe: bool) -> Column:
    """OR over tracked columns of stage ``c`` against dimension ``prefix + c``."""
    cond = F.lit(False)
    for c in spec.tracked:
        cond = cond | _differs(F.col(c), F.col(prefix + c), c in spec.text_tracked, null_safe)
    return cond


def scd2_merge(
    dim: DataFrame,
    stage: DataFrame,
    spec: Scd2Spec,
    clock: LoadClock,
    batch: int,
    options: Scd2Options = Scd2Options(),
) -> DataFrame:
    """The next snapshot of ``dim`` after applying the staged source ``stage``.

    ``stage`` holds the natural key and every attribute column of the
    dimension (no surrogate key, no lineage). Repeated natural keys in the
    stage are flagged row by row. The result has the dimension's columns
    plus ``_scd2_kind`` ('new', 'changed', 'reactivated' or NULL for
    existing rows) and ``_scd2_deleted`` (row expired because its key left
    the source), from which the insert, update and delete counts follow.
    """
    vt = spec.validity_type
    nk, sk = spec.nk, spec.sk
    high = F.lit(HIGH_DATE).cast(vt)

    cur = current_rows(dim, HIGH_DATE)
    cur_cmp = cur.select(*[F.col(c).alias("_d_" + c) for c in [nk, *spec.tracked]])
    changed = stage.join(
        cur_cmp,
        (F.col(nk) == F.col("_d_" + nk)) & any_differs(spec, "_d_", options.null_safe),
        "left_semi",
    )
    known_nks = dim.select(nk)
    new = stage.join(known_nks, nk, "left_anti")

    parts = [
        new.withColumn(KIND, F.lit("new")).withColumn("_eff", F.lit(LOW_DATE).cast(vt)),
        changed.withColumn(KIND, F.lit("changed")).withColumn("_eff", F.lit(clock.today).cast(vt)),
    ]
    if options.reactivate:
        returning = stage.join(known_nks, nk, "left_semi").join(cur.select(nk), nk, "left_anti")
        parts.append(
            returning.withColumn(KIND, F.lit("reactivated")).withColumn("_eff", F.lit(clock.today).cast(vt))
        )
    inserts = parts[0]
    for p in parts[1:]:
        inserts = inserts.unionByName(p)
    inserts = stamp_lineage(
        inserts,
        effective=F.col("_eff"),
        user=clock.user,
        system=spec.system,
        batch=batch,
        validity_type=vt,
    ).drop("_eff")
    order = [F.col(nk).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in spec.tracked], F.col(KIND)]
    keyed = assign_surrogate_keys(inserts, sk, order, max_key(dim, sk))

    # Supersede current versions of changed keys; soft-delete keys gone from the source.
    staged = stage.select(nk, F.lit(False).alias("_chg")).unionByName(
        keyed.filter(F.col(KIND) == "changed").select(nk, F.lit(True).alias("_chg"))
    )
    old = dim.join(staged.groupBy(nk).agg(F.max("_chg").alias("_chg")), nk, "left")
    is_current = F.col("row_expiration_date") == high
    expire_changed = F.coalesce(F.col("_chg"), F.lit(False)) & is_current
    missing = F.col("_chg").isNull() & (F.col(sk) != UNKNOWN_SK)
    if options.preserve_history:
        missing = missing & is_current
    expire = expire_changed | missing
    old = old.select(
        *[
            F.when(expire, F.lit(clock.yesterday).cast(vt)).otherwise(F.col(c)).alias(c)
            if c == "row_expiration_date"
            else F.when(expire, F.lit(batch).cast("long")).otherwise(F.col(c)).alias(c)
            if c == "update_batch_sk"
            else F.col(c)
            for c in dim.columns
        ],
        F.lit(None).cast("string").alias(KIND),
        missing.alias(EXPIRED_MISSING),
    )
    new_rows = keyed.withColumn(EXPIRED_MISSING, F.lit(False)).select(*dim.columns, KIND, EXPIRED_MISSING)
    return old.unionByName(new_rows)


def scd2_counts() -> list[Column]:
    """Observed metrics of a merged frame: inserts, updates, deletes."""
    return [
        F.count_if(F.col(KIND).isin("new", "reactivated")).alias("inserted"),
        F.count_if(F.col(KIND) == "changed").alias("updated"),
        F.count_if(F.col(EXPIRED_MISSING)).alias("deleted"),
    ]
