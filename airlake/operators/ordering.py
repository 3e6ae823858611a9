"""Order-dependent operators without a single-partition sort.

* Dense surrogate ids 1..n and the "first N rows in file order" prefix are
  computed from each row's stored position: rows per file are counted, the
  per-file offsets are a running sum over the (small) table of files, and
  every row gets ``offset + position`` in its own task.
* An exact-size uniform sample draws a seeded hash per row identity and keeps
  the k smallest.  A pre-filter keeps only rows whose hash falls below a
  bound that is exceeded by k rows with overwhelming probability, so the
  final top-k sees about k rows instead of k per task.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.operators.joins import is_bounded
from airlake.session import materialize


# Most groups (files) of a prefix that are named in its filter.
NAMED_GROUPS = 1000

# 2^53: hashes are mapped onto doubles in [0, 1) with this many steps.
_UNIT = float(2 ** 53)


def group_offsets(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Rows per group and the number of rows in all groups before it (in key order).

    The result has one row per group (a file, a block), so the running sum's
    unpartitioned window is over that small table, not over the rows.
    """
    counts = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_group_rows"))
    order = [F.asc_nulls_first(c) for c in group_cols]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(*group_cols, "_group_rows",
                         F.coalesce(F.sum("_group_rows").over(before), F.lit(0))
                         .cast("bigint").alias("_group_offset"))


def _offsets_for_join(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """The offsets table (one row per group), written once and broadcast when its count allows.

    The planner's size estimate is not trusted to pick the build side: for a
    small input it may broadcast the rows instead of the offsets.  Past the
    bound the join shuffles on the group key.
    """
    offsets = materialize(group_offsets(df, group_cols), "group-offsets")
    return F.broadcast(offsets) if is_bounded(offsets) else offsets


def _attach_offsets(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Join each row to its group's offset."""
    return df.join(_offsets_for_join(df, group_cols), on=group_cols, how="inner")


def dense_ids(df: DataFrame, group_cols: list[str], position_col: str,
              id_col: str = "id") -> DataFrame:
    """Number rows 1..n by (group, position), with no gap and no repeat.

    ``position_col`` must number each group's rows densely from 0 (a Parquet
    row index, or a line number minus its first value).  The same input
    always gets the same ids.
    """
    with_off = _attach_offsets(df, group_cols)
    ids = (F.col("_group_offset") + F.col(position_col) + F.lit(1)).cast("bigint")
    return with_off.select(ids.alias(id_col), *df.columns)


def stored_prefix(df: DataFrame, n: int, group_cols: list[str],
                  position_col: str) -> DataFrame:
    """The first ``n`` rows in stored order (groups in key order, then position).

    Groups that start past the prefix are left out.  While those that remain
    are few, they are named in a filter, by which Spark opens the files of no
    other group; a longer list is joined.  No task ever holds more than its
    own split.
    """
    offsets = materialize(group_offsets(df, group_cols), "group-offsets").where(
        F.col("_group_offset") < n)
    groups = offsets.limit(NAMED_GROUPS + 1).collect()
    if len(groups) > NAMED_GROUPS:
        joined = df.join(F.broadcast(offsets) if is_bounded(offsets) else offsets, group_cols)
        return joined.where(F.col("_group_offset") + F.col(position_col) < n).select(*df.columns)
    if not groups:
        return df.limit(0)

    def is_group(group) -> F.Column:
        return reduce(and_, [F.col(c) == group[c] for c in group_cols])

    last = max(groups, key=lambda group: group["_group_offset"])
    return df.where(reduce(or_, map(is_group, groups))).where(
        ~is_group(last) | (F.col(position_col) < n - last["_group_offset"]))


def uniform_key(seed: int, identity_cols: list[str]) -> F.Column:
    """A seeded pseudo-random number in [0, 1) per row identity."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in identity_cols])
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_UNIT)


def exact_sample(df: DataFrame, k: int, seed: int, identity_cols: list[str]) -> DataFrame:
    """Exactly min(k, n) rows drawn uniformly without replacement.

    ``identity_cols`` must tell every input row apart (repeated rows have
    different identities), so each row is chosen at most once.  The same
    seed on the same input gives the same rows.
    """
    n = df.count()
    if n == 0 or k <= 0:
        return df.limit(0)
    keyed = df.withColumn("_u", uniform_key(seed, identity_cols))
    want = min(k, n)
    # Expected candidates: k + 8 standard deviations + a margin.
    bound = min(1.0, (want + 8 * math.sqrt(want) + 64) / n)
    candidates = keyed.where(F.col("_u") < F.lit(bound)) if bound < 1.0 else keyed
    if bound < 1.0 and candidates.count() < want:
        candidates = keyed
    order = [F.asc("_u")] + [F.asc_nulls_first(c) for c in identity_cols]
    return candidates.orderBy(*order).limit(want).drop("_u")
