"""Order lifecycle: milestone pivot, durations and path classification.

Each operator is one grouped aggregation. Conditional maxima are computed in
a single pass with partial (map-side) aggregation, so the only shuffle carries
one partial row per group and task, whatever the skew of customers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.times import floor_div, to_second_precision
from lakeshift.specs import ALLOWED_PATHS, MILESTONES, STATUS_CREATED, TRANSITIONS


def without_deletes(df: DataFrame, op_col: str = "__op") -> DataFrame:
    """Rows whose operation is not a delete (``d``)."""
    return df.where(~F.col(op_col).eqNullSafe("d"))


def _milestone_millis(milestones, status_col, created_col, updated_col) -> list[Column]:
    out = []
    for status, name in milestones:
        source = created_col if status == STATUS_CREATED else updated_col
        out.append(F.max(F.when(F.col(status_col) == status, F.col(source))).alias(name))
    return out


def pivot_milestones_millis(
    changes: DataFrame,
    keys: Sequence[str] = ("order_id", "customer_id"),
    milestones=MILESTONES,
    status_col: str = "status_id",
    created_col: str = "created_at",
    updated_col: str = "updated_at",
) -> DataFrame:
    """Latest epoch-millisecond time of each milestone per group.

    The created status takes ``created_col``; every other status takes
    ``updated_col``. A status never seen gives NULL. Repeated rows do not
    change a maximum, so redeliveries need no deduplication here.
    """
    return changes.groupBy(*keys).agg(
        *_milestone_millis(milestones, status_col, created_col, updated_col)
    )


def pivot_milestones(
    changes: DataFrame,
    keys: Sequence[str] = ("order_id", "customer_id"),
    milestones=MILESTONES,
    status_col: str = "status_id",
    created_col: str = "created_at",
    updated_col: str = "updated_at",
) -> DataFrame:
    """Latest time of each milestone per group, as second-precision timestamps."""
    wide = pivot_milestones_millis(changes, keys, milestones, status_col, created_col, updated_col)
    return wide.select(
        *keys, *[to_second_precision(name).alias(name) for _, name in milestones]
    )


def order_lifecycle(
    changes: DataFrame,
    keys: Sequence[str] = ("order_id", "customer_id"),
    milestones=MILESTONES,
    transitions=TRANSITIONS,
) -> DataFrame:
    """Milestones plus signed minute-boundary durations between status pairs.

    ``changes`` are order change rows without deletes. A duration from
    milestone ``a`` to ``b`` is ``floor(b / 60) - floor(a / 60)`` over epoch
    seconds, NULL when either end is NULL; it may be negative when a status
    repeats. One shuffle: the grouped aggregate.
    """
    wide = pivot_milestones_millis(changes, keys, milestones)
    return finish_lifecycle(wide, keys, milestones, transitions)


def finish_lifecycle(
    wide: DataFrame,
    keys: Sequence[str] = ("order_id", "customer_id"),
    milestones=MILESTONES,
    transitions=TRANSITIONS,
) -> DataFrame:
    """Report columns from per-group milestone maxima in epoch milliseconds."""
    by_status = dict(milestones)
    durations = [
        (floor_div(by_status[b], 60000) - floor_div(by_status[a], 60000)).alias(name)
        for name, a, b in transitions
    ]
    return wide.select(
        *keys,
        *[to_second_precision(name).alias(name) for _, name in milestones],
        *durations,
    )


def transition_quantiles(
    lifecycle: DataFrame,
    transitions=TRANSITIONS,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    names: Sequence[str] = ("p50", "p90", "p99"),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of each duration column, one row per transition.

    All duration columns are aggregated side by side with
    ``percentile_approx``, a mergeable sketch, and the one result row is turned
    into a row per transition, so an empty report has all rows too.
    ``accuracy`` 10000 bounds the rank error by n / 10000. A transition
    without values has n = 0 and NULL quantiles.
    """
    aggregates = []
    for name, _, _ in transitions:
        minutes = F.col(name).cast("long")
        aggregates += [F.count(minutes).alias(f"{name}_n"),
                       F.percentile_approx(minutes, list(quantiles), accuracy).alias(f"{name}_q")]
    rows = F.array(*[
        F.struct(F.lit(name).alias("transition"), F.col(f"{name}_n").alias("n"),
                 *[F.get(f"{name}_q", F.lit(i)).alias(q) for i, q in enumerate(names)])
        for name, _, _ in transitions
    ])
    return lifecycle.agg(*aggregates).select(F.inline(rows))


def status_paths(
    changes: DataFrame,
    key: str = "order_id",
    order_by: Sequence[str] = ("__EVENT_TS", "seq"),
    status_col: str = "status_id",
) -> DataFrame:
    """Each key's status ids as one array, ordered by ``order_by``."""
    ordered = F.array_sort(F.collect_list(F.struct(*order_by, status_col)))
    return changes.groupBy(key).agg(
        F.transform(ordered, lambda x: x[status_col]).alias("status_path")
    )


def classify_paths(
    paths: DataFrame, allowed=ALLOWED_PATHS, path_col: str = "status_path"
) -> DataFrame:
    """Label each status path ``complete``, ``in_progress`` or ``invalid``.

    ``complete``: equal to an allowed path (an exact match wins).
    ``in_progress``: a non-empty proper prefix of an allowed path.
    """
    allowed_col = F.array(*[F.array(*[F.lit(s) for s in p]) for p in allowed])
    path = F.col(path_col)
    complete = F.exists(allowed_col, lambda p: p == path)
    prefix = F.exists(
        allowed_col,
        lambda p: (F.size(path) > 0)
        & (F.size(path) < F.size(p))
        & (F.slice(p, F.lit(1), F.size(path)) == path),
    )
    label = (
        F.when(F.coalesce(complete, F.lit(False)), "complete")
        .when(F.coalesce(prefix, F.lit(False)), "in_progress")
        .otherwise("invalid")
    )
    return paths.withColumn("label", label)
