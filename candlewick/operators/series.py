"""Order-aware building blocks that spread one long series over many tasks.

Market series are defined by row position: "the 20 rows ending here", "the
previous close", "the running total since the first bar".  The obvious Spark
spelling, ``Window.partitionBy("symbol").orderBy("ts")``, sends a whole series
to one task, and a single hot symbol can hold a large share of all rows.  The
helpers here keep every window bounded:

* :func:`ordinal` numbers the rows of each series (``idx`` 0-based, ``n`` the
  series length).  Rows are ranked inside calendar buckets, and a small table
  of bucket counts (one row per series and bucket) is prefix-summed and joined
  back.
* :func:`halo` cuts each series into blocks of consecutive rows and copies the
  few edge rows that bounded frames reach into the neighbouring block, so that
  ``lag``/``lead`` and sliding frames run per ``(series, block)``.
* :func:`running` computes exact running sums, maxima and last-non-null values
  per block and adds the carry from earlier blocks (a two-level scan over one
  summary row per block, so even a series with billions of rows never puts
  its block summaries into one task).
* :func:`affine` evaluates linear recurrences ``y[t] = g[t] + d[t] * y[t-1]``
  (exponential and Wilder averages, KAMA) the same way, without any UDF.

Block sizes come from the session configuration so a deployment can tune them
(``candlewick.series.haloRows``, ``candlewick.series.carryRows``,
``candlewick.series.carryFanout``, ``candlewick.series.bucket``); results never depend on them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HALO_ROWS_KEY = "candlewick.series.haloRows"
CARRY_ROWS_KEY = "candlewick.series.carryRows"
CARRY_FANOUT_KEY = "candlewick.series.carryFanout"
BUCKET_KEY = "candlewick.series.bucket"

DEFAULT_HALO_ROWS = 4096
DEFAULT_CARRY_ROWS = 512
DEFAULT_CARRY_FANOUT = 1024
DEFAULT_BUCKET = "day"

# Greatest sum of log decays in a block; ``exp`` of a double overflows beyond 709.
_LARGEST_EXPONENT = 600.0

_UNB = Window.unboundedPreceding


def _conf(df: DataFrame, key: str, default):
    value = df.sparkSession.conf.get(key, None)
    if value is None:
        return default
    return type(default)(value)


def ordinal(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time_col: str = "ts",
    dedup_on: str | None = None,
    bucket: str | Column | None = None,
) -> DataFrame:
    """Add ``idx`` (0-based position in the series) and ``n`` (series length).

    ``order`` must be a total order within a series.  With ``dedup_on`` only the
    first row (by ``order``) of each value of that column is kept, which is how
    a candle series keeps the smallest ``candle_id`` per ``ts``; the column must
    be constant within a time bucket (it is the time column itself in practice).
    ``bucket`` is a calendar unit or, for series not ordered by time, a column that
    never falls along the series.
    """
    if not isinstance(bucket, Column):
        bucket = F.date_trunc(bucket or _conf(df, BUCKET_KEY, DEFAULT_BUCKET), F.col(time_col))
    keys = list(keys)
    d = df.withColumn("_bkt", bucket)
    w = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    if dedup_on is not None:
        d = d.withColumn("_prev", F.lag(dedup_on).over(w))
        d = d.filter(~F.col("_prev").eqNullSafe(F.col(dedup_on))).drop("_prev")
    d = d.withColumn("_rn", F.row_number().over(w))
    counts = d.groupBy(*keys, "_bkt").agg(F.count(F.lit(1)).alias("_cnt"))
    per_series = Window.partitionBy(*keys)
    counts = counts.select(
        *keys,
        "_bkt",
        F.coalesce(
            F.sum("_cnt").over(per_series.orderBy("_bkt").rowsBetween(_UNB, -1)),
            F.lit(0),
        ).alias("_off"),
        F.sum("_cnt").over(per_series).alias("n"),
    )
    out = d.join(counts, [*keys, "_bkt"])
    return out.withColumn("idx", (F.col("_off") + F.col("_rn") - 1).cast("long")).drop(
        "_bkt", "_rn", "_off"
    )


def halo(
    df: DataFrame,
    keys: Sequence[str],
    build: Callable[[DataFrame, Window], DataFrame],
    back: int = 0,
    ahead: int = 0,
    rows: int | None = None,
) -> DataFrame:
    """Run bounded-frame window logic over row blocks of each series.

    ``build(frame, w)`` receives the rows plus halo copies and the window
    ``partitionBy(*keys, block).orderBy("idx")``; it may use ``lag``, ``lead``
    and frames that reach at most ``back`` rows behind and ``ahead`` rows in
    front of a row, or group by ``keys`` and ``_blk``.  Only each block's own rows
    (``_home``) are returned.

    Called inside ``build`` of another call, it works on the blocks as they are, without
    a shuffle.  The outer ``back`` and ``ahead`` must then cover those of the whole chain.
    """
    if "_home" in df.columns:
        return build(df, Window.partitionBy(*keys, "_blk").orderBy("idx"))
    size = max(rows or _conf(df, HALO_ROWS_KEY, DEFAULT_HALO_ROWS), back, ahead, 1)
    blk = F.expr(f"idx div {size}")
    pos = F.expr(f"idx % {size}")
    copies = F.array(
        F.struct(blk.alias("b"), F.lit(True).alias("home")),
        F.when(pos >= size - back, F.struct((blk + 1).alias("b"), F.lit(False).alias("home"))),
        F.when(
            (pos < ahead) & (blk > 0),
            F.struct((blk - 1).alias("b"), F.lit(False).alias("home")),
        ),
    )
    d = df.withColumn("_copy", F.explode(F.filter(copies, lambda c: c.isNotNull())))
    d = d.withColumn("_blk", F.col("_copy.b")).withColumn("_home", F.col("_copy.home")).drop(
        "_copy"
    )
    w = Window.partitionBy(*keys, "_blk").orderBy("idx")
    out = build(d, w)
    return out.filter(F.col("_home")).drop("_blk", "_home")


def running(
    df: DataFrame,
    keys: Sequence[str],
    specs: dict[str, tuple[str, Column]],
    rows: int | None = None,
) -> DataFrame:
    """Exact running aggregates from the first row of each series.

    ``specs`` maps an output column to ``(kind, column)`` with kind ``sum``
    (nulls count as 0), ``prod`` (nulls count as 1), ``max``, ``min`` or
    ``last`` (last non-null value, null before the first one).
    """
    size = rows or _conf(df, CARRY_ROWS_KEY, DEFAULT_CARRY_ROWS)
    keys = list(keys)
    d = df.withColumn("_cblk", F.expr(f"idx div {size}"))
    for out, (_, c) in specs.items():
        d = d.withColumn(f"_v_{out}", c)
    w = Window.partitionBy(*keys, "_cblk").orderBy("idx").rowsBetween(_UNB, 0)
    local = {
        "sum": lambda c: F.sum(c).over(w),
        "prod": lambda c: F.product(c).over(w),
        "max": lambda c: F.max(c).over(w),
        "min": lambda c: F.min(c).over(w),
        "last": lambda c: F.last(c, ignorenulls=True).over(w),
    }
    block = {
        "sum": lambda c: F.sum(c),
        "prod": lambda c: F.product(c),
        "max": lambda c: F.max(c),
        "min": lambda c: F.min(c),
        "last": lambda c: F.max_by(c, F.when(c.isNotNull(), F.col("idx"))),
    }
    scan = {
        "sum": lambda c, w: F.sum(c).over(w),
        "prod": lambda c, w: F.product(c).over(w),
        "max": lambda c, w: F.max(c).over(w),
        "min": lambda c, w: F.min(c).over(w),
        "last": lambda c, w: F.last(c, ignorenulls=True).over(w),
    }
    # Earlier-block carries are a two-level scan: over super-blocks of ``fanout``
    # blocks per series, then over the blocks inside each super-block, so no
    # window partition holds more than about n / (rows * fanout) summary rows.
    fanout = _conf(df, CARRY_FANOUT_KEY, DEFAULT_CARRY_FANOUT)
    summary = d.groupBy(*keys, "_cblk").agg(
        *[block[k](F.col(f"_v_{o}")).alias(f"_b_{o}") for o, (k, _) in specs.items()]
    ).withColumn("_sblk", F.expr(f"_cblk div {fanout}"))
    regroup = {
        "sum": lambda c: F.sum(c),
        "prod": lambda c: F.product(c),
        "max": lambda c: F.max(c),
        "min": lambda c: F.min(c),
        "last": lambda c: F.max_by(c, F.when(c.isNotNull(), F.col("_cblk"))),
    }
    upper = summary.groupBy(*keys, "_sblk").agg(
        *[regroup[k](F.col(f"_b_{o}")).alias(f"_s_{o}") for o, (k, _) in specs.items()]
    )
    before_super = Window.partitionBy(*keys).orderBy("_sblk").rowsBetween(_UNB, -1)
    upper = upper.select(
        *keys, "_sblk", *[scan[k](F.col(f"_s_{o}"), before_super).alias(f"_u_{o}") for o, (k, _) in specs.items()]
    )
    before_block = Window.partitionBy(*keys, "_sblk").orderBy("_cblk").rowsBetween(_UNB, -1)
    summary = summary.select(
        *keys, "_cblk", "_sblk",
        *[scan[k](F.col(f"_b_{o}"), before_block).alias(f"_w_{o}") for o, (k, _) in specs.items()],
    ).join(upper, [*keys, "_sblk"], "left")
    carries = []
    for o, (k, _) in specs.items():
        inside, outside = F.col(f"_w_{o}"), F.col(f"_u_{o}")
        either = inside.isNotNull() | outside.isNotNull()
        if k == "sum":
            c = F.when(either, F.coalesce(inside, F.lit(0)) + F.coalesce(outside, F.lit(0)))
        elif k == "prod":
            c = F.when(either, F.coalesce(inside, F.lit(1.0)) * F.coalesce(outside, F.lit(1.0)))
        elif k == "max":
            c = F.greatest(inside, outside)
        elif k == "min":
            c = F.least(inside, outside)
        else:
            c = F.coalesce(inside, outside)
        carries.append(c.alias(f"_c_{o}"))
    summary = summary.select(*keys, "_cblk", *carries)
    for out, (kind, _) in specs.items():
        d = d.withColumn(f"_l_{out}", local[kind](F.col(f"_v_{out}")))
    d = d.join(summary, [*keys, "_cblk"])
    for out, (kind, _) in specs.items():
        lv, cv = F.col(f"_l_{out}"), F.col(f"_c_{out}")
        if kind == "sum":
            value = F.coalesce(lv, F.lit(0)) + F.coalesce(cv, F.lit(0))
        elif kind == "prod":
            value = F.coalesce(lv, F.lit(1.0)) * F.coalesce(cv, F.lit(1.0))
        elif kind == "max":
            value = F.greatest(lv, cv)
        elif kind == "min":
            value = F.least(lv, cv)
        else:
            value = F.coalesce(lv, cv)
        d = d.withColumn(out, value)
    helpers = [c for c in d.columns if c.startswith(("_v_", "_l_", "_c_"))]
    return d.drop("_cblk", *helpers)


def _end(z: Column, l: Column) -> Column:
    return F.struct(z.alias("z"), l.alias("l"))


def _carry_step(name: str) -> Callable[[Column, Column], Column]:
    """Remember what has reached a block, then add the block's own end to it."""

    def step(acc: Column, row: Column) -> Column:
        end, own = acc["end"], row[name]
        return F.struct(F.array_append(acc["seen"], end).alias("seen"),
                        _end(own["z"] + F.exp(own["l"]) * end["z"], end["l"] + own["l"]).alias("end"))

    return step


def _carried(ends: DataFrame, group: Sequence[str], order: str, outs: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Carry the end values of consecutive blocks forward inside each group.

    ``ends`` has one row per block with structs ``_e_<out>`` of end value ``z`` and log
    decay ``l``.  Returns what reaches each block from the group's earlier ones, as
    ``_b_<out>``, and the same structs for each group as a whole.
    """
    rows = ends.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct(order, *[f"_e_{o}" for o in outs]))).alias("_rows"))
    for out in outs:
        start = F.struct(F.array().cast("array<struct<z:double,l:double>>").alias("seen"),
                         _end(F.lit(0.0), F.lit(0.0)).alias("end"))
        rows = rows.withColumn(f"_f_{out}", F.aggregate("_rows", start, _carry_step(f"_e_{out}")))
    seen = F.arrays_zip(F.col(f"_rows.{order}").alias(order), *[F.col(f"_f_{o}.seen").alias(f"_b_{o}") for o in outs])
    before = rows.select(*group, F.explode(seen).alias("_x")).select(*group, "_x.*")
    return before, rows.select(*group, *[F.col(f"_f_{o}.end").alias(f"_e_{o}") for o in outs])


def affine(
    df: DataFrame,
    keys: Sequence[str],
    specs: dict[str, tuple[Column, Column, float]],
    rows: int | None = None,
) -> DataFrame:
    """Linear recurrences ``y[t] = g[t] + exp(l[t]) * y[t-1]`` with ``y[-1] = 0``.

    ``specs`` maps an output column to ``(g, l, max_decay)``: ``l`` is the log
    of the decay factor (``<= 0``), and ``max_decay`` the greatest ``-l``.  A row
    with ``g = x`` and ``l = 0`` restarts nothing but passes the value through,
    so an exponential average seeded with its first input is ``g = x, l = 0`` on
    the first row and ``g = a*x, l = log(1-a)`` afterwards.

    Within a block of ``rows`` rows the result is ``D[j] * sum(g[k] / D[k])`` with
    ``D`` the running product of the decay factors; a running sum of their logs would
    lose digits along the block.  Blocks are short enough for ``1 / D`` not to overflow.  Every earlier block counts, however far back: blocks
    are carried forward inside super-blocks, and those along the series.
    """
    steepest = max(max_decay for _, _, max_decay in specs.values())
    size = max(1, min(rows or _conf(df, CARRY_ROWS_KEY, DEFAULT_CARRY_ROWS), int(_LARGEST_EXPONENT / steepest)))
    keys = list(keys)
    d = df.withColumn("_cblk", F.expr(f"idx div {size}"))
    w = Window.partitionBy(*keys, "_cblk").orderBy("idx").rowsBetween(_UNB, 0)
    d = d.withColumns({f"_g_{out}": F.coalesce(g, F.lit(0.0)) for out, (g, _, _) in specs.items()}
                      | {f"_lg_{out}": F.coalesce(lg, F.lit(0.0)) for out, (_, lg, _) in specs.items()})
    d = d.withColumns({f"_D_{out}": F.product(F.exp(f"_lg_{out}")).over(w) for out in specs})
    d = d.withColumns({
        f"_z_{out}": F.col(f"_D_{out}") * F.sum(F.col(f"_g_{out}") / F.col(f"_D_{out}")).over(w) for out in specs})
    summary = d.groupBy(*keys, "_cblk").agg(
        *[
            F.max_by(F.struct(F.col(f"_z_{o}").alias("z"), F.log(f"_D_{o}").alias("l")), "idx").alias(
                f"_e_{o}"
            )
            for o in specs
        ]
    )
    fanout = _conf(df, CARRY_FANOUT_KEY, DEFAULT_CARRY_FANOUT)
    inside, ends = _carried(summary.withColumn("_sblk", F.expr(f"_cblk div {fanout}")), [*keys, "_sblk"], "_cblk", list(specs))
    outside, _ = _carried(ends, keys, "_sblk", list(specs))
    outside = outside.select(*keys, "_sblk", *[F.col(f"_b_{o}.z").alias(f"_u_{o}") for o in specs])
    summary = inside.join(outside, [*keys, "_sblk"]).select(*keys, "_cblk", *[
        (F.col(f"_b_{o}.z") + F.exp(f"_b_{o}.l") * F.col(f"_u_{o}")).alias(f"_c_{o}") for o in specs])
    d = d.join(summary, [*keys, "_cblk"])
    d = d.withColumns({out: F.col(f"_z_{out}") + F.col(f"_D_{out}") * F.col(f"_c_{out}") for out in specs})
    helpers = [c for c in d.columns if c.startswith(("_g_", "_lg_", "_D_", "_z_", "_c_"))]
    return d.drop("_cblk", *helpers)


def ema_terms(x: Column, alpha: float, first: Column) -> tuple[Column, Column, float]:
    """Recurrence terms of an exponential average seeded with its first input.

    ``first`` marks the row where the average starts (its value equals the
    input there); rows before it, or with a null input, keep the previous value.
    """
    decay = math.log1p(-alpha)
    valid = x.isNotNull()
    g = F.when(first & valid, x).when(valid, F.lit(alpha) * x).otherwise(F.lit(0.0))
    lg = F.when(first | ~valid, F.lit(0.0)).otherwise(F.lit(decay))
    return g, lg, -decay


def span_alpha(span: float) -> float:
    return 2.0 / (span + 1.0)
