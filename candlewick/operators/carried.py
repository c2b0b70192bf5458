"""Indicators that carry values along a whole series, many of them in the same passes.

An exponential average or a running total shuffles its input and reads it twice, and often feeds
the next average.  One indicator after the other, that takes several passes over the rows for each.
So an indicator only says what it needs, as a :class:`Chain` of steps, and :func:`carry` takes the
first steps of all its chains together, then all second steps, and so on.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce, wraps
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.bars import SERIES
from candlewick.operators.series import affine, ema_terms, halo, running
from candlewick.session import cut_lineage


class Average(NamedTuple):
    """An exponential average of ``x``, seeded on the row where ``start`` is true or else with the first value."""

    x: Column
    alpha: float
    start: Column | None = None


class Step(NamedTuple):
    """Columns from at most ``back`` earlier rows, then what is carried along the series and may read them.

    ``totals`` are specs of :func:`running` and ``recurrences`` those of :func:`affine`.
    """

    slide: Callable[[DataFrame, Window], DataFrame] | None = None
    back: int = 0
    averages: Mapping[str, Average] = {}
    recurrences: Mapping[str, tuple[Column, Column, float]] = {}
    totals: Mapping[str, tuple[str, Column]] = {}


class Chain(NamedTuple):
    """Steps whose new columns all begin with ``prefix``, and the outputs made of them."""

    prefix: str
    steps: Sequence[Step]
    outs: Mapping[str, Column]


def averaged(df: DataFrame, keys: Sequence[str], averages: Mapping[str, Average],
             recurrences: Mapping[str, tuple[Column, Column, float]] | None = None) -> DataFrame:
    """Add exponential averages ``y = a*x + (1-a)*y'`` and other linear recurrences.

    A null input keeps the previous value and gives a null output.
    """
    late = {out: a.x for out, a in averages.items() if a.start is None}
    if late:
        df = df.join(df.groupBy(*keys).agg(*[
            F.min(F.when(x.isNotNull(), F.col("idx"))).alias(f"_first{out}") for out, x in late.items()]), list(keys))
    terms = dict(recurrences or {})
    for out, a in averages.items():
        terms[out] = ema_terms(a.x, a.alpha, F.col("idx") == F.col(f"_first{out}") if a.start is None else a.start)
    d = affine(df, keys, terms).drop(*[f"_first{out}" for out in late])
    return d.withColumns({out: F.when(a.x.isNotNull(), F.col(out)) for out, a in averages.items()})


def carry(df: DataFrame, keys: Sequence[str], chains: Mapping[str, Chain]) -> DataFrame:
    """Add the outputs of all chains, each named with its key in ``chains`` before it."""
    d = df
    for k in range(max(len(c.steps) for c in chains.values())):
        if k:
            d = cut_lineage(d)
        steps = [c.steps[k] for c in chains.values() if k < len(c.steps)]
        slides = [s.slide for s in steps if s.slide]
        if slides:
            d = halo(d, keys, lambda part, w: reduce(lambda x, slide: slide(x, w), slides, part),
                     back=max(s.back for s in steps))
        averages = {out: a for s in steps for out, a in s.averages.items()}
        recurrences = {out: r for s in steps for out, r in s.recurrences.items()}
        totals = {out: t for s in steps for out, t in s.totals.items()}
        if len(slides) > 1 and (averages or recurrences or totals):
            d = cut_lineage(d)  # what is carried reads its input several times
        if totals:
            d = running(d, keys, totals)
        if averages or recurrences:
            d = averaged(d, keys, averages, recurrences)
        for name, c in chains.items():
            if len(c.steps) == k + 1:
                d = d.withColumns({f"{name}{out}": x for out, x in c.outs.items()})
                d = d.drop(*[x for x in d.columns if x.startswith(c.prefix)])
    return d


def carried(chain: Callable[..., Chain]) -> Callable[..., DataFrame]:
    """Turn a function that returns a chain into an operator on a series frame; ``operator.chain`` is the function."""

    @wraps(chain)
    def operator(df: DataFrame, *args, keys: Sequence[str] = SERIES, **kwargs) -> DataFrame:
        return carry(df, keys, {"": chain(*args, **kwargs)})

    operator.chain = chain
    return operator
