"""Ordered look-backs over keys whose rows may not fit in one task.

``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one task; one
key holding a third of the data would then hold up the whole job. These helpers
split each key into time chunks: the window runs per (key, chunk), and a small
per-chunk summary (bounded by the number of chunks, not by the data) carries
the value across chunk boundaries. The summary joins back on (key, chunk), the
same distribution the window already uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_chunk(df: DataFrame, time_ms: str | Column, chunk_ms: int, name: str = "chunk") -> DataFrame:
    t = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    return df.withColumn(name, F.floor(t / F.lit(chunk_ms)).cast("bigint"))


def _carried_into(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with the columns of their chunk's summary; null keys are keys like any other."""
    names = {k: f"_{k}_of_chunk" for k in keys}
    same = [F.col(k).eqNullSafe(F.col(other)) for k, other in names.items()]
    return rows.join(summary.withColumnsRenamed(names), same, "left").drop(*names.values())


def previous_row(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                 chunk: str = "chunk", out: str = "previous") -> DataFrame:
    """Add ``out``: a struct of the ``carry`` columns of the previous row in ``order`` per key.

    Null for each key's first row. ``df`` must hold the ``chunk`` column, which
    must not decrease along ``order``.
    """
    order_cols = [F.col(c) for c in order]
    in_chunk = Window.partitionBy(*keys, chunk).orderBy(*order_cols)
    rows = df.withColumn(out, F.lag(F.struct(*carry)).over(in_chunk))
    last = (df.groupBy(*keys, chunk)
            .agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last")))
    carried = last.select(
        *keys, chunk,
        F.lag("_last").over(Window.partitionBy(*keys).orderBy(chunk)).alias("_carried"))
    return (_carried_into(rows, carried, [*keys, chunk])
            .withColumn(out, F.coalesce(F.col(out), F.col("_carried")))
            .drop("_carried"))


def latest_at(rows: DataFrame, lookups: DataFrame, keys: list[str], time_ms: str, order: list[str], carry: list[str],
              chunk_ms: int, out: str = "latest") -> DataFrame:
    """As-of join: ``lookups`` with ``out``, the ``carry`` columns of the last row per key at or before their time.

    Both frames have ``keys`` and ``time_ms``; among rows of one time, the last by ``order``
    counts. Null if there is none, however far back. Rows and lookups are merged per (key,
    chunk) in one sorted pass; where a chunk has no earlier row, the last one of the chunks
    before is carried into it, also over chunks without any.
    """
    found = F.struct(*carry)
    merged = with_chunk(
        rows.select(*keys, F.col(time_ms).alias("_ms"), F.lit(False).alias("_is_lookup"), F.struct(*order).alias("_order"),
                    found.alias("_found")).unionByName(
            lookups.select(*keys, F.col(time_ms).alias("_ms"), F.lit(True).alias("_is_lookup"),
                           F.struct(*lookups.columns).alias("_lookup")), allowMissingColumns=True), "_ms", chunk_ms, "_chunk")
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy("_ms", "_is_lookup", "_order")
    seen = merged.withColumn(out, F.last("_found", ignorenulls=True).over(in_chunk)).filter("_is_lookup")
    # One row for each key and chunk, also for chunks with lookups only.
    ends = merged.groupBy(*keys, "_chunk").agg(
        F.max_by("_found", F.when(~F.col("_is_lookup"), F.struct("_ms", "_order"))).alias("_end"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "_chunk", F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    return _carried_into(seen, carried, [*keys, "_chunk"]).select("_lookup.*", F.coalesce(out, "_carried").alias(out))


def running_max_before(df: DataFrame, keys: list[str], order: list[str], value: str,
                       chunk: str = "chunk", out: str = "max_before") -> DataFrame:
    """Add ``out``: the largest ``value`` among rows strictly before each row in ``order``.

    Null for the first row of each key.
    """
    order_cols = [F.col(c) for c in order]
    in_chunk = (Window.partitionBy(*keys, chunk).orderBy(*order_cols)
                .rowsBetween(Window.unboundedPreceding, -1))
    rows = df.withColumn(out, F.max(value).over(in_chunk))
    per_chunk = df.groupBy(*keys, chunk).agg(F.max(value).alias("_chunk_max"))
    earlier = (Window.partitionBy(*keys).orderBy(chunk)
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_chunk.select(*keys, chunk, F.max("_chunk_max").over(earlier).alias("_carried"))
    return (_carried_into(rows, carried, [*keys, chunk])
            .withColumn(out, F.greatest(F.col(out), F.col("_carried")))
            .drop("_carried"))


def running_total_before(df: DataFrame, keys: list[str], value: str, chunk: str = "chunk") -> DataFrame:
    """Add ``before_<chunk>``, the sum of ``value`` over the earlier chunks of each key, and ``all``, that over every chunk."""
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*keys, chunk).agg(F.sum(value).alias("_sum")).select(
        *keys, chunk, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias(f"before_{chunk}"),
        F.sum("_sum").over(whole).alias("all"))
    return _carried_into(df, sums, [*keys, chunk])


def _merged(a: Column, b: Column) -> Column:
    """Count, mean and summed squared deviation of two sets of values together."""
    n, apart = a.n + b.n, b.mean - a.mean
    return F.when(a.n == 0, b).when(b.n == 0, a).otherwise(F.struct(
        n.alias("n"), (a.mean + apart * b.n / n).alias("mean"), (a.m2 + b.m2 + apart * apart * a.n * b.n / n).alias("m2")))


def running_windows(rows: DataFrame, key: str, value: str, order: list[str], size_ms: int, slide_ms: int,
                    block_ms: int, deviation: bool = False) -> DataFrame:
    """Each row once for each of its hopping windows, with the window's statistics up to and including the row.

    Adds ``window_ms`` (start), ``values`` (count) and ``mean``, ``previous_mean`` before the row
    (null for the first value) and, with ``deviation``, the sample ``deviation`` (0 below two values
    and for equal ones). Null values count in none of them.

    Rows are sorted once, in blocks of time that all windows share; ``block_ms`` divides
    ``slide_ms``. The sums of a window's earlier blocks are added from a table of blocks, whose
    size does not depend on the number of rows. So no task holds a whole window of a busy key.
    """
    first = F.lit(size_ms - slide_ms)
    blocks = with_chunk(rows, order[0], block_ms, "_block")
    in_block = Window.partitionBy(key, "_block").orderBy(*order)
    running = {"_n": F.count(value).over(in_block), "_total": F.sum(value).over(in_block),
               "_previous": F.sum(value).over(in_block.rowsBetween(Window.unboundedPreceding, -1))}
    ends = {"n": F.count(value), "total": F.sum(value)}
    if deviation:
        spread = lambda n, mean, variance: F.struct(
            n.alias("n"), F.coalesce(mean, F.lit(0.0)).alias("mean"), F.coalesce(variance * n, F.lit(0.0)).alias("m2"))
        running |= {"_spread": spread(F.count(value).over(in_block), F.avg(value).over(in_block), F.var_pop(value).over(in_block)),
                    "_low": F.min(value).over(in_block), "_high": F.max(value).over(in_block)}
        ends |= {"spread": spread(F.count(value), F.avg(value), F.var_pop(value)), "low": F.min(value), "high": F.max(value)}
    latest = F.floor(F.col("_block") * block_ms / slide_ms).cast("bigint") * slide_ms
    summed = blocks.groupBy(key, "_block").agg(*(total.alias(name) for name, total in ends.items())).withColumn(
        "window_ms", F.explode(F.sequence(latest - first, latest, F.lit(slide_ms).cast("bigint"))))
    earlier = Window.partitionBy(key, "window_ms").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"), F.sum("total").over(earlier).alias("total")]
    if deviation:
        before += [F.collect_list("spread").over(earlier).alias("spreads"), F.min("low").over(earlier).alias("low"),
                   F.max("high").over(earlier).alias("high")]
    carried = summed.select(key, "_block", F.struct("window_ms", *before).alias("_before")).groupBy(key, "_block").agg(
        F.collect_list("_before").alias("_windows"))
    found = _carried_into(blocks.withColumns(running), carried, [key, "_block"]).withColumn(
        "_w", F.explode("_windows")).drop("_windows", "_block")
    n, total = F.col("_w.n") + F.col("_n"), F.coalesce("_w.total", F.lit(0)) + F.col("_total")
    counted = F.col(value).isNotNull().cast("int")
    # The sum before the row is not the sum minus the row, which would lose digits.
    rest = F.coalesce("_w.total", F.lit(0)) + F.coalesce("_previous", F.lit(0))
    out = {"window_ms": F.col("_w.window_ms"), "values": n, "mean": F.try_divide(total, n),
           "previous_mean": F.try_divide(rest, n - counted)}
    if deviation:
        none = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2"))
        m2 = _merged(F.aggregate("_w.spreads", none, _merged), F.col("_spread")).m2
        varied = F.least("_w.low", "_low") < F.greatest("_w.high", "_high")
        out["deviation"] = F.when(varied, F.sqrt(m2 / (n - 1))).otherwise(0.0)
    return found.withColumns(out).drop("_w", *running)
