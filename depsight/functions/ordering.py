"""Global order without a single-task window.

A window with no partition key sorts everything in one task. These helpers
range-partition the rows instead, run the window inside each range, and add
the totals of all earlier ranges, which are carried through a table with one
row per range (so its size is the partition count, not the data size).

The range boundaries come from a sample that Spark seeds per evaluation, so
two evaluations of one range repartitioning may cut the ranges differently.
The rows and the per-range table must agree on every row's range, so the
range-tagged rows are checkpointed once and every branch reads that copy; a
lost executor then re-reads the stored copy instead of re-cutting the ranges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from depsight.session import checkpoint_root


def _ranged(df: DataFrame, order_cols: list[str], n: int, out_col: str = "_range") -> DataFrame:
    """Rows range-partitioned on ``order_cols``, tagged with their range and stored once."""
    checkpoint_root(df.sparkSession)
    tagged = df.repartitionByRange(n, *order_cols).withColumn(out_col, F.spark_partition_id())
    return tagged.checkpoint(eager=True)


def running_total(df: DataFrame, order_col: str, value_col: str, out_col: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: sum of ``value_col`` over rows with ``order_col`` <= this row's.

    ``order_col`` must be unique (aggregate ties first); rows are processed in
    ranges of the order column, each range in its own task.
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = _ranged(df, [order_col], n)
    local = ranged.withColumn(
        "_local", F.sum(value_col).over(Window.partitionBy("_range").orderBy(order_col)
                                        .rowsBetween(Window.unboundedPreceding, 0)))
    totals = ranged.groupBy("_range").agg(F.sum(value_col).alias("_total"))
    offsets = totals.withColumn(
        "_offset", F.coalesce(F.sum("_total").over(Window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_range", "_offset")
    out = local.join(F.broadcast(offsets), "_range")
    return out.withColumn(out_col, F.col("_local") + F.col("_offset")).drop("_range", "_local", "_offset")


def row_index(df: DataFrame, order_cols: list[str], out_col: str = "row_index",
              partitions: int | None = None) -> DataFrame:
    """0-based position of each row in the order of ``order_cols`` (which must be unique)."""
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = _ranged(df, order_cols, n)
    local = ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_range").orderBy(*order_cols)) - 1)
    totals = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_total"))
    offsets = totals.withColumn(
        "_offset", F.coalesce(F.sum("_total").over(Window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_range", "_offset")
    out = local.join(F.broadcast(offsets), "_range")
    return out.withColumn(out_col, (F.col("_local") + F.col("_offset")).cast("bigint")).drop(
        "_range", "_local", "_offset")


def group_row_index(df: DataFrame, group_cols: list[str], order_cols: list[str],
                    out_col: str = "row_index") -> DataFrame:
    """0-based position of each row within its group, in the order of ``order_cols``."""
    idx = row_index(df, group_cols + order_cols, "_g_pos")
    starts = idx.groupBy(*group_cols).agg(F.min("_g_pos").alias("_g_start"))
    starts = starts.select(*[F.col(c).alias(f"_g_{i}") for i, c in enumerate(group_cols)], "_g_start")
    # a null group is a group too, so its rows match their start null-safely
    same = [idx[c].eqNullSafe(starts[f"_g_{i}"]) for i, c in enumerate(group_cols)]
    out = idx.join(starts, same).drop(*[f"_g_{i}" for i in range(len(group_cols))])
    return out.withColumn(out_col, F.col("_g_pos") - F.col("_g_start")).drop("_g_pos", "_g_start")


def neighbours(df: DataFrame, group_cols: list[str], order_col: str, kind_col: str,
               payload_col: str, partitions: int | None = None) -> DataFrame:
    """For every row: the last candidate at or before it and the first candidate after it.

    Candidates are rows with ``kind_col`` = 0 (they sort before queries, kind
    1, of the same order value); ``payload_col`` is null on query rows. Rows
    are range-partitioned on (group, order); a candidate in an earlier or
    later range is carried over through a table with one row per range and
    group.
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = _ranged(df, [*group_cols, order_col], n, "_r")
    w = Window.partitionBy("_r", *group_cols).orderBy(order_col, kind_col)
    # the next candidate is the last one seen from the other end: such a frame only
    # grows, while one that runs to the end of the partition is recomputed per row
    back = Window.partitionBy("_r", *group_cols).orderBy(F.desc(order_col), F.desc(kind_col))
    local = (ranged
             .withColumn("_prev", F.last(payload_col, ignorenulls=True).over(
                 w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_next", F.last(payload_col, ignorenulls=True).over(
                 back.rowsBetween(Window.unboundedPreceding, -1))))
    cand = ranged.filter(F.col(kind_col) == 0)
    edge = cand.groupBy("_r", *group_cols).agg(
        F.max_by(payload_col, F.struct(order_col, kind_col)).alias("_last"),
        F.min_by(payload_col, F.struct(order_col, kind_col)).alias("_first"))
    ranges = ranged.select("_r", *group_cols).distinct()
    edges = ranges.join(edge, ["_r", *group_cols], "left")
    wr = Window.partitionBy(*group_cols).orderBy("_r")
    carry = edges.select(
        "_r", *group_cols,
        F.last("_last", ignorenulls=True).over(wr.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry_prev"),
        F.first("_first", ignorenulls=True).over(wr.rowsBetween(1, Window.unboundedFollowing))
        .alias("_carry_next"))
    out = local.join(carry, ["_r", *group_cols], "left")
    return (out.withColumn("prev", F.coalesce("_prev", "_carry_prev"))
            .withColumn("next", F.coalesce("_next", "_carry_next"))
            .drop("_r", "_prev", "_next", "_carry_prev", "_carry_next"))


def running(df: DataFrame, groups: list[str], order_cols: list[str], agg: Callable, value_col: str,
            out_col: str) -> DataFrame:
    """Add ``out_col``: ``agg`` (``F.sum`` or ``F.max``) of a group's values up to this row in the order given.

    A popular group is spread over many ranges. What its earlier ranges come to
    is broadcast: only the first group of a range can begin before it, so that
    table has at most one row per range. Rows that tie in order share a range.
    """
    ranged = _ranged(df, [*groups, *order_cols], max(1, df.sparkSession.sparkContext.defaultParallelism))
    upto = Window.partitionBy("_range", *groups).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_range", *groups).agg(agg(value_col).alias("_part"))
    carry = parts.select(F.struct("_range", *groups).alias("_at"), agg("_part").over(earlier).alias("_carry")).filter(
        "_carry IS NOT NULL")
    local = ranged.withColumn(out_col, agg(value_col).over(upto)).withColumn("_here", F.struct("_range", *groups))
    out = local.join(F.broadcast(carry), F.col("_here") == F.col("_at"), "left")
    both = F.greatest(out_col, "_carry") if agg is F.max else F.col(out_col) + F.coalesce("_carry", F.lit(0))
    return out.withColumn(out_col, both).drop("_range", "_here", "_at", "_carry")


def group_quantiles(df: DataFrame, group: str, column: str, shares: list[float]) -> DataFrame:
    """(group, n, q): exact quantiles of each group's values, interpolated between neighbours.

    Values are counted first and their counts summed up in order over range
    partitions, so no task ever holds all values of a group. Nulls and NaN are
    left out; a group without any value has no row.
    """
    rows = df.select(F.struct(F.col(group).alias("g")).alias("_g"), F.col(column).cast("double").alias("_v"))
    counts = rows.filter(F.col("_v").isNotNull() & ~F.isnan("_v")).groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c"))
    upto = running(counts, ["_g"], ["_v"], F.sum, "_c", "_upto")
    placed = upto.join(upto.groupBy("_g").agg(F.max("_upto").alias("n")), "_g")

    def holds(rank: Column) -> Column:
        return (rank >= F.col("_upto") - F.col("_c")) & (rank < F.col("_upto"))
    places = F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(float(s)) * (F.col("n") - 1)).alias("p"))
                       for i, s in enumerate(shares)])
    hits = placed.withColumn("_p", F.explode(F.filter(places, lambda x: holds(F.floor(x["p"])) | holds(F.ceil(x["p"])))))
    at, low, high = F.col("_p.p"), F.floor("_p.p"), F.ceil("_p.p")
    found = hits.groupBy("_g", "n", F.col("_p.i").alias("i")).agg(
        F.max(F.when(holds(low), F.col("_v"))).alias("a"), F.max(F.when(holds(high), F.col("_v"))).alias("b"),
        F.max(at - low).alias("f"))
    value = F.struct("i", (F.col("a") + F.col("f") * (F.col("b") - F.col("a"))).alias("v"))
    return found.groupBy("_g", "n").agg(F.sort_array(F.collect_list(value)).alias("q")).select(
        F.col("_g.g").alias(group), "n", F.col("q.v").alias("q"))


def column_quantiles(df: DataFrame, columns: list[str], shares: list[float]) -> dict[str, list[float | None]]:
    """Exact quantiles of every column from one plan; None where a column has no value."""
    cells = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("v")) for c in columns])
    found = group_quantiles(df.select(F.explode(cells).alias("x")).select("x.*"), "name", "v", shares).collect()
    return dict.fromkeys(columns, [None] * len(shares)) | {r["name"]: r["q"] for r in found}


def exact_quantiles(df: DataFrame, column: str, shares: list[float]) -> list[float | None]:
    """Exact quantiles of one column; None without any value."""
    return column_quantiles(df, [column], shares)[column]
