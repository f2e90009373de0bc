"""Package names that differ by one typing slip, found by joining names on what is left without one letter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def folded(name: Column) -> Column:
    """A package name in lower case with every run of ``-``, ``_`` and ``.`` as one ``-``."""
    return F.regexp_replace(F.lower(name), "[-_.]+", "-")


def lookalikes(names: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of distinct names in column ``name`` that one slip turns into each other.

    A slip adds, leaves out or replaces a letter or swaps two neighbours. Each
    name meets the others at itself and at what is left of it without one
    letter. Two names that both lost a letter look alike if it stood at the same
    place (replaced), or at the next place and is the same letter (swapped).
    """
    without = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.struct(
        F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))).alias("rest"),
        i.alias("at"), F.substring("name", i, F.lit(1)).alias("letter")))
    whole = F.array(F.struct(F.col("name").alias("rest"), F.lit(0).alias("at"), F.lit("").alias("letter")))
    ways = names.select("name", F.inline(F.concat(whole, F.when(F.length("name") > 0, without).otherwise(F.array()))))
    a, b = ways.alias("a"), ways.alias("b")
    apart = F.abs(F.col("a.at") - F.col("b.at"))
    both_cut = (F.col("a.at") > 0) & (F.col("b.at") > 0)
    slip = ~both_cut | (apart == 0) | ((apart == 1) & (F.col("a.letter") == F.col("b.letter")))
    met = a.join(b, (F.col("a.rest") == F.col("b.rest")) & (F.col("a.name") < F.col("b.name")) & slip)
    return met.select(F.col("a.name").alias("a"), F.col("b.name").alias("b")).distinct()


def lookalike_names(package_versions: DataFrame, downloads: DataFrame, system: str = "PYPI") -> DataFrame:
    """Names one slip apart with their downloads, the more downloaded one as ``original``, largest first."""
    names = package_versions.filter(F.col("System") == system).select(folded(F.col("Name")).alias("name")).distinct()
    loads = downloads.select(folded(F.col("package_name")).alias("name"), "total_downloads").groupBy("name").agg(
        F.sum("total_downloads").alias("n"))
    pairs = lookalikes(names)
    for side in ("a", "b"):
        pairs = pairs.join(loads.select(F.col("name").alias(side), F.col("n").alias(f"{side}_n")), side, "left")
    ranked = pairs.select(F.array_sort(F.array(*(F.struct((-F.coalesce(f"{s}_n", F.lit(0))).alias("n"), F.col(s).alias("name"))
                                                 for s in ("a", "b")))).alias("p"))
    return ranked.select(F.col("p")[0]["name"].alias("original"), F.col("p")[1]["name"].alias("lookalike"),
                         (-F.col("p")[0]["n"]).alias("original_downloads"), (-F.col("p")[1]["n"]).alias("lookalike_downloads")
                         ).orderBy(F.desc("original_downloads"))
