"""Random forests of full-depth trees that are grown where the rows are.

A fully grown tree has about as many nodes as rows, so no process holds a
forest: what a study needs of it are the features' importances and the
predictions for rows known beforehand, and those are all that is kept. Nodes
with many rows are split from histograms summed over all tasks. Once a node is
down to ``LOCAL_ROWS`` rows, they are sent to one task, which grows the rest of
that branch and predicts for the rows that end there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from depsight.functions.ordering import running
from depsight.session import checkpoint_root, ship_package

#: A branch is grown in one task from this many sampled rows on.
LOCAL_ROWS = 100_000
#: Histogram cells that a task fills at a time.
CELLS_AT_ONCE = 100_000
#: Share of a node's sum of squares below which a difference is rounding.
TINY = 1e-12
#: Chances of up to 0, 1, 2 ... draws of a row in a bootstrap of many rows.
POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


@dataclass
class Tree:
    """Nodes by number: last cell that goes left (-1 where a node has no split), left child (the right one follows), mean."""
    cell: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: np.ndarray

    def ends(self, x: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The node without a split that each row comes to."""
        at, live = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(live):
            cell = self.cell[at[live]]
            live, cell = live[cell >= 0], cell[cell >= 0]
            at[live] = self.left[at[live]] + (x[live, owner[cell]] > cell)
        return at


def histograms(x: np.ndarray, node: np.ndarray, count: int, cells: int, *values: np.ndarray) -> list[np.ndarray]:
    """For each of ``values`` its sums by node and cell; a row falls into one cell of each feature."""
    key = (node[:, None] * cells + x).ravel()
    return [np.bincount(key, np.repeat(v, x.shape[1]), count * cells).reshape(count, cells) for v in values]


def best_splits(n: np.ndarray, s: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per node the cell after which a split takes most off the sum of squares, and how much; n: rows, s: their labels' sum."""
    first = owner == 0
    all_n, all_s = n[:, first].sum(axis=1, keepdims=True), s[:, first].sum(axis=1, keepdims=True)
    left_n, left_s = np.cumsum(n, axis=1) - owner * all_n, np.cumsum(s, axis=1) - owner * all_s
    right_n = all_n - left_n
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left_s ** 2 / left_n + (all_s - left_s) ** 2 / right_n - all_s ** 2 / all_n
    gain[(left_n <= 0) | (right_n <= 0)] = 0
    cell = gain.argmax(axis=1)
    return cell, gain[np.arange(len(cell)), cell]


def grow(x: np.ndarray, y: np.ndarray, w: np.ndarray, owner: np.ndarray, depth: int) -> tuple[Tree, np.ndarray]:
    """A tree over rows that count ``w`` times, level by level, and what each feature's splits took off the sum of squares."""
    levels, gains, cells = [], np.zeros(x.shape[1]), len(owner)
    node, begin, count = np.zeros(len(y), np.int64), 0, 1
    while count:
        wy = w * y
        n, s, q = (np.bincount(node, v, count) for v in (w, wy, wy * y))
        split, taken = np.full(count, -1), np.zeros(count)
        mixed = np.flatnonzero((q - s * s / n > TINY * q) & (len(levels) < depth))
        rank = np.full(count, -1)
        rank[mixed] = np.arange(len(mixed))
        order = np.argsort(rank[node], kind="stable")
        ranks, step = rank[node][order], max(1, CELLS_AT_ONCE // cells)
        for at in range(0, len(mixed), step):
            some, size = order[slice(*np.searchsorted(ranks, (at, at + step)))], min(step, len(mixed) - at)
            sums = histograms(x[some], rank[node[some]] - at, size, cells, w[some], wy[some])
            split[mixed[at:at + step]], taken[mixed[at:at + step]] = best_splits(*sums, owner)
        split[taken <= TINY * q] = -1
        inner = split >= 0
        np.add.at(gains, owner[split[inner]], taken[inner])
        left = np.where(inner, begin + count + 2 * (np.cumsum(inner) - 1), -1)
        levels.append((split, left, s / n, np.full(count, len(levels))))
        live = inner[node]
        x, y, w, node = x[live], y[live], w[live], node[live]
        right = x[np.arange(len(x)), owner[split[node]]] > split[node]
        begin, count, node = begin + count, 2 * int(inner.sum()), left[node] + right - begin - count
    return Tree(*map(np.concatenate, zip(*levels))), gains


def draws(row: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often a tree's bootstrap holds each row: a Poisson count from a hash of row, tree and seed."""
    def mixed(z: np.ndarray) -> np.ndarray:
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
        return z ^ (z >> np.uint64(31))
    start = mixed(np.array([(seed << 32) + tree + 1], np.uint64))
    uniform = (mixed(row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start) >> np.uint64(11)) / 2.0 ** 53
    return np.searchsorted(POISSON, uniform, side="right")


@dataclass
class Grown:
    """What is kept of a forest: importances by feature, depth of each tree, (R^2, mean absolute error) on training and other rows."""
    importances: np.ndarray
    depths: list[int]
    max_depth: int
    scores: dict[bool, tuple[float | None, float | None]] = field(default_factory=dict)


@dataclass
class Forest:
    """Settings of a random forest regression on all features."""
    features: list[str]
    label: str
    trees: int = 100
    seed: int = 42
    depth: int = 30
    bins: int = 64

    def fit(self, data: DataFrame) -> Grown:
        """One forest over all rows."""
        return self.fit_each(data.withColumns({"model": F.lit(0), "train": F.lit(True), "scored": F.lit(False)}))[0]

    def fit_each(self, data: DataFrame) -> dict[int, Grown]:
        """A forest for each ``model``, grown from its ``train`` rows and scored on its ``scored`` rows; none without training rows.

        Rows take their number, and so their part in each bootstrap, from the
        layout of ``data``: the same rows in the same layout give the same forests.
        """
        spark = data.sparkSession
        ship_package(spark)
        checkpoint_root(spark)
        rows = data.select(F.monotonically_increasing_id().alias("row"), F.col("model").cast("int"), "train", "scored",
                           F.col(self.label).cast("double").alias("y"),
                           F.array(*[F.col(f).cast("double") for f in self.features]).alias("x")).checkpoint(eager=True)
        sizes = {r["model"]: r["n"] for r in rows.filter("train").groupBy("model").agg(F.count(F.lit(1)).alias("n")).collect()}
        if not sizes:
            return {}
        rows, cuts = rows.filter(F.col("model").isin(*sizes)), self._cuts(rows, sizes)
        tops, gains = self._tops(rows, sizes, cuts)
        branches = self._branches(rows, cuts, tops)
        depths = {key: int(top.depth.max()) for key, top in tops.items()}
        for r in branches.select("model", "tree", "depth", "gains").filter("gains IS NOT NULL").collect():
            key = r["model"], r["tree"]
            gains[key], depths[key] = gains[key] + np.array(r["gains"]), max(depths[key], r["depth"])
        out = {}
        for model in sizes:
            shares = [g / g.sum() for (m, _), g in sorted(gains.items()) if m == model and g.sum() > 0]
            out[model] = Grown(np.sum(shares, axis=0) / self.trees if shares else np.zeros(len(self.features)),
                               [d for (m, _), d in sorted(depths.items()) if m == model], self.depth)
        said = branches.select(F.inline(F.arrays_zip("row", "prediction"))).groupBy("row").agg(F.avg("prediction").alias("p"))
        error = F.col("y") - F.col("p")
        for r in rows.join(said, "row").groupBy("model", "train").agg(
                F.var_pop("y").alias("var"), F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae")).collect():
            out[r["model"]].scores[r["train"]] = 1 - r["mse"] / r["var"] if r["var"] else None, r["mae"]
        return out

    def _cuts(self, rows: DataFrame, sizes: dict[int, int]) -> dict[int, list[np.ndarray]]:
        """Per model and feature where its cells end: between all training values, or at quantiles where these are more than ``bins``."""
        cells = rows.filter("train").select("model", F.posexplode("x").alias("f", "v"))
        values = cells.groupBy("model", "f", "v").agg(F.count(F.lit(1)).alias("c")).checkpoint(eager=True)
        few = values.groupBy("model", "f").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") <= self.bins).drop("n")
        found: dict[tuple, list] = {}
        for r in values.join(few, ["model", "f"], "left_semi").collect():
            found.setdefault((r["model"], r["f"]), []).append(r["v"])
        cuts = {at: (np.sort(v)[1:] + np.sort(v)[:-1]) / 2 for at, v in found.items()}
        if len(cuts) < len(sizes) * len(self.features):
            many = running(values.join(few, ["model", "f"], "left_anti"), ["model", "f"], ["v"], F.sum, "c", "upto")
            share = F.lit(self.bins) / F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col("model"))
            ends = many.filter(F.floor(F.col("upto") * share) > F.floor((F.col("upto") - F.col("c")) * share))
            for r in ends.select("model", "f", "v").collect():
                found.setdefault((r["model"], r["f"]), []).append(r["v"])
            cuts |= {at: np.sort(v) for at, v in found.items() if at not in cuts}
        return {m: [cuts[m, f] for f in range(len(self.features))] for m in sizes}

    def _tops(self, rows: DataFrame, sizes: dict[int, int], cuts: dict) -> tuple[dict, dict]:
        """The upper part of every tree, down to nodes of ``LOCAL_ROWS`` rows, with the gains of its splits.

        A node that ends there with a mean is a leaf; one without is grown on by a task.
        """
        tops = {(m, t): Tree(np.array([-1]), np.array([-1]), np.array([np.nan]), np.array([0])) for m in sizes for t in range(self.trees)}
        gains = {key: np.zeros(len(self.features)) for key in tops}
        wide = {(m, t, 0) for m, t in tops if sizes[m] > LOCAL_ROWS}
        while wide:
            def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                total: dict[tuple, np.ndarray] = {}
                for model, table, owner in tables(batches, cuts):
                    table = table[table["train"]]
                    for tree in range(self.trees):
                        w = draws(table["row"], tree, self.seed)
                        held, w = table[w > 0], w[w > 0].astype(float)
                        end = tops[model, tree].ends(held["x"], owner)
                        for node in {n for m, t, n in wide if (m, t) == (model, tree)}:
                            x, y, v = held["x"][end == node], held["y"][end == node], w[end == node]
                            n, s = histograms(x, np.zeros(len(x), np.int64), 1, len(owner), v, v * y)
                            total[model, tree, node] = total.get((model, tree, node), 0) + np.concatenate([[(v * y * y).sum()], n[0], s[0]])
                yield pd.DataFrame([(*at, TaskContext.get().partitionId(), v.tobytes()) for at, v in total.items()],
                                   columns=["model", "tree", "node", "part", "sums"])

            def split(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
                owner = owners(cuts[key[0]])
                total = sum(np.frombuffer(v) for v in parts.sort_values("part")["sums"])
                n, s = total[1:].reshape(2, 1, -1)
                cell, gain = best_splits(n, s, owner)
                one = owner == owner[cell[0]]
                size, left = n[0, one].sum(), n[0, one & (np.arange(len(owner)) <= cell[0])].sum()
                taken = gain[0] if gain[0] > TINY * total[0] else 0.0
                return pd.DataFrame([(*key, int(cell[0]), taken, left, size - left, s[0, one].sum() / size)],
                                    columns=["model", "tree", "node", "cell", "gain", "left", "right", "mean"])
            found = rows.mapInPandas(sums, "model int, tree int, node int, part int, sums binary").groupBy(
                "model", "tree", "node").applyInPandas(
                split, "model int, tree int, node int, cell int, gain double, left double, right double, mean double").collect()
            wide = set()
            for r in sorted(found):
                key, node = (r["model"], r["tree"]), r["node"]
                top = tops[key]
                if not r["gain"] or top.depth[node] == self.depth:
                    top.value[node] = r["mean"]
                    continue
                top.cell[node], top.left[node] = r["cell"], len(top.cell)
                gains[key][owners(cuts[key[0]])[r["cell"]]] += r["gain"]
                tops[key] = Tree(np.append(top.cell, [-1, -1]), np.append(top.left, [-1, -1]),
                                 np.append(top.value, [np.nan] * 2), np.append(top.depth, [top.depth[node] + 1] * 2))
                wide |= {(*key, len(top.cell) + side) for side, size in enumerate((r["left"], r["right"])) if size > LOCAL_ROWS}
        return tops, gains

    def _branches(self, rows: DataFrame, cuts: dict, tops: dict) -> DataFrame:
        """(model, tree, depth, gains, row, prediction): one row for each branch below the upper part of a tree."""
        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for model, table, owner in tables(batches, cuts):
                blocks = []
                for tree in range(self.trees):
                    top = tops[model, tree]
                    table["w"] = draws(table["row"], tree, self.seed) * table["train"]
                    held = table[(table["w"] > 0) | table["scored"]]
                    end = top.ends(held["x"], owner)
                    for node in np.unique(end):
                        leaf = not np.isnan(top.value[node])
                        block = held[(end == node) & (held["scored"] | (not leaf))]
                        # the rows of a leaf need no common task, so each task keeps its own
                        blocks.append((model, tree, node, TaskContext.get().partitionId() if leaf else -1, block.tobytes()))
                yield pd.DataFrame(blocks, columns=["model", "tree", "node", "part", "rows"])

        def branch(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
            model, tree, node, part = key
            top, owner = tops[model, tree], owners(cuts[model])
            table = np.concatenate([np.frombuffer(b, layout(len(self.features))) for b in blocks["rows"]])
            table = table[np.argsort(table["row"], kind="stable")]
            held, scored = table[table["w"] > 0], table[table["scored"]]
            depth, gains = int(top.depth[node]), None
            if part >= 0:
                said = np.full(len(scored), top.value[node])
            elif len(held):
                grown, gains = grow(held["x"], held["y"], held["w"].astype(float), owner, self.depth - depth)
                depth, said = depth + int(grown.depth.max()), grown.value[grown.ends(scored["x"], owner)]
            else:  # a bootstrap of very few rows can be empty
                scored, said = scored[:0], np.zeros(0)
            return pd.DataFrame([(model, tree, depth, gains, scored["row"], said)],
                                columns=["model", "tree", "depth", "gains", "row", "prediction"])
        tasks = 4 * rows.sparkSession.sparkContext.defaultParallelism
        keys = ["model", "tree", "node", "part"]
        return rows.mapInPandas(deal, "model int, tree int, node int, part int, rows binary").repartition(tasks, *keys).groupBy(
            *keys).applyInPandas(branch, "model int, tree int, depth int, gains array<double>, row array<bigint>, "
                                         "prediction array<double>").checkpoint(eager=True)


def layout(features: int) -> np.dtype:
    """A row as it is sent to the task that grows its branch; x: its cell of each feature."""
    return np.dtype([("row", "<i8"), ("y", "<f8"), ("w", "u1"), ("train", "?"), ("scored", "?"), ("x", "<u2", (features,))])


def owners(cuts: list[np.ndarray]) -> np.ndarray:
    """The feature of each cell; those of one feature follow each other."""
    return np.repeat(np.arange(len(cuts)), [len(c) + 1 for c in cuts])


def tables(batches: Iterator[pd.DataFrame], cuts: dict) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(model, rows with their cells, feature of each cell) of every batch and model."""
    for batch in batches:
        for model, part in batch.groupby("model"):
            x, edges = np.stack(part["x"].to_numpy()), cuts[model]
            table = np.zeros(len(part), layout(len(edges)))
            for name in ("row", "y", "train", "scored"):
                table[name] = part[name].to_numpy()
            first = np.cumsum([0, *[len(c) + 1 for c in edges]])
            for f, c in enumerate(edges):
                table["x"][:, f] = first[f] + np.searchsorted(c, x[:, f], side="left")
            yield int(model), table, owners(edges)
