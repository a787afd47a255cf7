"""Mixing overlapping sources to target weights.

Documents are first added up by *membership pattern*: the set of sources that
hold them.  A min-cost flow routes the words of each pattern to the sources'
quotas.  A pattern's words can be used again, but each further pass costs more
than the last, so nothing is repeated while fresh words are left.  The flow
tells how many words each pattern gives; whole passes take all its documents,
and what remains takes those whose seeded hash lies below a cut.

Sources that share no documents, not even through others, have nothing to
route to each other.  Each group of connected sources is therefore a flow of
its own, and Spark solves these side by side, however many there are.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.components import connected_components
from touchline.llm.tables import saved

PASSES = 2  # a document is used at most so often
SHARE = 1.5  # of all words, in the mix
WEIGHTS = (3, 1, 2)
PATTERNS_AT_ONCE = 10_000  # about so many are read together; connected ones always are
FILLERS = 3  # documents that close the gap between whole documents and a target
WORD = r"\S+"  # anything but ASCII white space


def _numbered(sizes: DataFrame) -> DataFrame:
    """Add ``place``: the number of each source from 0, in the order of their names, a null name last."""
    ordered = saved(sizes.orderBy(F.col("source").asc_nulls_last()).withColumn("at", F.monotonically_increasing_id()),
                    "mixing-sources")
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)  # as Spark builds these numbers
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (ordered.groupBy(part.alias("part")).count()  # one row per sorted partition
              .select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    return (ordered.withColumn("part", part).join(firsts, "part")
            .select("source", "size", (F.col("first") + within).alias("place")))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   passes: int = PASSES) -> DataFrame:
    """Words wanted from each source: ``share`` of all, by weight, none above ``passes`` times its size.

    Takes rows (source, size) and adds ``place`` and ``target``.  Weights go to
    the sources in the order of their names, repeating, a null name last.  What
    a full source can't give is shared among the others.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    weighed = saved(_numbered(sizes).withColumn("weight", weight), "mixing-weights")
    most = passes * F.col("size")
    scale, known = 0.0, None
    while True:  # each step raises the scale, until no further source is full
        full = F.col("weight") * scale > most
        step = weighed.agg(F.count_if(full).alias("full"), F.sum("size").alias("size"), F.sum(F.when(full, most)).alias("given"),
                           F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if step.full == known or not step.weight:
            break
        scale, known = (share * step["size"] - (step.given or 0)) / step.weight, step.full
    return weighed.withColumn("target", F.least(F.col("weight") * scale, most.cast("double"))).drop("weight")


def pattern_flow(patterns: dict[tuple, int], quotas: dict, passes: int = PASSES) -> dict[tuple, int]:
    """Words that each pattern gives so that the quotas are met at the least cost of repetition.

    Shortest paths over start -> pattern (one edge per pass, dearer each time)
    -> sources of the pattern -> end.  Each search serves all paths of the
    least cost and length at once, so few searches are needed.
    """
    ends: list[int] = []
    room: list[int] = []
    cost: list[int] = []
    edges: list[list[int]] = []
    dear = 4 * (len(patterns) + len(quotas) + 2)  # more than the steps of any path

    def node() -> int:
        edges.append([])
        return len(edges) - 1

    def edge(a: int, b: int, capacity: int, price: int) -> None:
        for tail, head, free, sign in ((a, b, capacity, 1), (b, a, 0, -1)):
            edges[tail].append(len(ends))
            ends.append(head)
            room.append(free)
            cost.append(sign * price * dear + 1)

    start, end = node(), node()
    source = {s: node() for s in quotas}
    for s, quota in quotas.items():
        edge(source[s], end, quota, 0)
    gives: dict[tuple, list[int]] = {}
    for pattern, size in patterns.items():
        here = node()
        gives[pattern] = []
        for repeat in range(passes):
            gives[pattern].append(len(ends))
            edge(start, here, size, repeat * repeat)
        for s in pattern:
            edge(here, source[s], passes * size, 0)
    while True:
        distance, queue, waiting = {start: 0}, deque([start]), {start}
        while queue:
            at = queue.popleft()
            waiting.discard(at)
            for e in edges[at]:
                further = distance[at] + cost[e]
                if room[e] and further < distance.get(ends[e], further + 1):
                    distance[ends[e]] = further
                    if ends[e] not in waiting:
                        waiting.add(ends[e])
                        queue.append(ends[e])
        if end not in distance:
            return {p: sum(room[e ^ 1] for e in own) for p, own in gives.items()}
        tried, path, at = [0] * len(edges), [], start
        while at != start or tried[start] < len(edges[start]):
            if at == end:
                words = min(room[e] for e in path)
                for e in path:
                    room[e] -= words
                    room[e ^ 1] += words
                path, at = [], start
            elif tried[at] == len(edges[at]):  # nothing leads on from here
                at = ends[path.pop() ^ 1]
                tried[at] += 1
            else:
                e = edges[at][tried[at]]
                if room[e] and distance.get(ends[e]) == distance[at] + cost[e]:
                    path.append(e)
                    at = ends[e]
                else:
                    tried[at] += 1


def mixing_sizes(docs: DataFrame, sources: Column, keep: tuple[str, ...] = (), text_col: str = "text",
                 id_col: str = "doc_id", seed: int = 1) -> DataFrame:
    """The columns ``keep``, and for each document its ``sources``, ``size`` in words and ``key``.

    ``sources`` is an array column: all sources that hold the document, null
    standing for an unnamed one.  A null text has size 0.  ``key`` is the seeded
    hash in whose order documents are taken.
    """
    return docs.select(*keep, F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array().cast("array<string>"))).alias("sources"),
                       F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), id_col, text_col).alias("key"))


def _routed(patterns: DataFrame, weights: tuple[float, ...], share: float, passes: int) -> DataFrame:
    """For each pattern (sources, size): ``whole`` passes, the ``rest`` in words, ``source_sizes`` and ``targets``."""
    members = patterns.select("sources", F.col("size").alias("words"), F.posexplode("sources").alias("nth", "source"))
    targets = saved(source_targets(members.groupBy("source").agg(F.sum("words").alias("size")), weights, share, passes),
                    "mixing-targets")
    member = F.struct("nth", "place", "size", "target")
    known = saved(members.withColumnRenamed("source", "name").join(targets, F.col("name").eqNullSafe(F.col("source")))
                  .groupBy("sources").agg(F.first("words").alias("words"), F.array_sort(F.collect_list(member)).alias("members"))
                  .select("sources", "words", F.col("members.place").alias("places"), F.col("members.size").alias("source_sizes"),
                          F.col("members.target").alias("targets")), "mixing-patterns")
    first = F.col("places")[0]
    overlaps = known.where(F.size("places") > 1)
    if overlaps.isEmpty():
        grouped = known.withColumn("root", first)
    else:
        links = overlaps.select(first.alias("a"), F.explode("places").alias("b")).distinct()
        roots = connected_components(links, "a", "b")
        grouped = known.join(roots, first == F.col("node"), "left").withColumn("root", F.coalesce("root", first)).drop("node")

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        flows: dict[int, tuple[dict, dict]] = {}
        for root, places, words, wanted in zip(rows["root"], rows["places"], rows["words"], rows["targets"]):
            patterns, quotas = flows.setdefault(root, ({}, {}))
            patterns[tuple(places)] = int(words)
            quotas.update(zip(places, map(round, wanted)))
        given = {pattern: divmod(taken, patterns[pattern]) if taken else (0, 0) for patterns, quotas in flows.values()
                 for pattern, taken in pattern_flow(patterns, quotas, passes).items()}
        whole, rest = zip(*[given[tuple(places)] for places in rows["places"]])
        return rows[["sources", "source_sizes", "targets"]].assign(whole=whole, rest=rest)

    tasks = known.count() // PATTERNS_AT_ONCE + 1
    return grouped.groupBy(F.pmod(F.xxhash64("root"), F.lit(tasks))).applyInPandas(
        solve, "sources array<string>, source_sizes array<long>, targets array<double>, whole int, rest long")


def mixing_plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                passes: int = PASSES) -> DataFrame:
    """How often to take each document: one row per membership pattern.

    ``sized`` comes from ``mixing_sizes`` and is read several times.  A document is
    taken ``whole`` times, and once more if its key comes before ``cut`` in its
    pattern's hash range.  Any number of sources and patterns will do: Spark
    broadcasts the plan while it is small and merges it with the documents
    otherwise.  One group of connected sources is solved in one task, which
    holds its patterns, never its documents.
    """
    patterns = saved(sized.groupBy("sources").agg(F.sum("size").alias("size")), "mixing-patterns")
    none = patterns.where(F.size("sources") == 0).select(
        "sources", F.array().cast("array<long>").alias("source_sizes"), F.array().cast("array<double>").alias("targets"),
        F.lit(0).alias("whole"), F.lit(0).cast("long").alias("rest"))
    plan = saved(_routed(patterns, weights, share, passes).unionByName(none), "mixing-plan")
    # The cut: first the slice of the hash range in which the rest is reached, then the document within it.
    part = F.shiftrightunsigned("key", 52)  # 4,096 slices
    slices = saved(sized.groupBy("sources", part.alias("slice")).agg(F.sum("size").alias("words")), "mixing-slices")
    below = Window.partitionBy("sources").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    reached = saved(slices.withColumn("before", F.coalesce(F.sum("words").over(below), F.lit(0)))
                    .join(plan.select("sources", "rest"), "sources")
                    .where("before < rest and rest <= before + words").select("sources", "slice", "before", "rest"), "mixing-reached")
    order = Window.partitionBy("sources").orderBy("key").rangeBetween(Window.unboundedPreceding, 0)
    within = (sized.withColumn("slice", part).join(reached, ["sources", "slice"])
              .withColumn("reach", F.col("before") + F.sum("size").over(order)))
    fits = F.col("reach") <= F.col("rest")
    cuts = within.groupBy("sources", "slice").agg(
        F.max(F.when(fits, F.col("key"))).alias("cut"),
        (F.max("rest") - F.coalesce(F.max(F.when(fits, F.col("reach"))), F.max("before"))).alias("gap"))
    plan = plan.join(cuts, "sources", "left").drop("rest").withColumn("fillers", F.array().cast("array<long>"))
    # The next document would go beyond the rest; those that fit the gap best take its place.
    for _ in range(FILLERS):
        plan = saved(plan, "mixing-plan")
        open_ = sized.join(plan.where("gap > 0"), "sources").where(~_extra() & (F.col("size") < 2 * F.col("gap")))
        best = open_.groupBy("sources").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "key", "size")).alias("best"))
        plan = (plan.join(best, "sources", "left")
                .withColumn("fillers", F.when(F.col("best").isNotNull(), F.concat("fillers", F.array("best.key")))
                            .otherwise(F.col("fillers")))
                .withColumn("gap", F.col("gap") - F.coalesce("best.size", F.lit(0))).drop("best"))
    return saved(plan.drop("gap"), "mixing-plan")


def _extra() -> Column:
    """Whether a document is among those taken once more than its whole pattern."""
    slice_ = F.shiftrightunsigned("key", 52)
    return F.coalesce((slice_ < F.col("slice")) | ((slice_ == F.col("slice")) & (F.col("key") <= F.col("cut")))
                      | F.array_contains("fillers", F.col("key")), F.lit(False))


def with_times(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's ``source_sizes`` and ``targets``, and ``times``: how often the mix takes the document.

    The same rows and seed give the same mix.  Whole documents are taken, so a
    source comes as near its target as single documents allow.  Documents without words
    count for nothing; those without sources are taken no times.
    """
    return (sized.join(plan, "sources")
            .withColumn("times", F.col("whole") + F.when(_extra(), 1).otherwise(0)).drop("whole", "slice", "cut", "fillers"))
