"""Mix overlapping sources to target weights.

Documents are summed by membership pattern (the set of sources that list them). A min-cost flow
sends each pattern's words to the quotas of its sources; a second copy of a document costs more
than a first one, so repetition is used only where a quota needs it. The flow works on one row
per pattern. Documents are then chosen in a seeded order until each pattern's words are spent.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.llm.staging import documents, staged

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2
WORD = r"[^\x20\x09-\x0D]+"

# Bits of the seeded key, and those that name a step of it. Words are summed by step; only the
# step that a cut falls into is sorted.
KEY_BITS, STEP_BITS = 63, 12


def targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Split ``total`` by weight; no source gets more than ``most`` times its size.

    What a full source can't take goes to the others by weight, until none is above its limit.
    """
    out, left = {}, set(sizes)
    while left:
        unit = total / sum(weights[s] for s in left)
        full = {s for s in left if weights[s] * unit > most * sizes[s]}
        if not full:
            return out | {s: weights[s] * unit for s in left}
        out |= {s: float(most * sizes[s]) for s in full}
        total -= sum(most * sizes[s] for s in full)
        left -= full
    return out


def route(patterns: dict[tuple, int], quotas: dict, copies: int) -> dict[tuple, float]:
    """Words each pattern supplies: the min-cost flow from patterns to the quotas of their sources.

    Copy ``k`` of a pattern's words costs ``k``, a convex price, so the quotas are filled as far
    as possible with the fewest repetitions. Successive cheapest paths, found by Dijkstra's
    algorithm with node potentials; the graph has a node per pattern and source.
    """
    graph: dict = defaultdict(dict)  # node -> {(next node, copy): [room, cost]}

    def edge(a, b, copy, room, cost):
        graph[a][b, copy] = [room, cost]
        graph[b][a, copy] = [0.0, -cost]

    for pattern, size in patterns.items():
        for copy in range(copies):
            edge("start", ("pattern", pattern), copy, float(size), copy)
        for source in pattern:
            edge(("pattern", pattern), ("source", source), 0, float("inf"), 0)
    for source, quota in quotas.items():
        edge(("source", source), "end", 0, float(quota), 0)

    potential: dict = defaultdict(float)
    least = 1e-9 * max(1.0, sum(quotas.values()))
    while True:
        best, via, queue, pushed = {"start": 0.0}, {}, [(0.0, 0, "start")], 0
        while queue:
            cost, _, node = heapq.heappop(queue)
            if cost > best[node]:
                continue
            for (to, copy), (room, price) in graph[node].items():
                reach = cost + price + potential[node] - potential[to]
                if room > least and reach < best.get(to, float("inf")) - 1e-12:
                    best[to], via[to], pushed = reach, (node, copy), pushed + 1
                    heapq.heappush(queue, (reach, pushed, to))
        if "end" not in best:
            break
        far = max(best.values())
        for node in list(graph):
            potential[node] += best.get(node, far)
        path, node = [], "end"
        while node != "start":
            path.append((*via[node], node))
            node = via[node][0]
        sent = min(graph[a][b, copy][0] for a, copy, b in path)
        for a, copy, b in path:
            graph[a][b, copy][0] -= sent
            graph[b][a, copy][0] += sent
    return {p: sum(size - graph["start"][("pattern", p), k][0] for k in range(copies))
            for p, size in patterns.items()}


def source_order(source: str | None) -> tuple:
    """Sources by code point, null last."""
    return source is None, source or ""


def plan_mix(rows: DataFrame, weights=WEIGHTS, share: float = SHARE, copies: int = MOST_COPIES) -> DataFrame:
    """How often each document is taken, as one row per membership pattern.

    ``rows`` has ``pattern`` (see :func:`membership`), ``size`` (words, long) and ``key`` (a
    seeded 64-bit hash of the document). The ordered sources weigh ``weights``, repeating; their
    targets sum to ``share`` times all sizes. Returns ``pattern``, ``copies`` that every document
    of the pattern gets, ``last_key`` and ``fillers`` (documents up to that key and with one of those
    get one more), and for the pattern's first source ``source_size`` and ``target``. Rows with equal keys are taken
    together. Only sums by pattern reach the driver; they follow the sources, not the documents.
    """
    spark = rows.sparkSession
    sums = {r["pattern"]: r["size"] for r in rows.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    patterns = {tuple(json.loads(p)): n for p, n in sums.items()}
    sizes: dict = defaultdict(int)
    for pattern, n in patterns.items():
        for source in pattern:
            sizes[source] += n
    order = sorted(sizes, key=source_order)
    weigh = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    quotas = targets(sizes, weigh, share * sum(patterns.values()), copies)
    words = route(patterns, quotas, copies)

    plan = []
    for text, n in sums.items():
        pattern = tuple(json.loads(text))
        whole = min(copies, int(words[pattern] / n + 1e-9)) if n else 0
        first = pattern[0] if pattern else None
        plan.append((text, whole, float(max(0.0, words[pattern] - whole * n)),
                     int(sizes.get(first, 0)), float(quotas.get(first, 0.0))))
    plan = spark.createDataFrame(plan, "pattern string, copies int, more double, source_size long, target double")

    # Find the key up to which documents are taken once more: first the step, then the row in it.
    rows = rows.withColumn("step", F.shiftright("key", KEY_BITS - STEP_BITS))
    steps = rows.groupBy("pattern", "step").agg(F.sum("size").alias("words"))
    steps = steps.withColumn("end", F.sum("words").over(Window.partitionBy("pattern").orderBy("step")))
    cut = (steps.join(plan, "pattern").where("more > 0 AND end - words < more AND end >= more")
           .select("pattern", "step", (F.col("end") - F.col("words")).alias("start"), "more"))
    inside = rows.join(cut, ["pattern", "step"]).withColumn("end", F.col("start") + F.sum("size").over(
        Window.partitionBy("pattern", "step").orderBy("key")))
    fits = F.col("end") <= F.col("more")
    last = inside.groupBy("pattern").agg(
        F.coalesce(F.max(F.when(fits, F.col("key"))),
                   F.shiftleft(F.min("step"), KEY_BITS - STEP_BITS) - 1).alias("last_key"),
        (F.max("more") - F.coalesce(F.max(F.when(fits, F.col("end"))), F.min("start"))).alias("gap"))
    # The document at the cut is too long for what is left. Of the later ones that fit, one for
    # each power of two in length is looked at, the longest first, until the gap is filled.
    fitting = (rows.join(last, "pattern").where("key > last_key AND size > 0 AND size <= gap")
               .groupBy("pattern", F.floor(F.log2("size")).alias("class"))
               .agg(F.max(F.struct("size", "key")).alias("longest"), F.max("gap").alias("gap")))
    fillers = fitting.groupBy("pattern").agg(F.expr("""
        aggregate(reverse(array_sort(collect_list(longest))), struct(max(gap) AS gap, array(-1L) AS keys),
                  (left, next) -> IF(next.size <= left.gap,
                      struct(left.gap - next.size AS gap, array_append(left.keys, next.key) AS keys), left),
                  left -> left.keys)""").alias("fillers"))
    return (plan.drop("more").join(last.drop("gap"), "pattern", "left").join(fillers, "pattern", "left")
            .withColumns({"last_key": F.coalesce("last_key", F.lit(-1)),
                          "fillers": F.coalesce("fillers", F.array(F.lit(-1).cast("long")))}))


def membership(sources) -> F.Column:
    """The set of an array of sources as text; null is a source of its own."""
    return F.to_json(F.array_sort(F.array_distinct(sources)))


def seeded_key(seed: int, *columns) -> F.Column:
    """A non-negative 63-bit hash that orders documents at random but repeatably."""
    return F.xxhash64(F.lit(seed), *columns).bitwiseAND(F.lit((1 << KEY_BITS) - 1))


def copies_taken() -> F.Column:
    """Copies of a document, once its row is joined with its pattern's row of the plan."""
    more = (F.col("key") <= F.col("last_key")) | F.array_contains("fillers", F.col("key"))
    return F.col("copies") + more.cast("int")


def count_words(text) -> F.Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_rows(docs: DataFrame, seed: int) -> DataFrame:
    """Narrow rows of a mix in which each document has the one source of its row."""
    return docs.select("doc_id", count_words(F.col("text")).alias("size"),
                       membership(F.array("source")).alias("pattern"),
                       seeded_key(seed, "doc_id", "text").alias("key"))


def mix_documents(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """The mix of all documents: words taken from each, its source's size and its source's target.

    A document is taken whole, 0 to 2 times. A null text has no words and is never short of
    anything; a null source is a source of its own. Rows equal in id and text are taken alike.
    """
    rows = staged(mix_rows(documents(spark, data_dir), seed), "mix")
    return (rows.join(F.broadcast(plan_mix(rows)), "pattern")
            .select("doc_id", "size", "source_size", "target", (copies_taken() * F.col("size")).alias("taken")))


def repeat_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """``docs`` with every document left out or repeated as the mix says, in its own columns."""
    rows = staged(mix_rows(docs, seed), "mix")
    plan = plan_mix(rows).drop("source_size", "target")
    mark = {"pattern": membership(F.array("source")), "key": seeded_key(seed, "doc_id", "text")}
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         *[column.alias(name) for name, column in mark.items()])
    # One row per pattern, as few as the driver has planned with, so texts stay where they are.
    taken = marked.join(F.broadcast(plan), "pattern").select("row", F.explode(F.array_repeat(F.lit(1), copies_taken())).alias("copy"))
    return taken.select("row.*")
