"""Mix documents of several sources to target weights.

A document may belong to more than one source. Documents are grouped by the set of sources they
belong to, and the groups' sizes are routed to the sources' targets as a flow. A group offers its
size once for free, once more at a price, and again at a higher price, so nothing is repeated
while unused text is left. The cheapest flow says how much each group gives; documents are then
drawn in a seeded order until they make up that amount.

Only the groups' totals reach the driver: one row per distinct set of sources. Their number grows
with the sources, not with the documents.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canteiro.llm.frames import documents, saved

WORD = "[^\\x20\\x09-\\x0D]++"
#: Ranges of the seeded order that are totalled; documents are sorted within one range only.
RANGES = 4096


def targets(sizes: Sequence[int], weights: Sequence[float], most: int, total: int | None = None) -> list[float]:
    """Shares of the total by weight, none above ``most`` times its source's size.

    What a source cannot take goes to the others by weight until none is above its limit.
    """
    limits = [most * s for s in sizes]
    out = [0.0] * len(sizes)
    open_, rest = [i for i, s in enumerate(sizes) if s], float(sum(sizes) if total is None else total)
    while open_:
        share = rest / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * share >= limits[i]]
        for i in full or open_:
            out[i] = float(limits[i]) if full else weights[i] * share
        if not full:
            break
        rest -= sum(limits[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return out


def cheapest_flow(groups: dict[tuple[int, ...], int], quotas: Sequence[int], most: int) -> dict[tuple[int, ...], int]:
    """How much each group of documents gives, in words, repeats counted.

    Keys are sets of source numbers. The n-th repeat of any group costs more than the one before,
    so the cheapest largest flow comes from opening one repeat of all groups at a time and
    rerouting along paths: a path never takes back what a group gives already.
    """
    given = dict.fromkeys(groups, 0)
    flow: dict[tuple[tuple[int, ...], int], int] = {}
    left = list(quotas)
    members: dict[int, list[tuple[int, ...]]] = {}
    for group in groups:
        for source in group:
            members.setdefault(source, []).append(group)
    for level in range(1, most + 1):
        for group, size in groups.items():
            while (free := size * level - given[group]) > 0:
                came: dict = {group: None}
                queue, end = deque([group]), None
                while queue and end is None:
                    at = queue.popleft()
                    for source in at:
                        if source in came:
                            continue
                        came[source] = at
                        if left[source] > 0:
                            end = source
                            break
                        for other in members[source]:  # give the source's place to this group
                            if other not in came and flow.get((other, source), 0) > 0:
                                came[other] = source
                                queue.append(other)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()  # group, source, group, source, ...
                steps = list(zip(path, path[1:]))
                back = [(b, a) for a, b in steps[1::2]]
                amount = min([free, left[end], *(flow[x] for x in back)])
                for a, b in steps[::2]:
                    flow[a, b] = flow.get((a, b), 0) + amount
                for x in back:
                    flow[x] -= amount
                given[group] += amount
                left[end] -= amount
    return given


def mix(docs: DataFrame, size: Column, sources: Column, weights: Sequence[float] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """The documents with ``size``, ``sources``, ``source_size``, ``target`` and ``taken``.

    ``sources`` is an array of names; a null name is a source of its own. In the order of their
    names by code point, null last, sources take ``weights`` in turn. ``source_size`` and ``target``
    are those of a document's first source. ``taken`` counts the words that the mix takes of a
    document: whole repeats, but for one document per group that fills up the amount in part. It is at
    most ``most`` times the size. The result depends on the rows and the seed alone.
    """
    scalar = [F.col(c) for c, kind in docs.dtypes if not kind.startswith(("array", "map", "struct"))]
    rows = docs.withColumns({"size": size.cast("bigint"), "sources": sources, "_place": F.xxhash64(F.lit(seed), *scalar)})
    rows = rows.withColumn("_range", F.pmod("_place", F.lit(RANGES)))
    totals = saved(rows.groupBy("sources", "_range").agg(F.sum("size").alias("words")))
    groups = {tuple(r[0]): r[1] for r in totals.groupBy("sources").agg(F.sum("words")).collect()}
    names = sorted({s for group in groups for s in group}, key=lambda s: (s is None, s or ""))
    number = {s: i for i, s in enumerate(names)}
    sizes = [sum(words for group, words in groups.items() if s in group) for s in names]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(names))], most, sum(groups.values()))
    numbered = {tuple(number[s] for s in group): words for group, words in groups.items()}
    given = cheapest_flow(numbered, [round(w) for w in wanted], most)
    plan = [
        ([names[i] for i in group], sizes[group[0]], wanted[group[0]], *divmod(given[group], words or 1))
        for group, words in numbered.items()
    ]
    amounts = docs.sparkSession.createDataFrame(
        plan, "sources array<string>, source_size bigint, target double, _repeats bigint, _rest bigint"
    )
    # The range of the seeded order in which a group's remaining amount is reached, and the words before it.
    upto = Window.partitionBy("sources").orderBy("_range")
    reached = (
        totals.withColumn("upto", F.sum("words").over(upto))
        .join(F.broadcast(amounts), "sources")
        .where(F.col("upto") > F.col("_rest"))
        .groupBy("sources")
        .agg(F.min("_range").alias("_last"), F.min(F.col("upto") - F.col("words")).alias("_before"))
    )
    # One row per set of sources, as the driver has held before.
    rules = F.broadcast(amounts.join(reached, "sources", "left").fillna(RANGES, ["_last"]))
    ruled = rows.join(rules, "sources")
    inside = F.when(F.col("_range") < F.col("_last"), F.col("size")).otherwise(F.lit(0))
    earlier = Window.partitionBy("sources").orderBy("_place", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_rest") - F.col("_before") - F.coalesce(F.sum("size").over(earlier), F.lit(0))
    drawn = ruled.where("_range != _last").withColumn("_extra", inside).unionByName(
        ruled.where("_range = _last").withColumn("_extra", F.least("size", F.greatest(left, F.lit(0))))
    )
    return drawn.withColumn("taken", F.col("size") * F.col("_repeats") + F.col("_extra")).select(
        *docs.columns, "size", "sources", "source_size", "target", "taken"
    )


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: a row for each repeat of a document, with its columns.

    Documents stay whole: one taken in part is given once more or not, whichever is nearer to the
    target. Documents that the mix takes nothing of, among them those without words, are left out.
    """
    taken = mix(docs.select(F.struct(*docs.columns).alias("doc"), F.col("text").alias("_text"), F.col("source").alias("_source"), F.col("doc_id").alias("_id")),
                word_count(F.col("_text")), F.array("_source"), seed=seed)
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    return taken.where("taken > 0").select("doc", F.explode(F.array_repeat(F.lit(1), times))).select("doc.*")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix of all sources takes of every document."""
    docs = documents(spark, sf_dir).select("doc_id", "text", "source")
    return mix(docs, word_count(F.col("text")), F.array("source")).select("doc_id", "size", "source_size", "target", "taken")
