"""Places of pattern matches in a text, with Spark's own functions.

A span is a struct of ``kind`` (its place in a list of kinds), ``start``, ``end`` (code
points, end exclusive) and ``value``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:int,start:int,end:int,value:string>"


#: Matches are placed in blocks of so many, so that a text with very many of them takes linear time.
BLOCK = 128


def bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _blocks(items: Column) -> Column:
    last = F.greatest(F.floor((F.size(items) - 1) / BLOCK), F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(items, b * BLOCK + 1, F.lit(BLOCK)))


def _running(items: Column, add: Callable[[Column, Column], Column]) -> Column:
    """What ``add`` has made of 0 and all items before each item, and of all."""
    return F.aggregate(items, F.array(F.lit(0)), lambda sums, x: F.concat(sums, F.array(add(F.element_at(sums, -1), x))))


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def find(text: Column, pattern: str, kind: int, keep: Callable[[Column], Column], hint: str | None = None) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern`` whose value passes ``keep``.

    The texts between matches and the matches themselves alternate, so their lengths give the
    places. ``pattern`` must not match an empty string. ``hint`` is a string or pattern that
    every text with a match has; it spares other texts the full search.
    """
    between = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.length(item["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), item["value"].alias("value"))
        return F.struct(
            end.alias("at"),
            F.when(keep(item["value"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    pairs = F.arrays_zip(F.slice(between, 1, F.size(values)).alias("gap"), values.alias("value"))

    def placed(blocks: Column) -> Column:
        lengths = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda n, item: n + F.length(item["gap"]) + F.length(item["value"]))
        )
        return bound(
            _running(lengths, lambda a, b: a + b),
            lambda starts: F.flatten(
                F.transform(
                    blocks,
                    lambda block, i: F.aggregate(
                        block, F.struct(starts[i].alias("at"), no_spans().alias("spans")), step, lambda state: state["spans"]
                    ),
                )
            ),
        )

    found = bound(bound(pairs, _blocks), placed)
    return F.when(text.rlike(hint or pattern), found).otherwise(no_spans())


def count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def listed(spans: Column, kinds: Sequence[str], by_start: bool) -> Column:
    """``kind:start:end`` of each span, comma-joined, by start and kind or by kind and start."""
    names = F.array(*[F.lit(k) for k in kinds])
    order = ("start", "kind", "end") if by_start else ("kind", "start", "end")
    rows = F.array_sort(F.transform(spans, lambda s: F.struct(*[s[c].alias(c) for c in order])))
    return F.array_join(
        F.transform(rows, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def masked(text: Column, spans: Column, mask: str) -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``mask``."""
    rows = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))

    def rebuilt(blocks: Column) -> Column:
        ends = F.transform(blocks, lambda block: F.array_max(F.transform(block, lambda s: s["end"])))

        def part(block: Column, begin: Column, end: Column) -> Column:
            """The text from ``begin`` to ``end``, with the spans of one block masked."""

            def step(state: Column, s: Column) -> Column:
                gap = F.substring(state["text"], state["at"] - begin + 1, s["start"] - state["at"])
                return F.struct(
                    state["text"].alias("text"),
                    F.greatest(state["at"], s["end"]).alias("at"),
                    F.when(s["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], gap, F.lit(mask))).alias("out"),
                )

            start = F.struct(F.substring(text, begin + 1, end - begin).alias("text"), begin.alias("at"), F.lit("").alias("out"))
            return F.aggregate(block, start, step, lambda state: state["out"])

        return bound(
            _running(ends, lambda a, b: F.greatest(a, b)),
            lambda tops: F.concat(
                F.array_join(F.transform(blocks, lambda block, i: part(block, tops[i], tops[i + 1])), ""),
                F.substring(text, F.element_at(tops, -1) + 1, F.length(text)),
            ),
        )

    return F.when(F.size(spans) > 0, bound(bound(rows, _blocks), rebuilt)).otherwise(text)
