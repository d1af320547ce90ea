"""Spans of a text as arrays of `(start, end, kind)`, in code points with the end excluded, by built-in functions alone.

Everything here stays inside the row, so it needs no shuffle, and takes time in proportion to the text plus
`n log n` for `n` spans, so it holds for very long texts with very many spans.
"""

import operator
from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.operators.grouping import alias_columns

_SPANS = "array<struct<start:int,end:int,kind:string>>"


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with the value computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def span(start: Column, end: Column, kind: Column | str) -> Column:
    """One span."""
    return F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each number combined with all before it, where 0 changes nothing.

    Appending to an array copies it, so a fold would be quadratic. Each step here doubles the distance covered.
    """

    def step(so_far: Column, power: Column) -> Column:
        distance = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            so_far,
            lambda value, i: combine(
                value, F.coalesce(F.get(so_far, i - distance), F.lit(0))
            ),
        )

    def steps(numbers: Column) -> Column:
        return F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(numbers), F.lit(1))).cast("int")
        )

    return bind_once(values, lambda numbers: F.aggregate(steps(numbers), numbers, step))


def find_spans(
    text: Column, pattern: str, kind_of: Callable[[Column], Column]
) -> Column:
    """The spans of a pattern's leftmost, non-overlapping matches. Those for which `kind_of` gives null are dropped."""

    def locate(matches: Column) -> Column:
        skipped = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                skipped, matches, lambda gap, match: F.length(gap) + match["length"]
            ),
            operator.add,
        )
        located = F.zip_with(
            matches,
            ends,
            lambda match, end: span(end - match["length"], end, match["kind"]),
        )
        kept = F.filter(located, lambda found: found["kind"].isNotNull())
        return F.when(
            F.exists(matches, lambda match: match["kind"].isNotNull()), kept
        ).otherwise(empty_spans())

    def describe(match: Column) -> Column:
        return F.struct(F.length(match).alias("length"), kind_of(match).alias("kind"))

    return bind_once(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), describe), locate
    )


def empty_spans() -> Column:
    """An empty array of spans."""
    return F.array().cast(_SPANS)


def drop_contained_spans(spans: Column, others: Column) -> Column:
    """The spans that lie inside none of the others, nor inside one another."""

    def outermost_first(one: Column, is_own: bool) -> Column:
        return F.struct(
            *alias_columns(
                start=one["start"], back=-one["end"], is_own=F.lit(is_own), span=one
            )
        )

    def sift(ordered: Column) -> Column:
        def sticking_out(reach: Column) -> Column:
            return F.filter(
                ordered,
                lambda one, i: one["is_own"] & (one["span"]["end"] > F.get(reach, i)),
            )["span"]

        return bind_once(
            F.array_prepend(prefix_scan(ordered["span"]["end"], F.greatest), 0),
            sticking_out,
        )

    own = F.transform(spans, lambda one: outermost_first(one, True))
    return bind_once(
        F.sort_array(
            F.concat(own, F.transform(others, lambda one: outermost_first(one, False)))
        ),
        sift,
    )


def merge_spans(spans: Column) -> Column:
    """The maximal runs of spans that overlap or touch, in order, each of the kind of its first span."""

    def runs(ordered: Column, reach: Column) -> Column:
        def is_apart(before: Column) -> Column:
            return F.coalesce(
                F.get(ordered, before + 1)["start"] > F.get(reach, before), F.lit(True)
            )

        firsts = F.filter(ordered, lambda _, i: is_apart(i - 1))
        ends = F.filter(reach, lambda _, i: is_apart(i))
        return F.zip_with(
            firsts, ends, lambda first, end: span(first["start"], end, first["kind"])
        )

    def merge(ordered: Column) -> Column:
        return bind_once(
            prefix_scan(ordered["end"], F.greatest), lambda reach: runs(ordered, reach)
        )

    return bind_once(F.sort_array(spans), merge)


def find_gaps(runs: Column, length: Column) -> Column:
    """What lies before each of the `merged` runs, under that run's kind, and what follows the last, under null."""
    starts = F.array_prepend(runs["end"], 0)
    return F.zip_with(
        starts,
        runs,
        lambda start, run: span(start, F.coalesce(run["start"], length), run["kind"]),
    )


def encode_fixed_width(text: Column) -> Column:
    """A text at four bytes a code point, from which `between` takes a part without walking there."""
    return F.encode(text, "UTF-32")


def between(wide_text: Column, start: Column, end: Column) -> Column:
    """The part of `characters(text)` from `start` to `end`, as far as the text goes."""
    start = F.greatest(start, F.lit(0))
    part = F.substring(wide_text, 4 * start + 1, 4 * (end - start))
    # Decoding drops one leading byte order mark, which must not be the text's own.
    return F.decode(F.concat(F.lit(BOM_UTF32_BE), part), "UTF-32")


def redact(text: Column, spans: Column, marker: Callable[[Column], Column]) -> Column:
    """The text with each run of spans replaced by `marker(kind)`; null if there are no spans."""

    def rewrite(runs: Column, wide: Column) -> Column:
        def with_marker(gap: Column) -> Column:
            kept = between(wide, gap["start"], gap["end"])
            return F.concat_ws(
                "", kept, F.when(gap["kind"].isNotNull(), marker(gap["kind"]))
            )

        return F.array_join(
            F.transform(find_gaps(runs, F.length(text)), with_marker), ""
        )

    def redact_runs(runs: Column) -> Column:
        return F.when(
            F.size(runs) > 0,
            bind_once(encode_fixed_width(text), lambda wide: rewrite(runs, wide)),
        )

    return bind_once(merge_spans(spans), redact_runs)


def with_updated_text(docs: DataFrame, changed: Column) -> DataFrame:
    """The documents with a new `text`, and its length in `n_chars` if they have that, where `changed` isn't null."""
    spare = "_" * (max(map(len, docs.columns)) + 1)
    new = {"text": F.coalesce(spare, "text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(
            F.length(spare).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return docs.withColumn(spare, changed).withColumns(new).drop(spare)


def count_spans(spans: Column, kind: str) -> Column:
    """The number of spans of a kind."""
    return F.size(F.filter(spans, lambda one: one["kind"] == kind)).cast("long")


def format_spans(spans: Column, kinds: Sequence[str], by: Sequence[str]) -> Column:
    """The spans as comma-joined `kind:start:end`, sorted by the named fields, where kinds are in the order given."""

    def keyed(one: Column) -> Column:
        fields = {
            "start": one["start"],
            "kind": F.array_position(F.lit(list(kinds)), one["kind"]),
        }
        label = F.concat_ws(":", one["kind"], one["start"], one["end"])
        return F.struct(
            *[fields[name].alias(name) for name in by], label.alias("label")
        )

    return F.array_join(F.sort_array(F.transform(spans, keyed))["label"], ",")
