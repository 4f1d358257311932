"""Finds, sorts and masks text spans using only Spark built-in functions.

A span has a `kind` and `start` and `end` offsets in code points, with `end` exclusive. All operations are per row,
need no shuffle, and run in near-linear time regardless of the number of spans.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_CHARS = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it per element inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by doubling the stride, since appending to an array would be quadratic."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, index: F.coalesce(combine(F.get(acc, index - stride), x), x)
        )

    def scan(array: Column) -> Column:
        strides = F.expr(f"array({', '.join(str(1 << power) for power in range(31))})")
        return F.aggregate(
            F.filter(strides, lambda stride: stride < F.size(array)), array, scan_step
        )

    return let(values, scan)


def find_regex_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the leftmost non-overlapping matches as spans that include the matched `value`.

    Matches whose value fails `predicate` are dropped. The pattern must not match the empty string.
    """

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(
            F.lit(kind).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def add_offsets(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, index: F.length(F.concat(gaps[index], value))
        )
        return F.zip_with(
            values, prefix_scan(lengths, lambda acc, x: acc + x), build_span
        )

    def to_spans(values: Column) -> Column:
        return spans_when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: add_offsets(values, gaps)),
        )

    spans = let(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)
    return (
        F.filter(spans, lambda span: predicate(span["value"])) if predicate else spans
    )


def spans_when(condition: Column, spans: Column) -> Column:
    """Return `spans` if `condition` is true; otherwise skip evaluating them and return an empty array."""
    return F.when(condition, spans).otherwise(F.array())


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by the position of their kind in `kinds`, then by end."""
    kind_order = F.lit(list(kinds))
    return sort_array_by(
        spans,
        lambda span: [
            span["start"],
            F.array_position(kind_order, span["kind"]),
            span["end"],
        ],
    )


def sort_array_by(items: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    """Sort an array by the keys that `key_fn` returns for each element."""
    with_keys = F.transform(
        items,
        lambda item: F.struct(
            F.struct(*key_fn(item)).alias("keys"), item.alias("item")
        ),
    )
    return F.sort_array(with_keys)["item"]


def prefix_max_end(spans: Column) -> Column:
    """Return the maximum `end` of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def split_into_blocks(text: Column, size: int = _BLOCK_CHARS) -> Column:
    """Split text into blocks of up to `size` code points. Empty text produces no blocks."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}+"), 0)


def substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from `split_into_blocks` output. Unlike `substring`, this does not scan from the start."""
    start = F.greatest(start, F.lit(0))
    first, last = (
        F.floor(position / _BLOCK_CHARS).cast("int") for position in (start, end)
    )
    return F.array_join(F.slice(blocks, first + 1, last - first + 1), "").substr(
        start % _BLOCK_CHARS + 1, end - start
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with `[KIND]`. Spans must be sorted by start; overlapping spans share the first one's mask."""

    def build_masked_text(matches: Column, blocks: Column, max_ends: Column) -> Column:
        def concat_gap_and_mask(span: Column, index: Column) -> Column:
            gap = substring_from_blocks(blocks, max_ends[index], span["start"])
            mask = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(span["start"] >= max_ends[index], F.concat(gap, mask))

        return F.concat(
            F.array_join(F.transform(matches, concat_gap_and_mask), ""),
            F.substr(text, F.element_at(max_ends, -1) + 1),
        )

    def apply_masks(matches: Column) -> Column:
        return let(
            split_into_blocks(text),
            lambda blocks: let(
                prefix_max_end(matches),
                lambda ends: build_masked_text(matches, blocks, ends),
            ),
        )

    return let(
        spans,
        lambda matches: F.when(F.size(matches) > 0, apply_masks(matches)).otherwise(
            text
        ),
    )
