"""Find, list and mask stretches of text with built-in functions only.

A span has a `kind`, a `start` and an exclusive `end`, counted in code points from 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cutbook.llm.expressions import covered_positions, let, running_totals


def find_matches(text: Column, pattern: str, needs: str = "") -> Column:
    """The leftmost non-overlapping matches of a pattern that never matches the empty text.

    Each has its `value`, `start` and `end`, and the text `before` and `after` it as far as the
    neighbouring matches. Positions are summed from the lengths of the matches and the gaps, so a
    long text with many matches is read only twice. A text that lacks the literal `needs`, which
    every match must contain, is not searched.
    """

    def located(values: Column, gaps: Column) -> Column:
        steps = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            running_totals(steps),
            lambda end, i: F.struct(
                values[i].alias("value"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def if_any(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda g: located(values, g)),
        )

    found = let(F.regexp_extract_all(text, F.lit(pattern), 0), if_any)
    return F.coalesce(F.when(text.contains(needs), found), F.array())


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """The spans that are of one of these kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """The spans as `kind:start:end`, joined by commas."""
    each = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(each, ",")


def mask_spans(text: Column, spans: Column, mask: str = "*") -> Column:
    """The text with `mask` in place of each character inside a span. Spans may overlap."""

    def replaced(characters: Column, hidden: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            stretch = F.transform(F.sequence(start, end - 1), lambda i: characters[i])
            return F.when(start < end, F.array_join(stretch, "")).otherwise("")

        starts = F.array_prepend(F.transform(hidden, lambda position: position + 1), 0)
        ends = F.array_append(hidden, F.size(characters))
        return F.array_join(F.zip_with(starts, ends, between), mask)

    hidden = F.sort_array(covered_positions(spans))
    changed = let(F.split(text, ""), lambda c: let(hidden, lambda h: replaced(c, h)))
    return F.when(F.size(spans) > 0, changed).otherwise(text)
