"""Column helpers for arrays of half-open (start, end) spans."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchform.llm.expressions import let_column


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    starts, ends = (F.sort_array(spans[field]) for field in ("start", "end"))
    return let_column(
        starts,
        lambda sorted_starts: let_column(
            ends, lambda sorted_ends: merge_sorted(sorted_starts, sorted_ends)
        ),
    )


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the spans, which must be disjoint and sorted."""

    def extract_gaps(content: Column) -> Column:
        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.length(content))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start).cast(
                "string"
            ),
        )

    # Casts between binary and string preserve the bytes, even if a span ends inside a multi-byte character.
    return F.concat_ws("", let_column(data, extract_gaps)).cast("binary")
