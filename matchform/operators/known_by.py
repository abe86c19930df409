"""Bitemporal as-of join: look up rows by both event time and recorded time.

No single sort order supports this lookup, and joining every probe to its key's full history is quadratic
for a hot key. Instead, each key's history is packed in event-time order into pages of ``PAGE_ROWS`` rows,
which are summarised recursively up to a single root page. Each probe traverses this index from the root,
reading only the few pages per level that can contain its matches. Typical keys fit in a single page.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions import sql
from matchform.operators.lookup import lookup_join
from matchform.operators.ordered import OrderedGroups
from matchform.operators.top import top_n_per_key
from matchform.sources.scratch import materialize, materialize_with_metrics

PAGE_ROWS = 256


def point_in_time_join(
    probe_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    probe_cols: tuple[str, str, str],
    history_cols: tuple[str, str, str],
    value_cols: Sequence[str],
    limit: int,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Return the probe id and ``value_cols`` for the latest ``limit`` history rows visible to each probe.

    ``probe_cols`` and ``history_cols`` each name the id, event time and recorded time columns. A history row is
    visible if it has the probe's key, a strictly earlier event time, and a recorded time no later than the
    probe's. Probes with no visible rows are omitted. ``history_df`` is scanned several times.
    """
    probe_id, probe_time, as_of_time = probe_cols
    row_id, event_time, recorded_at = history_cols
    history_df = history_df.selectExpr(
        *keys,
        f"{row_id} AS _id",
        f"{event_time} AS _time",
        f"{recorded_at} AS _known",
        *value_cols,
    )
    numbered_df = OrderedGroups.of(history_df, keys, ["_time", "_id"]).number(
        history_df, "_position"
    )
    leaf_df, metrics = materialize_with_metrics(
        numbered_df.selectExpr(
            *keys, "_position - 1 AS _entry", "_time", "_known", *value_cols
        ),
        last_entry="coalesce(max(_entry), 0)",
    )
    levels = [leaf_df]
    while metrics["last_entry"] >= page_rows ** len(levels):
        pages = levels[-1].groupBy(
            *keys, F.expr(f"_entry DIV {page_rows}").alias("_entry")
        )
        levels.append(
            materialize(
                pages.agg(
                    F.min("_time").alias("_time"), F.min("_known").alias("_known")
                )
            )
        )

    def scan_pages(
        candidates_df: DataFrame, level_df: DataFrame, n_entries: int
    ) -> DataFrame:
        """Return the latest ``n_entries`` visible entries from each probe's candidate pages."""
        entry_expr = sql.struct([name for name in level_df.columns if name not in keys])
        pages = level_df.groupBy(
            *keys, F.expr(f"_entry DIV {page_rows}").alias("_page")
        ).agg(F.expr(f"sort_array(collect_list({entry_expr}), false) AS _entries"))
        visible_expr = f"filter(_entries, entry -> entry._time < {probe_time} AND entry._known <= {as_of_time})"
        matched_df = lookup_join(
            candidates_df, pages, [*keys, "_page"], "inner"
        ).selectExpr(
            *keys, *probe_cols, f"inline(slice({visible_expr}, 1, {n_entries}))"
        )
        return top_n_per_key(
            matched_df, [probe_id], ["_entry"], n_entries, "_rank", last=True
        )

    candidates_df = probe_df.selectExpr(*keys, *probe_cols, "0L AS _page")
    for level_df in reversed(levels[1:]):
        # Only the page that spans the probe's event time can be a false positive, so one extra page is enough.
        candidates_df = materialize(
            scan_pages(candidates_df, level_df, limit + 1).selectExpr(
                *keys, *probe_cols, "_entry AS _page"
            )
        )
    return scan_pages(candidates_df, leaf_df, limit).select(probe_id, *value_cols)
