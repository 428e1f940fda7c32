"""Item title lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kinrank.operators.joins import fits_broadcast, lookup_join
from kinrank.operators.ranking import get_latest_records
from kinrank.session import materialise


def get_latest_titles(entries: DataFrame) -> DataFrame:
    """Return ``(item_id, title, line_no, n_lines)`` from each item's last line, even if its title is null."""
    valid_entries = entries.select("item_id", "title", "line_no").dropna(
        subset="item_id"
    )
    return get_latest_records(
        valid_entries, ["item_id"], ["line_no"], count_as="n_lines"
    )


def with_titles(
    df: DataFrame,
    catalog: DataFrame,
    item_col: str = "item_id",
    title_col: str = "title",
) -> DataFrame:
    """Add a title column after the item id column. The title is null for items missing from the catalogue."""
    titles = catalog.select("item_id", "title").toDF(item_col, title_col)
    columns = df.columns
    columns.insert(columns.index(item_col) + 1, title_col)
    return lookup_join(df, titles, [item_col]).select(*columns)


def add_current_titles(item_lists: DataFrame, entries: DataFrame | None) -> DataFrame:
    """Add current titles to computed item lists. All titles are null if there are no catalogue entries."""
    if entries is None:
        return with_titles(
            item_lists,
            item_lists.sparkSession.sql("select 0L as item_id, '' as title limit 0"),
        )
    titles = get_latest_titles(entries).select("item_id", "title")
    # A salted join reads its input twice, so materialise the lists to avoid recomputing them.
    return with_titles(
        item_lists if fits_broadcast(titles) else materialise(item_lists), titles
    )
