"""From the long line-item feed to one statement per company and period.

The build runs as two aggregations. The first groups by the cell key
``(company, period, item_key)`` and keeps the amount with the smallest record
number (``min_by``, which Spark combines map-side), so a company that re-sends
its statements many times still spreads over thousands of cell keys and its
duplicates collapse before the shuffle. The second pivots the deduplicated cells,
a small fraction of the feed, into one wide row per statement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.items import ITEM_NAMES, item_name

KEYS = ["company", "period"]


def item_key_expr(report: str | Column = "report", sortid: str | Column = "sortid") -> Column:
    """report + '_' + sortid; NULL when the report is NULL. Text is kept verbatim."""
    r = F.col(report) if isinstance(report, str) else report
    s = F.col(sortid) if isinstance(sortid, str) else sortid
    return F.concat(r, F.lit("_"), s.cast("string"))


def with_item_key(items: DataFrame) -> DataFrame:
    return items.withColumn("item_key", item_key_expr())


def usable_rows(items: DataFrame) -> DataFrame:
    """Rows a statement can use: company, period, report and amount all present."""
    return items.where(
        F.col("company").isNotNull() & F.col("period").isNotNull()
        & F.col("report").isNotNull() & F.col("amount").isNotNull()
    )


def statement_cells(items: DataFrame) -> DataFrame:
    """Long statements: one row per (company, period, item_key) with the first amount.

    "First" is the feed order: the smallest record number among rows with a
    usable amount. Rows sharing a record number are identical copies, so no tie
    remains and the result does not depend on partitioning.
    """
    return (
        usable_rows(items)
        .select(*KEYS, item_key_expr().alias("item_key"), "amount", "record_no")
        .groupBy(*KEYS, "item_key")
        .agg(F.min_by("amount", "record_no").alias("amount"))
    )


def first_and_last_cells(items: DataFrame) -> DataFrame:
    """Each cell's amount as first reported and as last restated, from one pass over the feed."""
    return (
        usable_rows(items)
        .select(*KEYS, item_key_expr().alias("item_key"), "amount", "record_no")
        .groupBy(*KEYS, "item_key")
        .agg(F.min_by("amount", "record_no").alias("first"), F.max_by("amount", "record_no").alias("last"))
    )


def cells_over_time(items: DataFrame) -> DataFrame:
    """The amount each cell shows over time: company, period, item_key, amount, since, until.

    At any moment a cell shows the usable record with the smallest number among those loaded
    by then. So a record counts from its own load until one with a smaller number is loaded,
    and a record that is loaded no earlier than a smaller one never counts. ``until`` is null for the
    amount that stays. A cell that is sent again and again keeps a single row.
    """
    earlier = Window.partitionBy(*KEYS, "item_key").orderBy("record_no").rowsBetween(Window.unboundedPreceding, -1)
    return (
        usable_rows(items)
        .select(*KEYS, item_key_expr().alias("item_key"), "amount", "record_no", F.col("loaded_at").alias("since"))
        .withColumn("until", F.min("since").over(earlier))
        .where("until IS NULL OR since < until")
        .drop("record_no")
    )


def cells_known_at(items: DataFrame, moments: DataFrame, key: str, at: str) -> DataFrame:
    """The cells of each moment's statement as known then: (key, item_key, amount).

    ``moments`` has a unique ``key``, a company, a period and the time ``at``. Exactly one row per
    cell comes out however often the statement was sent, because a cell's spans don't overlap.
    """
    asked = moments.select(key, *KEYS, F.col(at).alias("_at"))
    seen = (F.col("since") <= F.col("_at")) & (F.col("until").isNull() | (F.col("_at") < F.col("until")))
    return asked.join(cells_over_time(items), KEYS).where(seen).select(key, "item_key", "amount")


def named_cells(cells: DataFrame) -> DataFrame:
    """Replace each item key by its dictionary name; unmapped keys keep the key."""
    mapping = F.create_map(*[x for k, v in sorted(ITEM_NAMES.items()) for x in (F.lit(k), F.lit(v))])
    return cells.select(
        *KEYS,
        F.coalesce(F.element_at(mapping, F.col("item_key")), F.col("item_key")).alias("item"),
        "amount",
    )


def distinct_item_keys(cells: DataFrame) -> list[str]:
    """The item keys that occur, in code-point order.

    This collects one short string per distinct item key, a dimension bounded by
    the reports' line numbers, never by the number of rows.
    """
    keys = [r[0] for r in cells.select("item_key").distinct().collect()]
    return sorted(keys)


def wide_statements(cells: DataFrame, item_keys: list[str] | None = None, named: bool = True,
                    by: list[str] | None = None) -> DataFrame:
    """One row per statement (or other key in ``by``), one double column per item key in code-point order.

    Columns carry the dictionary name when ``named`` (the raw key otherwise).
    The pivot puts each cell straight into its column, so a statement costs as much
    as it has cells, however many item keys there are. A statement's cells are brought
    together first: only they are shuffled, never half-filled wide rows. Passing
    ``item_keys`` skips the small job that finds them.
    """
    if item_keys is None:
        item_keys = distinct_item_keys(cells)
    by = by or KEYS
    if not item_keys:
        return cells.select(*by).distinct()
    wide = cells.repartition(*by).groupBy(*by).pivot("item_key", item_keys).agg(F.first("amount"))
    return wide.toDF(*by, *[item_name(k) if named else k for k in item_keys])


def statements_with(items: DataFrame, names: list[str]) -> DataFrame:
    """One row per statement with only the named items, from one aggregation of the feed.

    The values are those of ``wide_statements``: the first amount in feed order. Every
    statement has a row, also one without any of these items. An item that occurs in no
    statement gets no column. Only a handful of amounts per statement is shuffled, however
    often a company sent it.
    """
    usable = usable_rows(items).select(*KEYS, item_key_expr().alias("item_key"), "amount", "record_no")
    wanted = {key: name for key, name in ITEM_NAMES.items() if name in names}
    found = {r[0] for r in usable.where(F.col("item_key").isin(list(wanted))).select("item_key").distinct().collect()}
    firsts = [F.min_by("amount", F.when(F.col("item_key") == key, F.col("record_no"))).alias(name)
              for key, name in wanted.items() if key in found]
    if not firsts:
        return usable.select(*KEYS).distinct()
    return usable.groupBy(*KEYS).agg(*firsts)


def build_statements(items: DataFrame) -> tuple[DataFrame, list[str]]:
    """Wide named statements from line items, and the ordered raw item keys."""
    cells = statement_cells(items)
    keys = distinct_item_keys(cells)
    return wide_statements(cells, keys), keys
