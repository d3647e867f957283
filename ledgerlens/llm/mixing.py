"""Mixing sources to target weights by weighted fair queueing.

Every source serves its documents in a fixed shuffled order. A document's virtual
finish time is the number of words its source has served by then, over the source's
target: sources with a large target advance slowly in virtual time and so get more
words served before any given moment. Sorting all documents by finish time
interleaves the sources in proportion, and cutting the sequence at the word budget
leaves each close to its target. Sources smaller than their target start over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.workspace import Workspace, fresh_name

MAX_EPOCHS = 3
RUN_ROWS = 50_000  # documents whose running total one task computes at a time


def count_words(text: str | Column) -> Column:
    """Words between ASCII blanks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source (source, source_size, n): its weight and its target in words.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, ... and share the total
    by weight. No target exceeds ``max_epochs`` times its source; what is left over is
    shared among the others by weight again. With capped sources first, the level that
    each remaining unit of weight receives rises up to the last capped source and falls
    after it, so its maximum is the final level. One row per source is all this sorts.
    """
    everyone = Window.partitionBy()
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", (F.row_number().over(ranked) - 1) % 3 + 1)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    before = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weights = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = weighed.withColumn("level", left / weights)
    return level.select("source", "source_size", "n", "weight",
                        F.least(cap, F.max("level").over(everyone) * F.col("weight")).alias("target"))


def _running(rows: DataFrame, group: list[str], run: str, order: list, value: str, out: str) -> DataFrame:
    """Inclusive running totals in long groups: within runs, plus the totals of earlier runs."""
    totals = rows.groupBy(*group, run).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(g).alias(f"_{g}") for g in group], F.col(run).alias("_run"),
                            F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*group, run).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumn("_local", F.sum(value).over(inside))
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group] + [F.col(run) == F.col("_run")]
    return (local.join(offsets, same).withColumn(out, F.col("_local") + F.col("_before"))
            .drop("_local", "_before", "_run", *[f"_{g}" for g in group]))


def fair_queue(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
               max_epochs: int = MAX_EPOCHS, seed: int = 17, row_col: str | None = None) -> DataFrame:
    """Schedule all documents: one row per document and epoch it could be served in.

    Columns: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``epoch`` (from 0), ``finish`` (virtual finish time) and ``served`` (whether the
    sequence reaches this row within the budget, the size of all sources together).
    Documents without words appear once, never served. A null source is a source of its
    own; repeated ids are scheduled each. Other columns are not read; an empty table gives an empty one.
    The order depends on ids and ``seed`` alone, so reruns agree. ``row_col`` names a column
    that tells rows of one id apart; it is returned as ``row``.
    """
    row = ["row"] if row_col else []
    sized = Workspace(docs.sparkSession, "mixing").save(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), count_words(text_col).alias("size"),
                        *[F.col(row_col).alias(r) for r in row]))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")),
                             max_epochs).withColumnRenamed("source", "_name")
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**40))
    joined = (sized.join(sources, F.col("source").eqNullSafe(F.col("_name"))).drop("_name").withColumn("place", place)
              .withColumn("run", F.floor(F.col("place") / 2**40 * F.ceil(F.col("n") / RUN_ROWS))))
    queued = _running(joined, ["source"], "run", ["place", "doc_id", "size", *row], "size", "done")
    epochs = F.when(F.col("size") > 0, F.sequence(F.lit(0), F.lit(max_epochs - 1))).otherwise(F.array(F.lit(0)))
    timed = (queued.withColumn("epoch", F.explode(epochs))
             .withColumn("finish", F.when(F.col("size") > 0, (F.col("done") + F.col("epoch") * F.col("source_size")) / F.col("target")))
             .select("doc_id", "source", "size", "source_size", "target", "epoch", "finish", "n", (F.col("place") / 2**40).alias("share"), *row))
    # All sources together serve the budget by time 1, give or take a document each, so
    # equal slices of time hold about equally many words. Documents without words, which
    # have no time, are spread over the slices.
    total = sized.agg(F.sum("size").alias("budget"), F.ceil(F.count(F.lit(1)) / RUN_ROWS).alias("slices"))
    sliced = timed.crossJoin(F.broadcast(total)).withColumn("slice", F.floor(F.coalesce("finish", "share") * F.col("slices")))
    served = _running(sliced, [], "slice", ["finish", "source", "doc_id", "epoch", *row], "size", "words")
    return served.select("doc_id", "source", "size", "source_size", "target", "epoch", "finish",
                         ((F.col("words") <= F.col("budget")) & (F.col("size") > 0)).alias("served"), *row)


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", position_col: str | None = None) -> DataFrame:
    """The mixed corpus itself: served documents in queue order, repeated once per epoch.

    Keeps all columns of ``docs``. Documents without words are not served. Each row is a
    document of its own, also when its id is null or repeated. Written files don't keep the order of
    rows; ``position_col`` names a new column to sort by after reading them (with ties by id).
    """
    columns, key, row = docs.columns, id_col, None
    if not docs.groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("n")).where("id IS NULL OR n > 1").isEmpty():
        key = row = fresh_name(docs, "_row")  # written, so that both sides of the join see the same numbers
        docs = Workspace(docs.sparkSession, "mixing").save(docs.withColumn(row, F.monotonically_increasing_id()))
    served, times, at = fresh_name(docs, "_served"), fresh_name(docs, "_times"), position_col or fresh_name(docs, "_at")
    queue = fair_queue(docs, id_col, source_col, text_col, row_col=row).where("served").select(F.col("row" if row else "doc_id").alias(served), "finish")
    place = queue.groupBy(served).agg(F.collect_list("finish").alias(times))
    mixed = (docs.join(place, docs[key] == F.col(served)).select(*[docs[c] for c in columns], F.explode(times).alias(at))
             .orderBy(at, id_col))
    return mixed if position_col else mixed.drop(at)
