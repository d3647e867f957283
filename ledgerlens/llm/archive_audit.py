"""Fixity audit of web archives: locate corrupted records with Merkle trees.

Records are stored one after another in WARC files. Each record is hashed; the
hashes of the records that start in one stretch of a file are hashed in order of
offset, those hashes again per group of stretches, and so on up to one root per
file. Two replicas whose roots agree are the same. Where roots differ, only
children of differing nodes are compared, down to the records themselves, so the
comparison reads a path per damaged place and not the archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.workspace import Workspace

STRETCH = 1 << 16  # bytes of a file whose records share a leaf
FAN_OUT = 16
FILE_PAGES = 1_000


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                 file_pages: int = FILE_PAGES) -> DataFrame:
    """Lay pages out as WARC response records: (file, offset, record).

    ``file_pages`` consecutive ids share a file, in order of id, and ``offset`` is where
    the record starts. Null urls and bodies are written as empty ones; repeated pages
    are repeated records; pages without id share a file of their own.
    """
    body = F.coalesce(F.encode(F.col(body_col), "UTF-8"), F.lit(b""))
    url = F.coalesce(F.regexp_replace(F.col(url_col), r"[\r\n]", " "), F.lit(""))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col(id_col).cast("string"), F.lit("none")),
                    F.lit(">\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.length(body).cast("string"), F.lit("\r\n\r\n"))
    record = F.concat(F.encode(head, "UTF-8"), body, F.lit(b"\r\n\r\n"))
    file = F.format_string("pages-%s.warc", F.coalesce(F.floor(F.col(id_col) / file_pages).cast("string"), F.lit("none")))
    rows = pages.select(file.alias("file"), F.col(id_col).alias("_id"), record.alias("record"))
    before = Window.partitionBy("file").orderBy("_id", F.sha2("record", 256)).rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("file", F.coalesce(F.sum(F.length("record").cast("long")).over(before), F.lit(0)).alias("offset"), "record")


def _digest_of(children: str) -> Column:
    """The hash of child hashes in order of position; a child's position is hashed with it."""
    parts = F.transform(F.sort_array(children), lambda c: F.concat_ws(":", c["at"].cast("string"), c["hash"]))
    return F.sha2(F.array_join(parts, "\n"), 256)


def hash_tree(ws: Workspace, leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Tables (file, at, hash) from record hashes up to roots; ``at`` is the offset, then the node's number."""
    tree = [leaves]
    for level in range(levels):
        width = STRETCH if level == 0 else FAN_OUT
        parent = F.lit(0).cast("long") if level == levels - 1 else F.floor(F.col("at") / width)
        grouped = tree[-1].groupBy("file", parent.alias("parent")).agg(F.collect_list(F.struct("at", "hash")).alias("children"))
        tree.append(ws.save(grouped.select("file", F.col("parent").alias("at"), _digest_of("children").alias("hash"))))
    return tree


def _levels(*replicas: DataFrame) -> int:
    """Levels above the records so that no node has more than FAN_OUT children."""
    last = max(r.agg(F.max("at")).first()[0] or 0 for r in replicas)
    stretches, levels = last // STRETCH + 1, 2
    while stretches > FAN_OUT:
        stretches, levels = -(-stretches // FAN_OUT), levels + 1
    return levels


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records in which two replicas (file, offset, record) differ.

    Returns ``file``, ``offset``, ``first_hash``, ``second_hash`` and ``problem``:
    ``changed``, ``missing`` (only in the first) or ``extra`` (only in the second).
    Equal replicas give no rows. A null record or offset counts as damaged content: it is
    hashed as an empty record at offset -1. Repeated rows of one offset are compared as a
    sorted list. Other columns are not read.
    """
    ws = Workspace(first.sparkSession, "archive-audit")
    first, second = (ws.save(r.select("file", F.coalesce(F.col("offset").cast("long"), F.lit(-1)).alias("at"),
                                      F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash"))) for r in (first, second))
    levels = _levels(first, second)
    left, right = hash_tree(ws, first, levels), hash_tree(ws, second, levels)
    suspects = None
    for level in range(levels, -1, -1):
        sides = []
        for tree, name in ((left, "first_hash"), (right, "second_hash")):
            nodes = tree[level]
            if suspects is not None:
                width = STRETCH if level == 0 else FAN_OUT
                parent = F.lit(0).cast("long") if level == levels - 1 else F.floor(F.col("at") / width)
                nodes = nodes.withColumn("parent", parent).join(suspects, ["file", "parent"], "left_semi").drop("parent")
            sides.append(nodes.groupBy("file", "at").agg(F.array_join(F.sort_array(F.collect_list("hash")), ",").alias(name)))
        differing = sides[0].join(sides[1], ["file", "at"], "full").where(~F.col("first_hash").eqNullSafe(F.col("second_hash")))
        differing = ws.save(differing)
        suspects = differing.select("file", F.col("at").alias("parent"))
    problem = F.when(F.col("second_hash").isNull(), "missing").when(F.col("first_hash").isNull(), "extra").otherwise("changed")
    return differing.select("file", F.col("at").alias("offset"), "first_hash", "second_hash", problem.alias("problem"))
