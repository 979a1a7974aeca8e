"""Web archives (WARC) and their fixity audit by Merkle trees.

``write_records`` turns pages into WARC response records with their offsets in the
archive file they belong to.  ``digest_tree`` hashes the records of each archive, places
them by page id, and hashes ranges of ``FAN`` places into nodes, up to one root.  ``audit``
compares the roots of two replicas and follows only branches whose hashes differ, so an
audit of sound replicas reads one row per archive and a damaged record costs one path.
A place doesn't depend on other records, so a lost, added or shortened record leaves the
paths of those behind it alone, though their offsets move.

Defined results: null urls and bodies are written as empty; a record present in one
replica only is reported with a null digest for the other, and so are both versions of a
damaged record without page id; equal replicas and empty tables give no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfold.session import materialize

#: Children of a node, and pages of an archive file.
FAN, PAGES = 16, 1024


def record(url: Column, body: Column) -> Column:
    """A WARC 1.1 response record, two line ends behind it included."""
    payload = F.coalesce(body, F.lit(""))
    end = F.lit("\r\n")
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.sha2(payload, 256), F.lit("\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(payload).cast("string"), end, end, payload, end, end)


def write_records(pages: DataFrame) -> DataFrame:
    """``archive, offset, page_id, record`` for ``pages (page_id, url, html)``; archives hold pages with near ids."""
    records = pages.select(F.coalesce(F.floor(F.col("page_id") / PAGES), F.lit(-1)).alias("archive"), "page_id", record(F.col("url"), F.col("html")).alias("record"))
    before = Window.partitionBy("archive").orderBy("page_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("digest", F.sha2("record", 256)).withColumn(
        "offset", F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0))).drop("digest")


def read_records(records: DataFrame) -> DataFrame:
    """The pages in WARC ``records``: ``archive, offset, url, html, sound`` (the payload fits its digest)."""
    head = F.substring_index("record", "\r\n\r\n", 1)
    start = F.length(head) + 5
    header = lambda name: F.regexp_extract(head, rf"(?m)^{name}: ([^\r\n]*)", 1)
    html = F.substring(F.col("record"), start, F.length("record") - start - 3)
    return records.select("archive", "offset", header("WARC-Target-URI").alias("url"), html.alias("html"),
                          (F.sha2(html, 256) == F.substring_index(header("WARC-Payload-Digest"), ":", -1)).alias("sound"))


def digest_tree(records: DataFrame, levels: int = 4) -> DataFrame:
    """``archive, level, place, page_id, offset, digest``: hashes of records at level 0, of ranges of places above.

    The last level has one node for each archive.
    """
    leaves = records.select("archive", "page_id", "offset", F.sha2("record", 256).alias("digest"))
    place = F.coalesce(F.pmod("page_id", F.lit(PAGES)), F.pmod(F.xxhash64("digest"), F.lit(PAGES))).cast("long")
    nodes = [materialize(leaves.select("archive", F.lit(0).alias("level"), place.alias("place"), "page_id", "offset", "digest"), "records")]
    below = nodes[0].groupBy("archive", "place", "digest").agg(F.count("*").alias("copies"))
    for n in range(1, levels + 1):
        up = F.floor(F.col("place") / FAN) if n < levels else F.lit(0).cast("long")
        children = F.array_sort(F.collect_list(F.concat_ws(" ", F.col("place").cast("string"), "digest", F.col("copies").cast("string"))))
        below = materialize(below.groupBy("archive", up.alias("place")).agg(F.sha2(F.concat_ws("\n", children), 256).alias("digest"))
                            .withColumn("copies", F.lit(1)), "nodes")
        nodes.append(below.select("archive", F.lit(n).alias("level"), "place", F.lit(None).cast("long").alias("page_id"), F.lit(None).cast("long").alias("offset"), "digest"))
    return reduce(DataFrame.unionByName, nodes)


def audit(first: DataFrame, second: DataFrame, levels: int = 4) -> DataFrame:
    """``archive, page_id, offset, first_digest, second_digest`` of records that differ between two trees.

    The offset is that in the first replica, or in the second for a record that only it has.
    """
    suspects = None
    for level in range(levels, -1, -1):
        a, b = (tree.where(F.col("level") == level).drop("level") for tree in (first, second))
        if suspects is not None:
            up = F.floor(F.col("place") / FAN) if level < levels - 1 else F.lit(0).cast("long")
            a, b = (side.withColumn("up", up).join(suspects, ["archive", "up"], "left_semi").drop("up") for side in (a, b))
        if level:
            b = b.select("archive", "place", F.col("digest").alias("other"))
            differ = a.join(b, ["archive", "place"], "full").where(~F.col("digest").eqNullSafe(F.col("other")))
            suspects = materialize(differ.select("archive", F.col("place").alias("up")), "differences")
    both = a.withColumn("side", F.lit(1)).unionByName(b.withColumn("side", F.lit(2)))
    same = Window.partitionBy("archive", "page_id", "digest", "side").orderBy("offset")
    met = Window.partitionBy("archive", "page_id", "digest", "copy")
    alone = both.withColumn("copy", F.row_number().over(same)).withColumn("sides", F.count("*").over(met)).where("sides = 1")
    version = F.when(F.col("page_id").isNull(), F.concat_ws(" ", "digest", F.col("copy").cast("string"))).otherwise(F.lit(""))
    turn = Window.partitionBy("archive", "page_id", "version", "side").orderBy("offset")
    of = lambda side, column: F.max(F.when(F.col("side") == side, F.col(column)))
    return alone.withColumn("version", version).withColumn("turn", F.row_number().over(turn)).groupBy("archive", "page_id", "version", "turn").agg(
        F.coalesce(of(1, "offset"), of(2, "offset")).alias("offset"), of(1, "digest").alias("first_digest"), of(2, "digest").alias("second_digest")
    ).select("archive", "page_id", "offset", "first_digest", "second_digest")
