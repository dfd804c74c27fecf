"""Removal of lines that repeat, exactly or with one character changed.

Lines are compared without case and outer blanks.  Two lines are near copies
when one becomes the other by replacing, inserting or removing one character,
however long or short they are.  They are found by their deletion
neighbourhoods: each line lists the hashes of what is left when any one of its
characters is deleted, and near copies have such a variant in common (or one is
a variant of the other).

Variants are only listed where a partner can differ.  Each line is cut into
zones; one edit leaves everything outside one zone as it was.  So only zones
whose surroundings occur in another line too are searched, and the variants of
a zone are those of its own characters.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.llm.scratch import BROADCAST_ROWS, Scratch, broadcast_if_small

#: A line of n characters has 2 zones and one more for each time that this
#: number fits into the root of n, so that both the hashing of surroundings and
#: the variants of a zone stay affordable for texts without line breaks.
ZONE_ROOT = 16


def _normal(line: Column) -> Column:
    return F.lower(F.trim(line))


def _part(text: str, start: Column | str, end: Column | str) -> Column:
    """The characters of a column from ``start`` up to ``end``."""
    start, end = (F.col(at) if isinstance(at, str) else at for at in (start, end))
    return F.substr(text, start + 1, end - start)


def _zones(length: Column) -> Column:
    """The zones of a line as structs of ``extra``, ``start`` and ``end``.

    Zones follow from the length of the shorter line of a pair.  A line takes
    part as a pair's shorter line or one of equal length (``extra`` 0), and as
    the longer line, whose zone holds one more character (``extra`` 1)."""
    return F.concat(_zones_with(length, 0), _zones_with(length, 1))


def _zones_with(length: Column, extra: int) -> Column:
    n = length - extra
    count = F.floor(F.sqrt(n) / ZONE_ROOT).cast("long") + 2

    def zone(i: Column) -> Column:
        start, end = F.floor(n * i / count), F.floor(n * (i + 1) / count) + extra
        return F.struct(F.lit(extra).alias("extra"), start.cast("int").alias("start"), end.cast("int").alias("end"))

    zones = F.transform(F.sequence(F.lit(0).cast("long"), count - 1), zone)
    return F.when(n > 0, zones).otherwise(F.slice(zones, 1, 0))


def _surroundings(line: Column, length: Column) -> Column:
    """A hash of what lies outside each zone."""
    return F.transform(
        _zones(length),
        lambda z: F.xxhash64(length - z["extra"], z["start"], F.substr(line, F.lit(1), z["start"]), F.substr(line, z["end"] + 1)),
    )


def _variants(zone: Column, key: Column, text: Column) -> Column:
    """Structs of ``side`` and ``variant`` for the characters of a zone.

    Lines of equal length meet on side 0, where the place of the deleted
    character counts.  Otherwise the whole zone of the shorter line (side 1)
    meets the longer line's zone without one character (side 2)."""
    whole, longer = F.lit(-1).cast("long"), zone["extra"] == 1
    size = zone["end"] - zone["start"]

    def without(i: Column) -> Column:
        rest = F.concat(F.substr(text, F.lit(1), i), F.substr(text, i + 2))
        return F.struct(F.when(longer, 2).otherwise(0).alias("side"), F.xxhash64(key, F.when(longer, whole).otherwise(i.cast("long")), rest).alias("variant"))

    full = F.array(F.struct(F.lit(1).alias("side"), F.xxhash64(key, whole, text).alias("variant")))
    deleted = F.transform(F.filter(F.sequence(F.lit(0), size), lambda i: i < size), without)
    return F.when(longer, deleted).otherwise(F.concat(deleted, full))


def _near_copies(scratch: Scratch, docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Distinct lines (``line``) that are near copies of an earlier one."""
    around = distinct.select("line", "first", F.posexplode("around").alias("at", "key"))
    shared = scratch.save(around.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
    met = broadcast_if_small(shared, around, "key").groupBy("line", "first").agg(F.collect_list(F.struct("at", "key")).alias("open"))
    # Numbers in the order of the lines' first places stand for the lines from here on.
    places = scratch.save(scratch.save(met).orderBy("first").select("line", "first.*", "open", F.monotonically_increasing_id().alias("id")))
    texts = docs.select("doc_id", F.xxhash64("text").alias("row"), F.split("text", "\n").alias("lines"))
    wanted = places.select("id", F.col("doc_id").alias("at_doc"), F.col("row").alias("at_row"), "pos")
    same_row = F.col("doc_id").eqNullSafe(F.col("at_doc")) & (F.col("row") == F.col("at_row"))
    found = (F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted).join(texts, same_row)
    found = scratch.save(found.select("id", _normal(F.element_at("lines", F.col("pos") + 1)).alias("text")).dropDuplicates(["id"]))

    zone = found.join(places.select("id", F.explode("open").alias("o")), "id").select("id", "o.at", "o.key", "text", F.element_at(_zones(F.length("text")), F.col("o.at") + 1).alias("zone"))
    # Written out, so that the zone's text is cut once and not for each variant.
    zone = scratch.save(zone.select("id", "at", "key", "zone", _part("text", "zone.start", "zone.end").alias("text")))
    variants = zone.select("id", "at", F.explode(_variants(F.col("zone"), F.col("key"), F.col("text"))).alias("v"))
    variants = scratch.save(variants.select("id", "at", "v.side", "v.variant"))

    # Each line only asks for the earliest one that it meets.
    earliest = variants.groupBy("variant", ((3 - F.col("side")) % 3).alias("side")).agg(F.min("id").alias("other"))
    pairs = variants.join(earliest, ["variant", "side"]).where("other < id").select("id", "at", "other").distinct()
    near = pairs.join(zone.select("id", "at", "zone"), ["id", "at"]).join(found, "id")
    near = near.join(found.select(F.col("id").alias("other"), F.col("text").alias("other_text")), "other")
    near = near.select("id", "text", "other_text", "zone.start", "zone.end", (F.length("other_text") - F.length("text") + F.col("zone.end")).alias("other_end"))
    # The distance takes the square of the length, so it is asked of the zones only.
    same_around = (_part("text", F.lit(0), "start") == _part("other_text", F.lit(0), "start")) & (
        _part("text", "end", F.length("text")) == _part("other_text", "other_end", F.length("other_text"))
    )
    near = near.where(same_around & (F.levenshtein(_part("text", "start", "end"), _part("other_text", "start", "other_end"), 1) == 1))
    return places.join(near.select("id").distinct(), "id").select("line")


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Keep the earliest of all lines that are copies or near copies.

    Earlier means a smaller doc_id, then an earlier line.  A line goes when an
    equal line is earlier, or when the first line with its wording is a near
    copy of an earlier line, whether or not that one stays.  Near copies are
    one character apart at any length.  Blank lines always stay.

    Returns the columns of ``docs`` with the remaining lines in ``text``, and
    ``n_lines`` and ``n_removed``, which replace columns of those names.  Null
    and empty texts come back as they are.  Rows with equal doc_id and text
    are treated as one document and come back alike; a null doc_id counts as
    the earliest.
    """
    scratch = Scratch(docs.sparkSession, "line-dedup")
    docs = docs.drop("n_lines", "n_removed")
    row = F.xxhash64("text").alias("row")
    lines = docs.select("doc_id", row, F.posexplode(F.split("text", "\n")).alias("pos", "text")).where("trim(text) <> ''").withColumn("text", _normal("text")).withColumn("length", F.length("text"))
    lines = lines.select(F.struct("doc_id", "row", "pos").alias("at"), F.struct(F.xxhash64("text").alias("hash"), "length").alias("line"), _surroundings(F.col("text"), F.col("length")).alias("around"))
    lines = scratch.save(lines)
    distinct = scratch.save(lines.groupBy("line").agg(F.min("at").alias("first"), F.first("around").alias("around"), F.count("*").alias("copies")))
    near = scratch.save(_near_copies(scratch, docs, distinct).withColumn("near", F.lit(True)))

    marked = broadcast_if_small(near, distinct.select("line", "first", "copies"), "line", "left")
    repeated = scratch.save(marked.where("copies > 1 or near").select("line", "first", "near"))
    removed = broadcast_if_small(repeated, lines.select("at", "line"), "line").where("near or at <> first")
    removed = scratch.save(removed.groupBy("at.doc_id", "at.row").agg(F.collect_set("at.pos").alias("removed")))

    marked = docs.withColumn("__row", F.xxhash64("text"))
    cut = removed.select(F.col("doc_id").alias("__doc"), F.col("row").alias("__cut"), F.col("removed").alias("__removed"))
    marked = marked.join(cut, F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.col("__row") == F.col("__cut")), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, at: ~F.array_contains("__removed", at)), "\n")
    n_lines = F.when(F.coalesce(F.length("text"), F.lit(0)) > 0, F.size(F.split("text", "\n"))).otherwise(0)
    return marked.select(
        *(F.when(F.col("__removed").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns),
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("__removed"), F.lit(0)).cast("long").alias("n_removed"),
    )
