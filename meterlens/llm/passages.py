"""Removal of passages that repeat across documents, exactly or nearly.

A passage can be pasted anywhere, also within a line.  Texts are therefore cut
into paragraphs by content: after a word whose hash is the smallest among its
neighbours.  Inside a repeated passage the cuts are the same everywhere.

Near copies are found by MinHash banding: of each paragraph's set of word
shingles, ``ROWS`` smallest values make the key of a band, and paragraphs that
agree in one of ``BANDS`` bands are compared by their exact Jaccard similarity.
At the least similarity, 99.4% of all pairs meet in some band.  The verified
links form components, and of each component the earliest paragraph stays.

A passage begins and ends inside paragraphs, and an edited word changes the one
that holds it.  So each removed stretch is then followed beyond both ends, word
by word beside the copy that stays, over single edits, as long as both agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.llm.components import connected_components
from meterlens.llm.scratch import Scratch, broadcast_if_small
from meterlens.llm.shingles import BASE, batches_by_bytes, mix, powers, shingle_sets, word_hashes
from meterlens.llm.similarity_join import links, spanning_pairs

#: A cut's hash is the smallest among this many words on either side.
REACH = 6
#: Paragraphs are near copies from this Jaccard similarity on, in hundredths.
WIDTH, PERCENT = 5, 80
#: A pair at similarity s meets with probability 1 - (1 - s^ROWS)^BANDS.
BANDS, ROWS = 5, 2
#: Paragraphs of one band key that are compared at once, and of several keys.
BLOCK, TOGETHER = 1000, 250
#: Bytes beside a removed stretch in which its true end is looked for.  A
#: passage that goes on has paragraphs of its own there.
BESIDE = 400
#: Words that must agree after an edited one.
AGREE = 3

_TOP = np.uint64((1 << 64) - 1)
_TURNS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _bands(first: np.ndarray, count: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys of paragraphs, one after another, and how many each has.

    A paragraph's shingles are ``count`` consecutive ones from ``first`` on;
    without any, it has no keys.
    """
    held = np.flatnonzero(count)
    # Between two paragraphs' shingles lie others, which reduceat takes as segments of their own.
    bounds = np.column_stack([first[held], first[held] + count[held]]).reshape(-1)
    keys = np.zeros((len(held), BANDS), np.uint64)
    padded = np.append(shingles, _TOP)
    for turn, value in enumerate(_TURNS if len(held) else ()):
        lowest = np.minimum.reduceat(mix(padded * value), bounds)[::2]
        keys[:, turn // ROWS] = mix(keys[:, turn // ROWS] * np.uint64(BASE) + lowest + np.uint64(turn))
    return keys.reshape(-1), np.where(count > 0, BANDS, 0)


def _cuts(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which words, of texts with so many each, are the last of a paragraph."""
    # Room between the texts keeps them from influencing each other.
    place = np.arange(len(words)) + np.repeat(np.arange(1, len(counts) + 1) * REACH, counts)
    spread = np.full(len(words) + (len(counts) + 2) * REACH, _TOP)
    following = np.append(words[1:], _TOP)
    spread[place] = mix(words * np.uint64(BASE) + following)
    last = np.cumsum(counts)[counts > 0] - 1
    spread[place[last]] = _TOP  # the next word is in another text
    lowest = np.ones(len(spread), bool)
    for k in range(1, REACH + 1):
        lowest[k:] &= spread[k:] < spread[:-k]
        lowest[:-k] &= spread[:-k] < spread[k:]
    cut = lowest[place]
    cut[last] = True
    return cut


def _paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1).to_pylist()
        for start, part in batches_by_bytes(texts):
            words, counts, at = word_hashes(part)
            last = np.flatnonzero(_cuts(words, counts)) if len(words) else np.zeros(0, int)
            first = np.append(0, last[:-1] + 1)[: len(last)]
            text = np.searchsorted(np.cumsum(counts), first, side="right")
            base = np.cumsum([0] + [len(t) + 1 for t in part])
            begin = np.where(np.append(-1, text)[:-1][: len(text)] == text, at[first] - base[text], 0) if len(last) else first
            end = np.append(begin[1:], 0)[: len(last)]
            closing = np.append(text[1:] != text[:-1], True)[: len(last)]
            end = np.where(closing, base[text + 1] - 1 - base[text], end) if len(last) else end
            power, inverse = powers(len(words) + 1)
            sums = np.append(np.uint64(0), np.cumsum(words * power[: len(words)], dtype=np.uint64))
            whole = mix((sums[last + 1] - sums[first]) * inverse[first])
            rolled = np.zeros(max(len(words) - WIDTH + 1, 0), np.uint64)
            for k in range(WIDTH):
                rolled = rolled * np.uint64(BASE) + words[k : k + len(rolled)]
            # Shorter paragraphs than REACH are not compared, so they need no keys.
            count = np.where(last - first >= REACH, last - first + 2 - WIDTH, 0)
            keys, listed = _bands(first, count, mix(rolled))
            ends = np.cumsum(np.append(0, listed))
            opening = np.append(True, text[1:] != text[:-1])[: len(last)]
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(text + start)),
                    pa.array(begin, pa.int64()),
                    pa.array(end, pa.int64()),
                    pa.array(last - first + 1, pa.int64()),
                    pa.array(opening),
                    pa.array(closing),
                    pa.array(whole.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.view(np.int64))),
                ],
                ["doc_id", "begin", "end", "words", "opening", "closing", "content", "keys"],
            )


def _similar(group: pd.DataFrame) -> pd.DataFrame:
    content = group["content"].to_numpy()
    a, b = spanning_pairs(links(list(shingle_sets(group["text"].tolist(), WIDTH)), PERCENT))
    return pd.DataFrame({"a": content[a], "b": content[b]})


def _slice(begin: Column, end: Column) -> Column:
    """The part of ``text`` between two places in its bytes."""
    part = F.substring(F.encode("text", "utf-8"), begin.cast("int") + 1, (end - begin).cast("int"))
    return F.decode(part, "utf-8")


def _common(ours: list[bytes], theirs: list[bytes]) -> int:
    """How many of our words go along with theirs, single edits included."""
    i = j = agreed = 0
    while i < len(ours) and j < len(theirs):
        if ours[i] == theirs[j]:
            i, j = i + 1, j + 1
            agreed = i
            continue
        for own, other in ((1, 1), (1, 0), (0, 1)):  # a word replaced, added or left out
            after = ours[i + own : i + own + AGREE]
            if len(after) == AGREE and after == theirs[j + other : j + other + AGREE]:
                i, j = i + own, j + other
                break
        else:
            break
    return agreed


def _words(side: bytes, forward: bool) -> list[re.Match]:
    """The whole words beside a stretch, nearest first."""
    found = list(_WORD.finditer(side))
    if len(side) >= BESIDE:  # the farthest word may be cut
        found = found[:-1] if forward else found[1:]
    return found if forward else found[::-1]


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's stretches with their true ends, and the words won."""
    for batch in batches:
        spans, won = [], []
        for runs, sides in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            pieces, added = [(run["begin"], run["end"]) for run in runs], set()
            for side in sides:
                forward, at, ours = side["forward"], side["at"], side["ours"]
                own, theirs = _words(ours, forward), _words(side["theirs"], forward)
                n = _common([m.group().lower() for m in own], [m.group().lower() for m in theirs])
                if n:
                    base = at if forward else at - len(ours)
                    added |= {base + m.start() for m in own[:n]}
                    # A stretch ends where the next word begins.
                    end = own[n].start() if n < len(own) else own[n - 1].end()
                    pieces.append((at, at + end) if forward else (base + own[n - 1].start(), at))
            merged: list[list[int]] = []
            for begin, end in sorted(pieces):
                if merged and begin <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([begin, end])
            spans.append([{"begin": begin, "end": end} for begin, end in merged])
            won.append(sum(not any(run["begin"] <= word < run["end"] for run in runs) for word in added))
        kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind), pa.array(won, pa.int64())], ["doc_id", "spans", "won"])


def _true_ends(scratch: Scratch, docs: DataFrame, removed: DataFrame) -> DataFrame:
    """Follow removed stretches beside the copies that stay.

    ``removed`` has the paragraphs ``r`` that go from each ``doc_id``, in order,
    with the place of the copy that stays (``kept``).
    """
    alone = removed.select("doc_id", "r", F.posexplode("r").alias("i", "x"))
    before, after = F.get("r", F.col("i") - 1), F.get("r", F.col("i") + 1)
    other = F.col("x.kept")
    first = F.when(before.isNull() | (before["end"] != F.col("x.begin")), F.struct(F.lit(False).alias("forward"), F.col("x.begin").alias("at"), other["doc_id"].alias("other"), other["begin"].alias("there")))
    last = F.when(after.isNull() | (after["begin"] != F.col("x.end")), F.struct(F.lit(True).alias("forward"), F.col("x.end").alias("at"), other["doc_id"].alias("other"), other["end"].alias("there")))
    ends = scratch.save(alone.select("doc_id", F.explode(F.array_compact(F.array(first, last))).alias("e")).select("doc_id", "e.*"))

    def beside(at: str) -> Column:
        data, start = F.encode("text", "utf-8"), F.greatest(F.col(at) - BESIDE, F.lit(0))
        after = F.substring(data, F.col(at).cast("int") + 1, F.lit(BESIDE))
        return F.min(F.when(F.col("forward"), after).otherwise(F.substring(data, start.cast("int") + 1, (F.col(at) - start).cast("int"))))

    places = scratch.save(ends.select("other", "there", "forward").distinct())
    theirs = broadcast_if_small(places, docs.withColumnRenamed("doc_id", "other"), "other").groupBy("other", "there", "forward").agg(beside("there").alias("theirs"))
    ours = broadcast_if_small(ends, docs, "doc_id").groupBy(*ends.columns).agg(beside("at").alias("ours"))
    sides = ours.join(theirs, ["other", "there", "forward"]).groupBy("doc_id").agg(F.collect_list(F.struct("forward", "at", "ours", "theirs")).alias("sides"))
    runs = removed.select("doc_id", F.transform("r", lambda x: F.struct(x["begin"].alias("begin"), x["end"].alias("end"))).alias("runs"))
    return scratch.save(runs.join(sides, "doc_id").select("doc_id", "runs", "sides").mapInArrow(_extend, "doc_id long, spans array<struct<begin:long,end:long>>, won long"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Find the passages of every text that repeat an earlier one.

    Earlier means a smaller doc_id, then an earlier place.  Returns one row for
    each row of ``docs`` with a distinct doc_id: ``doc_id``, ``n_paragraphs``,
    ``n_removed`` (whole paragraphs that go), ``removed_words``, ``spans`` (begin
    and end of each removed stretch in bytes of the text) and ``repeats``
    (doc_ids that keep the paragraphs removed here, at most the document's own
    paragraphs).

    The first and last paragraphs of a text are bounded by its ends, not by
    content, and only go together with a neighbour or when they are the whole
    text; a short line with which many texts begin therefore stays.  Stretches
    of up to ``REACH`` words stay too.  Null and empty texts have no
    paragraphs.  Rows without a doc_id are left as they are.  Rows that repeat
    a doc_id count as one document with the paragraphs of all.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    docs = docs.select("doc_id", "text")
    kinds = "doc_id long, begin long, end long, words long, opening boolean, closing boolean, content long, keys array<long>"
    found = scratch.save(docs.where("doc_id is not null").mapInArrow(_paragraphs, kinds))

    # Equal paragraphs are one node.  Only keys that several of them have matter.
    distinct = scratch.save(found.where(F.col("words") > REACH).select("content", "keys").dropDuplicates(["content"]))
    banded = distinct.select("content", F.explode("keys").alias("key"))
    keys = scratch.save(banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    members = scratch.save(broadcast_if_small(keys, banded, "key"))
    scratch.drop(distinct)
    contents = scratch.save(members.select("content").distinct())
    places = broadcast_if_small(contents, found.select("content", "doc_id", "begin", "end"), "content")
    examples = scratch.save(places.groupBy("content").agg(F.min(F.struct("doc_id", "begin", "end")).alias("at")).select("content", "at.*"))
    texts = broadcast_if_small(examples, docs, "doc_id").select("content", _slice(F.col("begin"), F.col("end")).alias("text")).dropDuplicates(["content"])

    # The members of a key are compared with each other, in pairs of blocks
    # where there are many, and several small keys at once.
    several = F.lit(members.count() // TOGETHER + 1)
    placed = members.join(texts, "content").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    placed = placed.withColumn("own", F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    together = F.when(F.col("blocks") > 1, F.col("key")).otherwise(F.pmod(F.xxhash64("key"), several))
    placed = placed.select("content", "text", together.alias("key"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    classes = connected_components(scratch, placed.groupBy("key", "i", "j").applyInPandas(_similar, "a long, b long"))
    for done in (keys, members, contents, examples):
        scratch.drop(done)

    # The earliest paragraph of each class stays.
    labelled = found.drop("keys").join(classes, found.content == classes.node, "left").withColumn("class", F.coalesce("component", "content"))
    labelled = scratch.save(labelled.select("doc_id", "begin", "end", "words", "opening", "closing", "class"))
    scratch.drop(found)
    place = F.struct("doc_id", "begin", "end")
    kept = labelled.where(F.col("words") > REACH).groupBy("class").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1")
    repeats = labelled.join(kept, "class", "left").withColumn("gone", (F.col("words") > REACH) & F.col("kept").isNotNull() & (place != F.col("kept")))
    repeats = repeats.select("doc_id", F.struct("begin", "end", "words", "opening", "closing", F.coalesce("gone", F.lit(False)).alias("gone"), "kept").alias("p"))
    listed = repeats.groupBy("doc_id").agg(F.array_sort(F.collect_list("p")).alias("p"))

    def removed(x, i):
        before, after = F.coalesce(F.get("p", i - 1)["gone"], F.lit(False)), F.coalesce(F.get("p", i + 1)["gone"], F.lit(False))
        return x["gone"] & ((~x["opening"] & ~x["closing"]) | (x["opening"] & x["closing"]) | (x["opening"] & after) | (x["closing"] & before))

    listed = scratch.save(listed.select("doc_id", F.size("p").cast("long").alias("n_paragraphs"), F.filter("p", removed).alias("r")))
    scratch.drop(labelled)
    ends = _true_ends(scratch, docs, listed.where(F.size("r") > 0).select("doc_id", "r"))
    result = listed.join(ends, "doc_id", "left").select(
        "doc_id",
        "n_paragraphs",
        F.size("r").cast("long").alias("n_removed"),
        F.aggregate("r", F.coalesce("won", F.lit(0).cast("long")), lambda total, x: total + x["words"]).alias("removed_words"),
        "spans",
        F.array_sort(F.array_distinct(F.transform("r", lambda x: x["kept"]["doc_id"]))).alias("repeats"),
    )
    zero, none = F.lit(0).cast("long"), F.array()
    full = docs.select("doc_id").join(result, "doc_id", "left")
    return full.select(
        "doc_id",
        *(F.coalesce(c, zero).alias(c) for c in ("n_paragraphs", "n_removed", "removed_words")),
        F.coalesce("spans", none.cast("array<struct<begin:long,end:long>>")).alias("spans"),
        F.coalesce("repeats", none.cast("array<bigint>")).alias("repeats"),
    )


def without_passages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with repeated passages taken out of ``text``."""
    spans = repeated_passages(docs).where("n_removed > 0").select(F.col("doc_id").alias("__doc"), F.col("spans").alias("__spans")).dropDuplicates(["__doc"])
    joined = docs.join(spans, docs.doc_id == F.col("__doc"), "left")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform("__spans", lambda s: s["end"]))
    ends = F.concat(F.transform("__spans", lambda s: s["begin"]), F.array(F.octet_length("text").cast("long")))
    pieces = F.zip_with(starts, ends, _slice)
    text = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(F.array_join(pieces, ""))
    return joined.select(*(text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns))
