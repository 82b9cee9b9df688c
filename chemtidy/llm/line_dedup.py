"""Removal of lines that repeat across a corpus, exactly or with a few edits.

A segment-partition edit join. If two lines differ in at most ``edits`` bytes and
one is cut into ``edits + 1`` segments, one segment stands unchanged in the other
line, shifted by a few places at most. So each line is listed under its own
segments and under the substrings where segments of lines of its own length or
slightly shorter ones could stand. Lines that meet are compared by how far they
agree with each further edit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtidy.llm import blocks, near_duplicates
from chemtidy.llm.components import linked_items, met_members, seated
from chemtidy.llm.tables import saved, sized
from chemtidy.sources.tables import read_table

# Pairs up to which the strays of a list are paired with its members.
PAIRS = 1024

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Substrings:
    """Hashes of any substrings of one buffer, each at the cost of two look-ups."""

    def __init__(self, data: np.ndarray):
        self.shrink = np.full(len(data) + 1, _INVERSE)
        self.shrink[0] = 1
        self.shrink = np.multiply.accumulate(self.shrink)
        grow = np.full(len(data), _BASE)
        grow[:1] = 1
        terms = (data.astype(np.uint64) + np.uint64(1)) * np.multiply.accumulate(grow)
        self.total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return blocks.mixed((self.total[ends] - self.total[starts]) * self.shrink[starts])


def segment_keys(text: Substrings, starts: np.ndarray, ends: np.ndarray, edits: int) -> np.ndarray:
    """The keys under which lines are listed, one row per line; equal keys mean an equal segment of equal place.

    For lines shorter by ``less`` bytes, segment ``i`` can stand only so far to
    either side that the edits before it and after it allow (both bounds below).
    """
    found = []
    for less in range(edits + 1):
        size = ends - starts - less
        for i in range(edits + 1):
            first, last = size * i // (edits + 1), size * (i + 1) // (edits + 1)
            for shift in range(max(-i, less - (edits - i)), min(i, less + edits - i) + 1):
                place = np.clip(starts + first + shift, starts, ends)
                key = text.of(place, np.minimum(place + last - first, ends))
                found.append(blocks.mixed(key + (size * (edits + 1) + i).astype(np.uint64)))
    return np.stack(found, 1)


def odd_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each line, which of 64 kinds of bytes it holds an odd number of times, one bit each.

    An edit changes two bits at most, so lines with more different bits than
    twice the edits can't be alike.
    """
    seen = np.concatenate((np.zeros(1, np.uint64), np.bitwise_xor.accumulate(np.uint64(1) << (data & 63).astype(np.uint64))))
    return seen[ends] ^ seen[starts]


def line_rows(docs: DataFrame, edits: int, words: int) -> DataFrame:
    """Each line with words: ``doc_id``, a hash of the whole text (``row``, as ids may repeat), its number in the text, size, odd bytes, hash, segment keys and ``edge``.

    Lines of under ``words`` words have no keys; ``edge`` says whether they begin or end
    a text of several lines, and is null for longer ones.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks.text_blocks(batch.column("text")):
                starts, ends, bounds = blocks.lines(block)
                begun = blocks.words(block)[0]
                count = np.searchsorted(begun, ends) - np.searchsorted(begun, starts)
                text, starts, ends, long = blocks.owners(bounds)[count > 0], starts[count > 0], ends[count > 0], count[count > 0] >= words
                edge = (np.diff(text, prepend=-1) != 0) != (np.diff(text, append=-1) != 0)
                breaks = np.concatenate(([0], np.cumsum(block.data == 10)))
                part = Substrings(block.data)
                keys = segment_keys(part, starts[long], ends[long], edits)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).slice(block.first, len(block)).take(pa.array(text)) for c in ("doc_id", "row")),
                    pa.array((breaks[starts] - breaks[block.offsets[text]]).astype(np.int32)),
                    pa.array((ends - starts).astype(np.int32)),
                    pa.array(odd_bytes(block.data, starts, ends).view(np.int64)),
                    pa.array(blocks.mixed(part.of(starts, ends) + (ends - starts).astype(np.uint64)).view(np.int64)),
                    pa.ListArray.from_arrays((np.concatenate(([0], np.cumsum(long))) * keys.shape[1]).astype(np.int32), keys.ravel().view(np.int64)),
                    pa.array(edge, mask=long),
                ], ["doc_id", "row", "line", "size", "odd", "hash", "keys", "edge"])

    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("row"), "text").mapInArrow(
        scan, "doc_id long, row long, line int, size int, odd long, hash long, keys array<long>, edge boolean")


def within_edits(left: list[bytes], right: list[bytes], edits: int) -> np.ndarray:
    """Which pairs of lines differ in at most ``edits`` bytes inserted, deleted or replaced.

    For each shift between the lines, follows how far into the right one they can
    agree with one more edit each time. All pairs are searched for their next
    difference at once, so the steps depend on ``edits`` and not on the lines' length.
    """
    size = np.array([[len(a), len(b)] for a, b in zip(left, right)], np.int64).reshape(-1, 2)
    near = np.flatnonzero(np.abs(size[:, 0] - size[:, 1]) <= edits)
    result = np.zeros(len(left), bool)
    if not len(near):
        return result
    size = size[near]
    most = int(size[:, 1].max())
    a = np.frombuffer(b"".join([bytes(edits) + left[k].ljust(most + edits + 1, b"\0") for k in near]), np.uint8).reshape(len(near), -1)
    b = np.frombuffer(b"".join([right[k].ljust(most + 1, b"\0") for k in near]), np.uint8).reshape(len(near), -1)
    place = np.arange(most + 1)

    def agreed(shift: int, start: np.ndarray) -> np.ndarray:
        """Where the right lines first differ from the left ones, moved by ``shift``, from ``start`` on, or where either ends."""
        end = np.minimum(size[:, 1], size[:, 0] - shift)
        differ = a[:, edits + shift:edits + shift + most + 1] != b
        differ &= place >= start[:, None]
        differ[np.arange(len(end)), np.maximum(end, 0)] = True
        return np.minimum(differ.argmax(1), end)

    reach = {0: agreed(0, np.zeros(len(near), np.int64))}
    for spent in range(1, edits + 1):
        before, reach = reach, {}
        for shift in range(-spent, spent + 1):
            ways = [before[s] + more for s, more in ((shift, 1), (shift - 1, 0), (shift + 1, 1)) if s in before]
            reach[shift] = agreed(shift, np.max(ways, 0))
    for shift, end in reach.items():
        result[near[(size[:, 0] - size[:, 1] == shift) & (end == size[:, 1])]] = True
    return result


def close_lines(edits: int) -> Callable[[list[dict]], Callable[[dict], np.ndarray]]:
    """Finds the lines of a block that differ from another one in at most ``edits`` bytes."""
    def finder(members: list[dict]) -> Callable[[dict], np.ndarray]:
        lines = [m["line"].encode() for m in members]
        comp, size, odd = np.array([m["comp"] for m in members]), np.array([m["size"] for m in members]), np.array([m["odd"] for m in members], np.int64).view(np.uint64)

        def alike(row: dict) -> np.ndarray:
            near = np.flatnonzero((comp != row["comp"]) & (np.abs(size - row["size"]) <= edits) & (np.bitwise_count(odd ^ np.int64(row["odd"]).view(np.uint64)) <= 2 * edits))
            return near[within_edits([row["line"].encode()] * len(near), [lines[k] for k in near], edits)] if len(near) else near

        return alike

    return finder


def alike_lines(rows: DataFrame, docs: DataFrame, edits: int) -> DataFrame:
    """(``node``, ``component``) for the hashes of lines that differ from others in a few edits only.

    ``rows``: the stored result of ``line_rows``. Texts are read again only for the
    documents that hold a line with a possible partner.
    """
    keys = rows.select("hash", F.struct("size", "odd").alias("n"), F.explode("keys").alias("value"))
    met = saved(keys.groupBy("value").agg(F.min("hash").alias("_a"), F.max("hash").alias("_b")).where("_a <> _b").select("value"), "shared-segments")
    posts = saved(keys.join(sized(met), "value").select("value", F.col("hash").alias("doc_id"), "n", F.lit(0).alias("weight")).distinct(), "listed-lines")

    listed = posts.select(F.col("doc_id").alias("hash")).distinct()
    at = (rows.select("hash", "doc_id", "row", "line").join(listed, "hash").groupBy("hash").agg(F.min(F.struct("doc_id", "row", "line")).alias("_at"))
          .groupBy("_at.doc_id", "_at.row").agg(F.collect_list(F.struct("_at.line", "hash")).alias("_lines")))  # lines of one document
    at = saved(at, "listed-places")
    texts = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("row"), "text").join(sized(at, 200_000), ["doc_id", "row"])
                  .select(F.explode(F.transform("_lines", lambda x: F.struct(
                      x["hash"].alias("hash"), F.get(F.split("text", "\n"), x["line"]).alias("line")))).alias("_l"))
                  .select("_l.*").dropDuplicates(["hash"]), "listed-texts")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part = batch.slice(k, 1000)
                left, right = ([x.encode() for x in part.column(c).to_pylist()] for c in ("_x", "_y"))
                yield part.select(["a", "b"]).filter(pa.array(within_edits(left, right, edits)))

    def fits(n: Column, m: Column) -> Column:
        return (F.abs(n["size"] - m["size"]) <= edits) & (F.bit_count(n["odd"].bitwiseXOR(m["odd"])) <= 2 * edits)

    def verified(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.toDF("a", "_x"), "a").join(texts.toDF("b", "_y"), "b")
        return both.select("a", "b", "_x", "_y").mapInArrow(close, "a long, b long")

    def strays(known: DataFrame) -> DataFrame:
        """Links of the lines that lie outside the largest component of a list: pair by pair, in crowded lists by blocks of members."""
        held = known.groupBy("value", "comp").count()
        main = held.groupBy("value").agg(F.max(F.struct("count", "comp")).alias("_m"), F.count("*").alias("_k"), F.sum("count").alias("_n")).where("_k > 1")
        listed = saved(known.join(main.select("value", F.col("_m.comp").alias("_main"), (F.col("_n") * (F.col("_n") - F.col("_m.count")) > PAIRS).alias("_crowded")), "value")
                       .select("value", "doc_id", "n", "comp", "_main", "_crowded"), "mixed-lists")
        few, many = listed.where("NOT _crowded"), listed.where("_crowded").select(F.col("value").alias("group"), "doc_id", "comp", "_main")
        own = few.where("comp <> _main").select("value", F.col("doc_id").alias("a"), F.col("n").alias("m"), F.col("comp").alias("d"))
        pairs = few.join(own, "value").where((F.col("comp") != F.col("d")) & fits(F.col("n"), F.col("m")) & ((F.col("comp") == F.col("_main")) | (F.col("a") < F.col("doc_id"))))
        seats, visits = seated(many.drop("_main"), many.where("comp <> _main").drop("_main"))
        items = texts.join(rows.select("hash", "size", "odd").dropDuplicates(["hash"]), "hash").withColumnRenamed("hash", "doc_id")
        met_ = met_members(seats, visits, items, close_lines(edits)).select("a", "b")
        return verified(pairs.select("a", F.col("doc_id").alias("b")).distinct()).union(met_)

    return linked_items(posts, verified, strays, fits=fits)


def repeated_lines(docs: DataFrame, edits: int = 2, words: int = 5, common: int = 10) -> DataFrame:
    """``doc_id``, ``row`` (the hash of the text) and, in ``lines``, its lines that repeat an earlier one: number (from 0), size and ``origin``, the first such line.

    Earlier: in a document with a smaller id, or further up. Lines repeat each
    other if they differ in at most ``edits`` bytes, or if such lines connect them.
    Lines of under ``words`` words recur by chance, so they count only as headers or
    footers: equal lines that stand in the corpus at least ``common`` times, nine
    tenths of them as the first or last line of a text. ``share``: the part of the
    document's bytes in long lines that repeated ones hold.
    """
    rows = saved(line_rows(docs, edits, words), "lines")
    near = alike_lines(rows, docs, edits).toDF("hash", "_near")
    counted = rows.groupBy("hash").agg(F.count("*").alias("_n"), F.min(F.struct("doc_id", "row", "line")).alias("_first"),
                                       F.sum(F.col("edge").cast("int")).alias("_edges")).where(F.col("_edges").isNull() | (F.col("_n") >= common) & (10 * F.col("_edges") >= 9 * F.col("_n")))
    groups = counted.join(near, "hash", "left").withColumn("_near", F.coalesce("_near", "hash"))
    firsts = groups.groupBy("_near").agg(F.sum("_n").alias("_all"), F.min("_first").alias("origin")).where("_all > 1")
    again = groups.select("hash", "_near").join(firsts, "_near").select("hash", "origin")
    again = saved(again, "repeated-lines")
    marked = rows.select("doc_id", "row", "line", "size", "hash", F.when(F.col("edge").isNull(), F.col("size")).alias("_long")).join(sized(again), "hash", "left")
    repeats = F.col("origin").isNotNull() & (F.struct("doc_id", "row", "line") != F.col("origin"))
    return (marked.groupBy("doc_id", "row").agg(F.collect_list(F.when(repeats, F.struct("line", "size", "origin"))).alias("lines"),
                                         (F.sum(F.when(repeats, F.col("_long")).otherwise(0)) / F.sum("_long")).alias("share"))
            .where(F.size("lines") > 0))


def without_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the lines whose numbers the stored table ``dropped`` (``doc_id``, ``row``, ``lines``) names."""
    row = docs.select(F.struct("*").alias("_row"), F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("row"))
    text = F.col("_row.text")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("lines", i)), "\n")
    cleaned = row.join(sized(dropped.withColumnRenamed("doc_id", "_id"), 200_000), ["_id", "row"], "left").select(
        F.col("_row").withField("text", F.when(F.col("lines").isNull(), text).otherwise(kept)).alias("_row"))
    return cleaned.select("_row.*")


def sparing_copies(docs: DataFrame, found: DataFrame, most: float) -> DataFrame:
    """``doc_id``, ``row`` and the numbers of the lines to drop, so that near duplicates stay alike.

    ``found``: the stored result of ``repeated_lines``. A document with over ``most`` of
    its long lines repeated may be a copy of the one where most of them come
    from. Both are compared without the lines that they have from elsewhere;
    if they are near duplicates, the copy keeps what it shares with its original.
    """
    numbers = F.col("lines.line")
    heavy = saved(found.where(F.col("share") > most).select("doc_id"), "mostly-repeated")
    lines = found.where(F.col("share") > most).select("doc_id", "row", F.inline("lines"))
    source = (lines.where("origin.doc_id <> doc_id").groupBy("doc_id", F.col("origin.doc_id").alias("b")).agg(F.sum("size").alias("_n"))
              .groupBy("doc_id").agg(F.max(F.struct("_n", "b")).alias("_m")).select("doc_id", "_m.b"))
    pairs = saved(source.join(sized(heavy.toDF("b")), "b", "left_anti").select(F.col("doc_id").alias("a"), "b"), "likely-copies")
    shared = (lines.join(sized(pairs), (F.col("doc_id") == F.col("a")) & (F.col("origin.doc_id") == F.col("b")))
              .groupBy("doc_id", "row", "origin").agg(F.min("line").alias("line")).groupBy("doc_id", "row").agg(F.collect_list("line").alias("_shared")))
    spared = saved(found.join(shared, ["doc_id", "row"], "left").select("doc_id", "row", F.when(F.col("_shared").isNull(), numbers).otherwise(
        F.array_except(numbers, "_shared")).alias("lines")), "lines-from-elsewhere")

    paired = saved(pairs.select(F.explode(F.array("a", "b")).alias("_id")).distinct(), "paired")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(sized(paired), F.col("doc_id") == F.col("_id"), "left_semi")
    texts = saved(without_lines(texts, spared), "paired-texts")
    copies = near_duplicates.verified(pairs, saved(near_duplicates.sketches(texts, 5), "sketches"), texts, 5, 80)
    copies = saved(copies.select(F.col("a").alias("doc_id")).distinct(), "copies")
    return spared.join(sized(copies), "doc_id", "left_semi").union(found.select("doc_id", "row", numbers).join(sized(copies), "doc_id", "left_anti"))


def without_repeated_lines(docs: DataFrame, edits: int = 2, words: int = 5, most: float = 0.5, spare_copies: bool = True) -> DataFrame:
    """``docs`` with the lines that repeat earlier ones taken out of ``text``; every row and column stays.

    With ``spare_copies``, near duplicates of an earlier document keep the lines they
    share with it, so that document deduplication still finds them; see
    ``sparing_copies`` for ``most``. Without it, no repeated line stays.
    Null texts and rows without ``doc_id`` stay as they are; rows that repeat a
    ``doc_id`` are cleaned each by itself, equal ones alike.
    """
    found = repeated_lines(docs, edits, words)
    if spare_copies:
        dropped = sparing_copies(docs, saved(found, "found-lines"), most)
    else:
        dropped = found.select("doc_id", "row", F.col("lines.line").alias("lines"))
    return without_lines(docs, saved(dropped, "dropped-lines"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    return without_repeated_lines(read_table(spark, root, "documents"), spare_copies=False)
