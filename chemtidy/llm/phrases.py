"""Collocations: phrases whose words stand together far more often than apart.

The corpus is mined from single words up: a longer run can only be frequent if the
two runs that it extends are. What is frequent is then counted exactly and by its text.
It can also be mined in ``shards``. A phrase that occurs ``support`` times in all
occurs ``support / shards`` times in one of them at least, so each shard is mined
at that lower support. This lets more rare phrases through to the exact count.

Many tasks mine one shard together, so neither its size nor a frequent phrase
burdens a single one. The runs found so far travel as a bitmap of fixed size. It lets some
others through when it fills up, which costs time but changes no count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chemtidy.llm import blocks
from chemtidy.llm.tables import saved
from chemtidy.sources.tables import read_table

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_INSIDE = ~_BREAKS
_INSIDE[[9, 32]] = False
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Distinct runs that a task sums up before it hands them on.
_MOST_HELD = 4_000_000


@dataclass
class Runs:
    """The words of a block and how far a phrase can go from each: to the end of its piece."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashed: np.ndarray
    left: np.ndarray

    def extended(self, value: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the runs one word longer than those that ``value`` holds, by their first word."""
        return blocks.mixed(value * _STEP + np.concatenate((self.hashed[length:], np.zeros(min(length, len(value)), np.uint64))))


def runs_of(block: blocks.Block, languages: np.ndarray) -> Runs:
    """``languages``: a hash for each text, so that equal phrases of two languages differ."""
    data = blocks.LOWER[block.data]
    starts, ends = blocks.ranges(_INSIDE[data], block.offsets)
    text = np.searchsorted(block.offsets, starts, "right") - 1
    piece = np.concatenate(([0], np.cumsum(_BREAKS[data])))[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(starts)))
    left = np.repeat(first + size, size) - np.arange(len(starts))
    return Runs(data, starts, ends, text, blocks.mixed(blocks.hashes(data, starts, ends) ^ languages[text]), left)


def _held(known: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Which hashes a bitmap lets through."""
    place = value >> np.uint64(65 - (len(known) * 8).bit_length())
    return ((known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


def frequent_runs(runs: Runs, known: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``longest``, which words begin a run that may be frequent, and all runs' hashes.

    ``known`` is a bitmap of the frequent runs found so far. A run of the last
    length counts if both runs that it extends are in there.
    """
    value, fine = runs.hashed, np.ones(len(runs.hashed), bool)
    for length in range(1, longest + 1):
        if length > 1:
            value = runs.extended(value, length - 1)
            fine = fine & np.append(fine[1:], False)[:len(fine)] & (runs.left >= length)
        yield fine, value
        if length < longest:
            fine = fine & _held(known, value)


def _language_blocks(batch: pa.RecordBatch) -> Iterator[tuple[blocks.Block, np.ndarray, pa.Array]]:
    """Blocks of texts with the language of each and its hash."""
    coded = batch.column("lang").dictionary_encode()
    seeds = np.array([int.from_bytes(hashlib.sha256(x.encode()).digest()[:8]) for x in coded.dictionary.to_pylist()], np.uint64)
    for block in blocks.text_blocks(batch.column("text"), 2 * blocks.BLOCK_BYTES):
        own = coded.indices.slice(block.first, len(block)).to_numpy(zero_copy_only=False)
        yield block, seeds[own], batch.column("lang").slice(block.first, len(block))


def _summed(value: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and the sum of each one's times."""
    order = np.argsort(value)
    value, first = np.unique(value[order], return_index=True)
    return value, np.add.reduceat(times[order], first) if len(value) else times


def _packed(ascending: np.ndarray) -> bytes:
    """Steps between 32-bit numbers, all their first bytes first, as the last ones are mostly zero and shrink to nothing."""
    return np.diff(ascending, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.uint32).ravel(), dtype=np.uint32)


def mined(docs: DataFrame, known: np.ndarray, length: int, shards: int, least: int) -> np.ndarray:
    """``known`` and all runs of ``length`` words that occur ``least`` times in one of the shards.

    Tasks hand on the sums of their runs as arrays, one for each range of hashes. Of
    a hash 32 bits and the range are kept, so a few runs may be counted together.
    """
    ranges = 2 << (int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        value, times = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        waiting: list[np.ndarray] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            new = sum(map(len, waiting))
            return _summed(np.concatenate((value, *waiting)), np.concatenate((times, np.ones(new, np.int32))))

        def rows() -> pa.RecordBatch:
            range_ = (value & np.uint64(ranges - 1)).astype(np.int32)
            order = np.argsort(range_, kind="stable")
            bounds = np.searchsorted(range_[order], np.arange(ranges + 1)).astype(np.int32)
            runs = (value[order] >> np.uint64(32)).astype(np.uint32)
            return pa.RecordBatch.from_arrays([pa.array(np.full(ranges, shard, np.int32)), pa.array(np.arange(ranges, dtype=np.int32)),
                                               pa.array([_packed(runs[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
                                               pa.ListArray.from_arrays(bounds, times[order].astype(np.int32))], ["shard", "range", "runs", "times"])

        for batch in batches:
            for block, seeds, _ in _language_blocks(batch):
                for fine, found in frequent_runs(runs_of(block, seeds), known, length):
                    pass
                waiting.append(found[fine])
                if sum(map(len, waiting)) > _MOST_HELD:
                    (value, times), waiting = merged(), []
                    if len(value) > _MOST_HELD:
                        yield rows()
                        value, times = value[:0], times[:0]
        value, times = merged()
        yield rows()

    def frequent(table: pa.Table) -> pa.Table:
        runs = np.concatenate([_unpacked(x.as_py()) for x in table.column("runs")])
        value, total = _summed(runs, table.column("times").combine_chunks().flatten().to_numpy().astype(np.int64))
        return pa.table({"place": value[total >= least].astype(np.int64) >> (33 - (len(known) * 8).bit_length())})

    found = docs.mapInArrow(count, "shard int, range int, runs binary, times array<int>").groupBy("shard", "range").applyInArrow(frequent, "place long")
    # Built-in bitmaps count places from 1 and come in pieces of 4096 bytes.
    place = F.col("place") + 1
    pieces = found.groupBy(F.bitmap_bucket_number(place).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    both = known.copy()
    for piece in pieces.collect():  # a fixed number at most
        start = (piece["piece"] - 1) * 4096
        both[start:start + 4096] |= np.frombuffer(piece["bits"], np.uint8)
    return both


def counted(docs: DataFrame, known: np.ndarray, longest: int) -> DataFrame:
    """``lang``, ``phrase``, its number of words and of occurrences in all texts, for every run that ``known`` lets through.

    The empty phrase of no words has the number of all words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, seeds, langs in _language_blocks(batch):
                runs = runs_of(block, seeds)
                joined, starts, ends = blocks.spaced(runs.data, runs.starts, runs.ends)
                words = np.bincount(runs.text, minlength=len(block))
                yield pa.RecordBatch.from_arrays([langs, pa.array([""] * len(block)), pa.array(np.zeros(len(block), np.int32)), pa.array(words)], ["lang", "phrase", "words", "n"])
                for length, (fine, value) in enumerate(frequent_runs(runs, known, longest), 1):
                    at = np.flatnonzero(fine & _held(known, value))
                    _, first, times = np.unique(value[at], return_index=True, return_counts=True)
                    head = at[first]
                    a, b = starts[head], ends[head + length - 1]
                    size = b - a
                    offset = np.concatenate(([0], np.cumsum(size)))
                    letters = joined[np.arange(offset[-1]) + np.repeat(a - offset[:-1], size)]
                    phrase = pa.Array.from_buffers(pa.large_string(), len(head), [None, pa.py_buffer(offset.astype(np.int64)), pa.py_buffer(letters)])
                    yield pa.RecordBatch.from_arrays([pc.take(langs, pa.array(runs.text[head])), phrase.cast(pa.string()), pa.array(np.full(len(head), length, np.int32)), pa.array(times)],
                                                     ["lang", "phrase", "words", "n"])

    return docs.mapInArrow(count, "lang string, phrase string, words int, n long").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def _part(first: Column, size: Column) -> Column:
    return F.array_join(F.slice("_w", first, size), " ")


def collocations(docs: DataFrame, longest: int = 4, support: int = 30, cover: int = 80, best: int = 2000,
                 shards: int = 1, filter_bits: int = 1 << 26) -> DataFrame:
    """The ``best`` phrases of two to ``longest`` words of each language, ranked by how closely their words belong together.

    Texts are lower-cased (A-Z only) and phrases don't cross punctuation or line
    breaks. A phrase with ``a`` occurrences, cut into two parts with ``l`` and ``r``, scores
    ``2000000 * a / (l + r)``, rounded down, at its weakest cut. One that stands inside a longer
    frequent phrase in ``cover`` per cent of its occurrences is left out. ``n``: all words of the
    language. Null texts are empty, a null language is ``und``, repeated rows count each time.
    ``filter_bits``, a power of two up to 2 ** 32, bounds what is sent to every task.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    known = np.zeros(filter_bits // 8, np.uint8)
    for length in range(1, longest + 1):
        known = mined(texts, known, length, shards, -(-support // shards))
    found = saved(counted(texts, known, longest).where((F.col("n") >= support) | (F.col("words") == 0)), "phrase-counts")

    candidates = found.where("words > 1").withColumn("_w", F.split("phrase", " "))
    parts = found.where("words > 0").select("lang", "phrase", "n")
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k"), "_w")
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("_l"), _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("_r"))
    scored = (cuts.join(parts.toDF("lang", "_l", "l"), ["lang", "_l"]).join(parts.toDF("lang", "_r", "r"), ["lang", "_r"])
              .withColumn("score", F.expr("(CAST(a AS decimal(20, 0)) * 2000000) div (CAST(l AS decimal(20, 0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("_c")))

    inner = candidates.where("words > 2").select("lang", F.col("n").alias("_longer"), "_w", "words", F.explode(F.expr("sequence(2, words - 1)")).alias("_size"))
    inner = inner.select("lang", "_longer", "_w", "_size", F.explode(F.expr("sequence(1, words - _size + 1)")).alias("_at"))
    longer = inner.groupBy("lang", _part(F.col("_at"), F.col("_size")).alias("phrase")).agg(F.max("_longer").alias("_longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("_longer").isNull() | (F.col("_longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * cover))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "_c.l", "_c.r", "_c.score").withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    totals = found.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The closest phrases of each language in all documents."""
    return collocations(read_table(spark, root, "documents"))
