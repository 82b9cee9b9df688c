"""Drawing the documents that look most like a target text collection.

Features are words, hashed into buckets. How much more frequent a bucket is in the
target than in the corpus gives its gain, an array that scores any text. Noise from
a Gumbel distribution on top of the scores turns the choice of the highest ones into a
weighted draw without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chemtidy.llm import blocks
from chemtidy.llm.radix import ranked
from chemtidy.llm.tables import saved
from chemtidy.sources.tables import read_table

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

_TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _TABLE = np.where(_TABLE & 1, (_TABLE >> 1) ^ np.uint32(0xEDB88320), _TABLE >> 1).astype(np.uint32)
_LONG = 64


def crc32s(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each byte range, all short ones at once."""
    order = np.argsort(starts - ends, kind="stable")  # longest first, so the unfinished ones stand in front
    starts, size = starts[order], (ends - starts)[order]
    value = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    many = int(np.searchsorted(-size, -_LONG))
    for place in range(min(int(size.max(initial=0)), _LONG)):
        k = int(np.searchsorted(-size, -place))  # those with a byte at this place
        value[many:k] = _TABLE[(value[many:k] ^ data[starts[many:k] + place]) & 255] ^ (value[many:k] >> 8)
    value ^= np.uint32(0xFFFFFFFF)
    for i in range(many):
        value[i] = zlib.crc32(data[starts[i]:starts[i] + size[i]])
    out = np.empty_like(value)
    out[order] = value
    return out


def text_features(block: blocks.Block, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature of a block, its text, and each text's number of words."""
    data = blocks.LOWER[block.data]
    starts, ends = blocks.ranges(_WORD[data], block.offsets)
    bounds = np.searchsorted(starts, block.offsets)
    text, found, owner = blocks.owners(bounds), [], []
    if longest > 1:
        data, starts, ends = blocks.spaced(data, starts, ends)
    for size in range(1, longest + 1):
        head = np.flatnonzero(np.arange(len(text)) + size <= bounds[1:][text])
        found.append(crc32s(data, starts[head], ends[head + size - 1]) % np.uint32(buckets))
        owner.append(text[head])
    return np.concatenate(found).astype(np.int64), np.concatenate(owner), np.diff(bounds)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in blocks.text_blocks(batch.column("text")):
                total += np.bincount(text_features(block, longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more frequent each bucket is in the target, one added to every count."""
    size = float(len(corpus))
    s, t = float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((y + 1) * (s + size) / ((x + 1) * (t + size)))) for x, y in zip(corpus.tolist(), target.tolist())], np.int64)


def weighed(docs: DataFrame, gain: np.ndarray, longest: int) -> DataFrame:
    """``doc_id``, ``n_features``, ``n_words`` and ``weight``, the mean gain of a text's features rounded down."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks.text_blocks(batch.column("text")):
                bucket, text, words = text_features(block, longest, len(gain))
                count = np.bincount(text, minlength=len(block))
                total = np.zeros(len(block), np.int64)
                np.add.at(total, text, gain[bucket])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(block.first, len(block)), pa.array(count), pa.array(words),
                                                  pa.array(total // np.maximum(count, 1))], ["doc_id", "n_features", "n_words", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, "doc_id long, n_features long, n_words long, weight long")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
              buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for each row; the drawn ones have a rank, from 1.

    Of the texts with ``least_words`` words, ``percent`` per cent are drawn, those with the
    highest scores; ties go to the smaller ``doc_id``. Features are runs of one to ``longest``
    words, letters A-Z as a-z. A null text has no features and weight 0. A row without
    ``doc_id`` has no score and isn't drawn; rows that repeat one are drawn each by itself.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    rows = saved(weighed(docs, gain, longest).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "scored-texts")

    fit = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    scores = rows.where(fit).groupBy("score").agg(F.count("*").alias("_n"))  # scores span some ten thousand values
    places = (rows.where(fit).count() * percent) // 100
    above = scores.withColumn("_above", F.coalesce(F.sum("_n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    least = above.where(F.col("_above") < places).agg(F.min("score")).first()[0]
    close = fit & (F.col("score") >= F.lit(least)) if least is not None else F.lit(False)
    drawn = ranked(rows.where(close).withColumn("_lower", -F.col("score")), ["_lower", "doc_id"])
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= places, F.col("rank")))
    columns = ["doc_id", "n_features", "weight", "score"]
    return rows.where(~F.coalesce(close, F.lit(False))).select(*columns, F.lit(None).cast("long").alias("rank")).union(drawn.select(*columns, "rank"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of all documents, drawn by their likeness to the benchmark texts."""
    return resampled(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
