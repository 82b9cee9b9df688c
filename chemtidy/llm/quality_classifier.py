"""A quality classifier learnt from trusted good texts and unlabelled web text.

Positive-unlabelled learning: unlabelled text is a mix of good and bad in some
proportion, so the risk on bad texts is the risk on unlabelled ones less the part
that good ones cause. This difference is kept from falling below zero (the
non-negative risk), which stops the model from learning the good texts by heart.

No bad text needs a label: the share of good ones (the class prior) is estimated from
how often unlabelled texts look as good as trusted ones. This estimate and the
fit count every unlabelled text; samples only give the fit its start and its step sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtidy.llm import blocks
from chemtidy.llm.quality_rules import measure
from chemtidy.llm.tables import saved
from chemtidy.sources.tables import read_table

# Bytes by kind: letters, digits, white space and single marks that tell prose from junk.
_KINDS = [range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r\x0b\x0c", b".", b",", b"!", b"?", b"|", b"#*$%&", b"<>=/\\_",
          range(128, 192), range(192, 256), b"'\"-:;()"]
_KIND = np.full(256, len(_KINDS), np.int64)
for _n, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = _n
PAIRS = 256
FEATURES = PAIRS + 2
# Weight of the squared weights in the risk.
RIDGE = 1e-4


def features(block: blocks.Block) -> np.ndarray:
    """How often each kind of byte follows each other kind in a text, and how much of it repeats itself.

    All are roots of shares.
    """
    kind = _KIND[block.data]
    text = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    inside = text[1:] == text[:-1]
    pair = (text[:-1] * PAIRS + kind[:-1] * 16 + kind[1:])[inside]
    count = np.bincount(pair, minlength=len(block) * PAIRS).reshape(len(block), PAIRS)
    found = measure(block)
    words = np.maximum(found["n_words"], 1)
    repeats = np.stack((found["n_repeat_words"] / words, np.minimum(found["n_dup_lines"] / words, 1)), 1)
    return np.sqrt(np.hstack((count / np.maximum(count.sum(1, keepdims=True), 1), repeats)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 200, rate: float = 0.1) -> np.ndarray:
    """Weights (the last one is the offset) that minimise the non-negative risk under logistic loss."""
    p, u = _with_offset(positive), _with_offset(unlabelled)
    weights = np.zeros(p.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        sp, su = _chance(p @ weights), _chance(u @ weights)
        as_good = -(p.T @ (1 - sp)) / len(p)
        as_bad = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        risk = np.logaddexp(0, u @ weights).mean() - prior * np.logaddexp(0, p @ weights).mean()
        slope = prior * as_good + as_bad if risk >= 0 else -as_bad
        slope += RIDGE * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def refined(weights: np.ndarray, positive: np.ndarray, drawn: np.ndarray, unlabelled: DataFrame, prior: float, passes: int = 8) -> np.ndarray:
    """Go on from ``weights`` to the least risk over all rows of ``unlabelled``, in Newton steps.

    Each step is one pass that adds up slopes and losses. Its curvature comes from the ``drawn`` rows,
    which changes the number of steps but not where they end. A step that raises the
    risk, or takes the part on bad texts below zero, is halved.
    """
    p, sample = _with_offset(positive), _with_offset(drawn)
    best, least = weights, np.inf
    for _ in range(passes):
        total = summed(unlabelled, lambda x, w=weights: _slope_and_loss(_with_offset(x), w))
        slope = total[:-2] / total[-1] - prior * p.mean(0) + RIDGE * weights
        as_bad = total[-2] / total[-1] - prior * np.logaddexp(0, p @ weights).mean()
        risk = max(as_bad, 0) + prior * np.logaddexp(0, -p @ weights).mean() + RIDGE / 2 * weights @ weights
        if least < np.inf and (as_bad < 0 or risk > least):
            weights = (weights + best) / 2
            continue
        best, least = weights, risk
        if np.abs(slope).max() < 1e-5:
            break
        chance = _chance(sample @ weights)
        curve = (sample * (chance * (1 - chance))[:, None]).T @ sample / len(sample) + RIDGE * np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, slope)
    return best


def class_prior(positive: np.ndarray, drawn: np.ndarray, unlabelled: DataFrame, splits: int = 4) -> float:
    """The share of good texts among all rows of ``unlabelled``.

    Above any score, the share of unlabelled texts is at least the prior times the share of
    good ones. So the smallest ratio of the two bounds the prior, and reaches it where
    hardly any bad text scores as high. Half of the good texts train the score and the
    others are counted; margins for chance keep small counts from deciding. The result is the
    mean over ``splits`` random halves, all counted in one pass.
    """
    random, tries = np.random.default_rng(0), []
    for _ in range(splits):
        order = random.permutation(positive)
        half = (len(order) + 1) // 2
        weights, counted = fit(order[:half], drawn, 0.5), _with_offset(order[half:] if len(order) > 1 else order)
        cuts = np.quantile(counted @ weights, np.linspace(0, 0.95, 39))[:, None]
        tries.append((weights, cuts, (counted @ weights >= cuts).mean(1), len(counted)))
    total = summed(unlabelled, lambda x: np.concatenate([*((_with_offset(x) @ w >= cuts).sum(1) for w, cuts, *_ in tries), [len(x)]]))
    found = []
    for (*_, good, n), count in zip(tries, np.split(total[:-1], splits)):
        share, margin = count / total[-1], np.sqrt(np.log(40) / 2) * (total[-1] ** -0.5 + n ** -0.5)
        found.append((share / good)[np.argmin((share + margin) / good)])
    return float(np.clip(np.mean(found), 0.01, 0.99))


def summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of what ``measure`` gives for the features ``x`` of all rows; tasks send one vector each."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_matrix(b.column("x").to_pylist())) for b in batches if b.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.astype(float))], ["place", "value"])

    found = rows.select("x").mapInArrow(scan, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(found, key=lambda r: r["place"])])


def _slope_and_loss(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Slope and value of the loss of taking all rows for bad, and their number."""
    value = x @ weights
    return np.concatenate((x.T @ _chance(value), [np.logaddexp(0, value).sum(), len(x)]))


def _chance(value: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -value))


def _with_offset(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def _matrix(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.float16).reshape(-1, FEATURES).astype(float)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, which no label is learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def described(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the features ``x`` of each row's whole text, half a kilobyte a row; a null text counts as an empty one."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks.text_blocks(batch.column("text")):
                rows = pa.array([x.tobytes() for x in features(block).astype(np.float16)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(block.first, len(block)), rows], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, "doc_id long, x binary")


def _drawn(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` of the distinct ``rows``, chosen by a hash; all if there are no more."""
    share = most / max(rows.count(), most)
    return rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 20)) < int(share * (1 << 20))).distinct()


def train(found: DataFrame, labels: DataFrame, sample: int = 10_000) -> np.ndarray:
    """Fit on about ``sample`` trusted good documents and all unlabelled ones.

    ``found`` is a stored table of ``described`` rows. ``labels`` (``doc_id``, ``quality``) names the
    good documents; no other label is read. Nothing in the held-out fifth is used.
    Without any good document all scores are 0.5.
    """
    named = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    ids = _drawn(named.select(F.col("doc_id").cast("long").alias("doc_id")), sample)
    unlabelled = found.where(~held_out(F.col("doc_id")))
    good, other = (_matrix(sorted(r["x"] for r in rows.select("x").collect())) for rows in (
        _drawn(unlabelled.join(F.broadcast(ids), "doc_id", "left_semi"), sample), _drawn(unlabelled, sample)))
    if not len(good) or not len(other):
        return np.zeros(FEATURES + 1)
    prior = class_prior(good, other, unlabelled)
    return refined(fit(good, other, prior), good, other, unlabelled, prior)


def score(found: DataFrame, weights: np.ndarray, least: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` for each ``described`` row.

    Null and empty texts get the score of a text without any evidence.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = _chance(_with_offset(_matrix(batch.column("x").to_pylist())) @ weights)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(value)], ["doc_id", "score"])

    scores = found.select("doc_id", "x").mapInArrow(scan, "doc_id long, score double")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def classified(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from ``docs`` and ``labels``, then score all of ``docs``; texts are read once."""
    found = saved(described(docs), "text-features")
    return score(found, train(found, labels))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    return classified(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
