"""Quality rules as weak supervision: rules vote or abstain, a label model weighs them.

No single rule rejects a document. Each looks at one measure of the text and
votes for good (1), for bad (-1) or not at all (0). Expectation-maximisation
then estimates from all documents how often each rule is right, and the
posterior probability of good quality decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtidy.llm import blocks
from chemtidy.llm.tables import saved
from chemtidy.sources.tables import read_table

_MARKS = np.zeros(256, bool)
_MARKS[list(b"#*$%&|<>")] = True
# A to Z, a to z, and the first bytes of characters beyond ASCII.
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(192, 256)]] = True
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_letters", "n_upper", "n_shouts", "n_bars"]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def measure(block: blocks.Block) -> dict[str, np.ndarray]:
    """The measures of each text in a block."""
    data = block.data
    starts, ends, bounds = blocks.words(block)
    text = blocks.owners(bounds)
    found = {"n_words": np.diff(bounds),
             "word_chars": block.per_text(((data & 0xC0) != 0x80) & ~blocks.SPACE[data]),
             "n_symbols": block.per_text(_MARKS[data])}

    first, last, own = blocks.lines(block)
    spoken = np.searchsorted(starts, last) > np.searchsorted(starts, first)
    line_text = blocks.owners(own)[spoken]
    keys = blocks.mixed(blocks.hashes(data, first, last)[spoken] + line_text.astype(np.uint64))
    order = np.lexsort((keys, line_text))
    again = (keys[order[1:]] == keys[order[:-1]]) & (line_text[order[1:]] == line_text[order[:-1]])
    found["n_dup_lines"] = np.bincount(line_text[order[1:]][again], minlength=len(block))

    hashed = blocks.hashes(data, starts, ends)
    head = np.flatnonzero(text[2:] == text[:-2])
    window = blocks.mixed(blocks.mixed(blocks.mixed(hashed[head] + text[head].astype(np.uint64)) + hashed[head + 1]) + hashed[head + 2])
    head = head[_repeated(window)]
    covered = np.zeros(len(text), bool)
    for k in range(3):
        covered[head + k] = True
    found["n_repeat_words"] = np.bincount(text[covered], minlength=len(block))

    found["n_letters"] = block.per_text(_LETTERS[data])
    found["n_upper"] = block.per_text((data >= 65) & (data <= 90))
    found["n_shouts"] = block.per_text(data == 33)
    found["n_bars"] = block.per_text(data == 124)
    return found


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of each row's whole ``text``; a null text counts as an empty one.

    ``n_words``: words without white space; ``word_chars``: their characters;
    ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a word
    that equal an earlier line; ``n_repeat_words``: words in three-word windows
    that occur twice or more; ``n_letters``,
    ``n_upper``, ``n_shouts``, ``n_bars``: letters, capitals A-Z,
    exclamation marks and vertical bars.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks.text_blocks(batch.column("text")):
                found = measure(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(block)), *(pa.array(found[m], pa.int64()) for m in MEASURES)],
                    ["doc_id", *MEASURES])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, ", ".join(["doc_id long", *(f"{m} long" for m in MEASURES)]))


def votes() -> dict[str, Column]:
    """Each rule's vote, from the measures of a document.

    Rules on defects vote for bad where they find one and abstain elsewhere, as
    the lack of one defect says little about the others.
    """
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    length, letters = F.col("word_chars") / words, F.col("n_letters") / chars
    bad = lambda found: F.when(found, -1).otherwise(0)
    return {
        "symbols": bad(F.col("n_symbols") / words >= 0.25),
        "capitals": bad(F.col("n_upper") / chars >= 0.4),
        "shouting": bad(F.col("n_shouts") / words >= 0.25),
        "tables": bad(F.col("n_bars") / words >= 0.15),
        "repeated_lines": bad(F.col("n_dup_lines") / words >= 0.05),
        "repeated_words": bad(F.col("n_repeat_words") / words >= 0.4),
        "letters": F.when(letters >= 0.9, 1).when(letters < 0.6, -1).otherwise(0),
        "word_length": bad((length < 2) | (length > 20)),
    }


def label_model(patterns: np.ndarray, counts: np.ndarray, prior: float = 0.5, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Probability of good quality for each vote pattern, and each rule's accuracy.

    ``patterns`` holds one row for each combination of votes, ``counts`` how many
    documents have it. A rule that votes is right with a chance of its own, and
    independently of the others. ``prior`` is the chance of a document without
    votes: a fitted one would let the many good documents outvote every rule on
    a rare defect. Rounds start from the balance of the votes.
    """
    good, bad = (patterns == 1).astype(float), (patterns == -1).astype(float)
    chance = (good.sum(1) + 0.5) / (good.sum(1) + 2 * bad.sum(1) + 1)
    right = np.zeros(patterns.shape[1])
    for _ in range(rounds):
        before = right
        right = ((chance * counts) @ good + ((1 - chance) * counts) @ bad + 8) / (counts @ (good + bad) + 10)
        right = np.clip(right, 0.5, 0.999)  # no rule is worse than a guess
        odds = np.log(prior / (1 - prior)) + (good - bad) @ np.log(right / (1 - right))
        chance = 1 / (1 + np.exp(-odds))
        if np.abs(right - before).max() < 1e-9:
            break
    return chance, right


def judge(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Measures, votes' posterior and verdict for each row of ``docs`` (``doc_id``, ``text``).

    ``base_failed``: under 50 words, or over half of the words in repeated
    three-word windows. ``kept``: not ``base_failed`` and ``p_good`` of ``least`` or
    more. Repeated rows are judged alike; an empty table gives an empty one.
    """
    found = saved(measured(docs), "text-measures")
    rules = votes()
    code = reduce(lambda a, b: a * 3 + b + 1, rules.values(), F.lit(0))
    table = found.withColumn("_code", code)
    seen = table.groupBy("_code").count().collect()  # at most 3 ** rules rows, whatever the input
    codes, counts = np.array([r["_code"] for r in seen], int), np.array([r["count"] for r in seen], float)
    patterns = codes[:, None] // 3 ** np.arange(len(rules))[::-1] % 3 - 1
    chance, _ = label_model(patterns, counts)
    posterior = F.create_map(*(F.lit(x) for pair in zip(codes.tolist(), chance.tolist()) for x in pair)) if len(seen) else F.create_map().cast("map<int,double>")
    return (table.withColumn("p_good", F.element_at(posterior, F.col("_code")))
            .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= least))
            .drop("_code"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict for every document."""
    return judge(read_table(spark, root, "documents"))
