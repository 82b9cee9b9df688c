"""Best-fit packing of tokenised documents into training sequences of a fixed length.

Three steps, each usable alone:

1. ``token_pieces`` tokenises whole texts and cuts only those longer than a
   sequence.
2. ``packing_plan`` decides from the histogram of lengths alone how all pieces
   go together. It enumerates patterns of a few length classes that fill a
   sequence, fits how often each repeats by non-negative least squares, rounds,
   and gives what is left over to the tightest sequence that still has room.
3. ``pack`` applies the plan: the k-th piece of a length takes the k-th place
   that the plan has for this length.

The histogram has at most one row per possible length, so the plan's size and
the driver's work don't depend on the number of documents.
"""

from __future__ import annotations

import bisect
import os
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chemtidy.llm.blocks import BLOCK_BYTES, text_blocks
from chemtidy.llm.tables import saved
from chemtidy.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
# Words whose ids a worker keeps at most; beyond it, the cache starts anew.
CACHED_WORDS = 500_000
_PIECES = "doc_id long, piece int, start long, length long, ids binary"
# How the tokenizer splits normalised text before it merges characters; a space ends a word.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+| ")
# Words for the tokenizer's own code: whole texts, special tokens, and letters on which Unicode versions may differ.
_ODD = "[ \u0530-\U0010ffff]|<\\|"
# New words that are split and merged at once; more would only take memory.
_LEARNT_WORDS = 20_000
# Known words that new texts are compared with at once.
_SOUGHT_WORDS = 100_000
# Words whose ids are copied at once: the places of single ids take several times the memory of the ids.
_GATHERED_WORDS = 50_000
# Arrow splits words at these, the tokenizer doesn't: texts that hold one are encoded whole.
_SEPARATORS = "[\x1c-\x1f]"


class WordTokens:
    """Token ids by whole word, for the word tokenizer, which never merges across white space.

    Ids equal those of ``Tokenizer.encode(text, add_special_tokens=False)``, but
    a repeated word costs a look-up instead of a run of the tokenizer.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        self.tokenizer = Tokenizer.from_file(file)
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._clear()

    def _clear(self) -> None:
        self.parts = _Ids([" "], [[]])
        self.words = _Ids([None, ""], [[END_ID], []])

    def _part(self, part: str) -> list[int]:
        if not (part.isascii() and part.isprintable()):
            part = self.as_bytes.pre_tokenize_str(part)[0][0]
        return [t.id for t in self.tokenizer.model.tokenize(part)]

    def _learn(self, new: pa.Array) -> None:
        is_odd = pc.match_substring_regex(new, _ODD)
        if pc.any(is_odd).as_py():
            odd = new.filter(is_odd)
            self.words.add(odd, (self.tokenizer.encode(w, add_special_tokens=False).ids for w in odd.to_pylist()))
        plain = new.filter(pc.invert(is_odd))
        for k in range(0, len(plain), _LEARNT_WORDS):
            some = plain.slice(k, _LEARNT_WORDS)
            found = pa.array(_PARTS.findall(self.tokenizer.normalizer.normalize_str(" ".join([*some.to_pylist(), ""]))), pa.large_string()).dictionary_encode()
            at = self.parts.find(found.dictionary, lambda fresh: self.parts.add(fresh, (self._part(p) for p in fresh.to_pylist())))[found.indices.to_numpy()]
            ids, stops = self.parts.of(at)
            self.words.add(some, ids, np.diff(stops[at == 0], prepend=0))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each followed by the end id, and where each text's ids begin."""
        if len(self.words.known) > CACHED_WORDS:
            self._clear()
        split = pc.utf8_split_whitespace(texts)
        if pc.any(whole := pc.match_substring_regex(texts, _SEPARATORS)).as_py():
            split = pa.array([[f" {t}"] if w else s for t, w, s in zip(texts.to_pylist(), whole.to_pylist(), split.to_pylist())],
                             pa.large_list(pa.large_string()))
        split = pc.list_flatten(split), pc.list_value_length(split).to_numpy(zero_copy_only=False)
        words = split[0].dictionary_encode()
        at = self.words.find(words.dictionary, self._learn)[words.indices.to_numpy(zero_copy_only=False)]
        ends = np.cumsum(split[1])
        ids, stops = self.words.of(np.insert(at, ends, 0))  # unit 0 is the end id
        return ids, np.concatenate(([0], stops[ends + np.arange(len(ends))]))


class _Ids:
    """Token ids of many strings in one array; the strings are one Arrow array, which takes a tenth of a dict's memory."""

    def __init__(self, first: list[str | None], ids: list[list[int]]):
        self.known = pa.array([], pa.large_string())
        self.ids, self.bounds = np.empty(1 << 20, np.uint32), np.zeros(1 << 18, np.int64)
        self.add(pa.array(first, pa.large_string()), ids)

    def add(self, new: pa.Array, ids: Iterable[list[int]] | np.ndarray, sizes: np.ndarray | None = None) -> None:
        if sizes is None:
            flat, counts = array("I"), array("q")
            for some in ids:
                flat.extend(some)
                counts.append(len(some))
            ids, sizes = np.array(flat, np.uint32), np.array(counts, np.int64)
        count, used = len(self.known), self.bounds[len(self.known)]
        self.known = pa.concat_arrays([self.known, new])
        self.ids = _with_room(self.ids, used + len(ids))
        self.ids[used:used + len(ids)] = ids
        self.bounds = _with_room(self.bounds, len(self.known) + 1)
        self.bounds[count + 1:len(self.known) + 1] = used + np.cumsum(sizes)

    def find(self, strings: pa.Array, learn: Callable[[pa.Array], None]) -> np.ndarray:
        """The places of distinct strings; ``learn`` has to add those that are new."""
        at, done = np.full(len(strings), -1, np.int32), 0
        rest = np.arange(len(strings))
        while len(rest):
            if done == len(self.known):
                learn(strings.take(pa.array(rest)))
            # Arrow builds a table of the known strings for each look-up, so some at a time.
            found = pc.index_in(strings.take(pa.array(rest)), self.known.slice(done, _SOUGHT_WORDS)).fill_null(-1).to_numpy()
            at[rest[found >= 0]] = found[found >= 0] + done
            rest = rest[found < 0]
            done = min(done + _SOUGHT_WORDS, len(self.known))
        return at

    def of(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all these strings in a row, and where each string's ids end."""
        stops = np.cumsum(self.bounds[at + 1] - self.bounds[at])
        ids = np.empty(stops[-1] if len(stops) else 0, np.uint32)
        done = 0
        for k in range(0, len(at), _GATHERED_WORDS):
            begin = self.bounds[at[k:k + _GATHERED_WORDS]]
            stop = stops[k:k + _GATHERED_WORDS]
            size = np.diff(stop, prepend=done)
            ids[done:stop[-1]] = self.ids[np.arange(done, stop[-1]) + np.repeat(begin - stop + size, size)]
            done = stop[-1]
        return ids, stops


def _with_room(values: np.ndarray, size: int) -> np.ndarray:
    """``values``, or a copy at least twice as long if ``size`` items don't fit: growing bit by bit leaves gaps in memory."""
    if size <= len(values):
        return values
    longer = np.empty(max(size, 2 * len(values)), values.dtype)
    longer[:len(values)] = values
    return longer


_encoders: dict[str, WordTokens] = {}


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and cut what exceeds a sequence.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's
    ids before it), ``length`` and ``ids``, little-endian unsigned 32-bit. Each
    document ends with id 1, so a null or empty text is one piece of one id.
    Repeated rows are packed as often as they occur.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.setdefault(tokenizer_file, None) or WordTokens(tokenizer_file)
        _encoders[tokenizer_file] = encoder
        for batch in batches:
            column = batch.column("text").cast(pa.large_string()).fill_null("")
            for block in text_blocks(column, 2 * BLOCK_BYTES):  # larger blocks repeat more words
                ids, bounds = encoder.encode(column.slice(block.first, len(block)))
                total = np.diff(bounds)
                pieces = -(-total // sequence_tokens)
                text = np.repeat(np.arange(len(block)), pieces)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * sequence_tokens
                length = np.minimum(total[text] - start, sequence_tokens)
                places = np.concatenate((bounds[:-1][text] + start, bounds[-1:])) * 4
                data = ids.astype("<u4").tobytes()
                if len(data) >= 1 << 31:
                    raise ValueError("one text has 2 GB of token ids or more")
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(block.first, len(block)).take(pa.array(text)),
                    pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                    pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(data)]),
                ], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, _PIECES)


def full_patterns(classes: int, parts: int = 3) -> list[tuple[int, ...]]:
    """All ways to fill ``classes`` units with up to ``parts`` pieces, the largest first."""
    def below(rest: int, most: int, left: int) -> Iterator[tuple[int, ...]]:
        if rest == 0:
            yield ()
        elif left:
            for size in range(min(rest, most), 0, -1):
                for more in below(rest - size, size, left - 1):
                    yield size, *more
    return list(below(classes, classes, parts))


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray, sweeps: int = 100) -> np.ndarray:
    """The non-negative ``x`` that minimises ``|matrix x - target|``, by coordinate descent."""
    gram, x = matrix.T @ matrix, np.zeros(matrix.shape[1])
    slope = -(matrix.T @ target)
    for _ in range(sweeps):
        moved = 0.0
        for j in range(len(x)):
            step = max(-x[j], -slope[j] / gram[j, j])
            if step:
                x[j] += step
                slope += step * gram[:, j]
                moved = max(moved, abs(step))
        if moved < 0.5:
            break
    return x


def packing_plan(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS, classes: int = 64) -> np.ndarray:
    """Places for all pieces of a histogram of lengths.

    Rows of (length, first rank, copies in a sequence, first sequence, offset,
    pieces): the pieces of this length with ranks from ``first rank`` on lie
    side by side, ``copies`` in each sequence from ``first sequence`` on.
    """
    left = {n: c for n, c in sorted(histogram.items()) if c}
    if left and not 0 < min(left) <= max(left) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    rows: list[tuple[int, ...]] = []
    rank = dict.fromkeys(left, 0)
    room: dict[int, list[tuple[int, int]]] = {}  # tokens still free -> (first sequence, sequences)
    frees: list[int] = []
    sequences = 0

    def place(length: int, copies: int, first: int, many: int, free: int) -> int:
        rows.append((length, rank[length], copies, first, capacity - free, copies * many))
        rank[length] += copies * many
        left[length] -= copies * many
        if not left[length]:
            del left[length], lengths[bisect.bisect_left(lengths, length)]
        return free - copies * length

    def keep(free: int, first: int, many: int) -> None:
        if free and many:
            if free not in room:
                bisect.insort(frees, free)
            room.setdefault(free, []).append((first, many))

    lengths = sorted(left)
    unit = -(-capacity // classes)
    patterns = full_patterns(classes)
    matrix = np.zeros((classes, len(patterns)))
    for j, pattern in enumerate(patterns):
        for size in pattern:
            matrix[size - 1, j] += 1
    target = np.zeros(classes)
    for length, count in left.items():
        target[-(-length // unit) - 1] += count
    for pattern, repeats in zip(patterns, np.floor(nonnegative_least_squares(matrix, target)).astype(int)):
        while repeats > 0:
            # The largest length of each class; the last piece is the largest that fits.
            chosen, free = [], capacity
            for k, size in enumerate(pattern):
                most = free if k and k == len(pattern) - 1 else min(free, size * unit)
                i = bisect.bisect_right(lengths, most) - 1
                while i >= 0 and left[lengths[i]] <= chosen.count(lengths[i]):
                    i -= 1
                if i < 0 or lengths[i] <= (size - 2) * unit:
                    break
                chosen.append(lengths[i])
                free -= lengths[i]
            if len(chosen) < len(pattern):
                break
            many = int(min(repeats, *(left[n] // chosen.count(n) for n in chosen)))
            free = capacity
            for length in chosen:
                free = place(length, 1, sequences, many, free)
            keep(free, sequences, many)
            sequences += many
            repeats -= many

    while lengths:  # the rest, longest first, each where the least room stays
        length = lengths[-1]
        at = bisect.bisect_left(frees, length)
        if at == len(frees):
            copies = min(capacity // length, left[length])
            many = left[length] // copies
            keep(place(length, copies, sequences, many, capacity), sequences, many)
            sequences += many
            continue
        free = frees[at]
        first, many = room[free].pop()
        if not room[free]:
            del room[free], frees[at]
        copies = min(free // length, left[length])
        used = min(many, left[length] // copies)
        keep(free, first + used, many - used)
        keep(place(length, copies, first, used, free), first, used)
    return np.array(rows, np.int64).reshape(-1, 6)


def ranked(pieces: DataFrame, within: str, order: list[str], rows: int) -> DataFrame:
    """Add ``_rank``, numbering the rows of each value of ``within`` from 0 in no set order.

    A value may hold most rows, so each is numbered in hashed parts of some ten
    thousand rows, behind the sizes of the parts before it.
    """
    parts = max(64, rows // 50_000)
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(within, "_part").count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    own = Window.partitionBy(within, "_part").orderBy(*order)
    return dealt.withColumn("_own", F.row_number().over(own) - 1).join(sizes, [within, "_part"]).withColumn("_rank", F.col("_before") + F.col("_own")).drop("_part", "_own", "_before")


def pack(pieces: DataFrame, order: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    Every piece gets a place, sequences have no gaps, and ``order`` names
    columns that tell pieces apart (repeated rows may share them). An empty
    table stays empty. ``pieces`` is read twice: pass a stored table.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = packing_plan(histogram, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    key = plan[:, 0] << 45 | plan[:, 1]
    shared = pieces.sparkSession.sparkContext.broadcast((key, plan))  # a few rows for each length
    columns = pieces.columns

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, plan = shared.value
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            row = plan[np.searchsorted(key, length << 45 | rank, "right") - 1]
            nth, copy = np.divmod(rank - row[:, 1], row[:, 2])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(row[:, 3] + nth), pa.array(row[:, 4] + copy * length)],
                [*columns, "sequence_id", "offset"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema), "sequence_id long", "offset long"])
    return ranked(pieces, "length", order, sum(histogram.values())).select(*columns, "_rank").mapInArrow(placed, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack ``docs``: spans of each document with a checksum of their ids and their place.

    See ``token_pieces`` for nulls and repeated rows.
    """
    pieces = token_pieces(docs, tokenizer_file, sequence_tokens).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(saved(pieces, "token-pieces"), ["doc_id", "piece"], sequence_tokens)


def tokenizer_file() -> str:
    """The public word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file())
