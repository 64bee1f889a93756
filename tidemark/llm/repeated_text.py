"""Removal of passages that occur earlier in the corpus, byte for byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier, in
a document of smaller id or further up in the same one.

Sorting all suffixes of a corpus would move each text a hundred times.  Instead,
every window of ``LENGTH`` bytes names an anchor: the substring of ``ANCHOR`` bytes
with the smallest hash in it.  Equal windows have equal anchors at equal places, so
only suffixes that start at anchors are compared, and only those of anchors that
occur more than once.  Neighbouring windows with one anchor form a segment:

- a segment that another document has as well is repeated as a whole;
- where different segments have the same anchor, the suffixes from the anchor on
  are sorted.  Prefix hashes and a binary search find how far two of them agree, so
  a comparison in the merge sort takes few steps; the bytes where they part are then
  compared themselves, which shows up any collision.  Suffixes that agree far enough
  are neighbours in this order, and are split by the bytes before the anchor;
- where too many segments for one task have the same anchor, their windows are
  compared by hash.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cmp_to_key

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tidemark.session import checkpoint_root

LENGTH = 100
ANCHOR = 32
#: Windows searched at once in a long text; their number must fit into PLACE_BITS.
STRETCH = 1 << 22
PLACE_BITS = 23
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)
#: Segments in one sorting group, on average at most, and of one anchor at most.
GROUP_SEGMENTS = 20_000
_powers = {BASE: np.ones(1, dtype="uint64"), INVERSE: np.ones(1, dtype="uint64")}


def powers(base: int, size: int) -> np.ndarray:
    """base^0 .. base^(size-1), modulo 2^64."""
    if len(_powers[base]) < size:
        factors = np.full(2 * size, base, dtype="uint64")
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:size]


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def smallest_in_windows(x: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each ``size`` neighbouring values."""
    count = len(x) - size + 1
    padded = np.full(-(-len(x) // size) * size, np.iinfo("uint64").max, dtype="uint64")
    padded[:len(x)] = x
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    behind = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    return np.minimum(ahead[:count], behind[size - 1:size - 1 + count])


def segments_of(data: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Segments of a text: hash of the anchor, hash of the whole segment, its start, the
    number of windows in it, and the place of the anchor."""
    for begin in range(0, len(data) - LENGTH + 1, STRETCH):
        part = np.frombuffer(data, dtype="uint8")[begin:begin + STRETCH + LENGTH - 1]
        size = len(part)
        sums = np.zeros(size + 1, dtype="uint64")
        np.cumsum((part + np.uint64(1)) * powers(BASE, size), out=sums[1:])
        undo = powers(INVERSE, size)
        grams = scramble((sums[ANCHOR:] - sums[:-ANCHOR]) * undo[:size - ANCHOR + 1])
        place_mask = np.uint64((1 << PLACE_BITS) - 1)
        ordered = (grams & ~place_mask) | np.arange(len(grams), dtype="uint64")
        anchor = (smallest_in_windows(ordered, LENGTH - ANCHOR + 1) & place_mask).astype("int64")
        start = np.flatnonzero(np.diff(anchor, prepend=-1))
        windows = np.diff(start, append=len(anchor))
        whole = scramble((sums[start + windows + LENGTH - 1] - sums[start]) * undo[start] + windows.astype("uint64"))
        anchor = anchor[start]
        yield grams[anchor], whole, start + begin, windows, anchor + begin


def _list_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Segments of the texts. ``again`` marks those that an earlier text of the same batch, or
    the same text further up, has as well: they are repeated whatever the other batches hold,
    and nothing needs to be compared with them."""
    for batch in batches:
        for at in range(0, len(batch), 1000):
            rows = []
            part = batch.iloc[at:at + 1000].drop_duplicates("doc_id").sort_values("doc_id")
            for doc_id, text in zip(part["doc_id"], part["text"]):
                found = list(segments_of(text.encode("utf-8", "replace")))
                if found:
                    anchor, whole, start, windows, place = map(np.concatenate, zip(*found))
                    rows.append((np.full(len(anchor), doc_id), anchor.view("int64"), whole.view("int64"), start,
                                 windows, place - start))
            if rows:
                names = ("doc_id", "anchor", "whole", "start", "windows", "place")
                found = dict(zip(names, map(np.concatenate, zip(*rows))))
                again = np.ones(len(found["doc_id"]), dtype=bool)
                again[np.unique(found["anchor"] ^ (found["whole"] << 1), return_index=True)[1]] = False
                # neighbours that are both repeated become one
                joined = again[1:] & again[:-1] & (found["doc_id"][1:] == found["doc_id"][:-1]) & (
                    found["start"][1:] == found["start"][:-1] + found["windows"][:-1])
                begin = np.flatnonzero(np.append(True, ~joined))
                yield pd.DataFrame({name: column[begin] for name, column in found.items()}
                                   | {"windows": np.add.reduceat(found["windows"], begin), "again": again[begin]})


class Suffix:
    """A segment, to be compared from its anchor on."""

    __slots__ = ("text", "before", "order", "windows", "hashes", "row")

    def __init__(self, row: int, segment: bytes, anchor: int, windows: int, order: tuple[int, int],
                 hashes: list[int]):
        """``order``: doc_id and start of the segment. ``hashes``: one for each prefix of the
        suffix, the empty one first."""
        self.row, self.order, self.hashes = row, order, hashes
        self.before, self.text = segment[:anchor], segment[anchor:]
        self.windows = windows

    def agrees(self, other: Suffix) -> int:
        """Length of the common start: a binary search over the prefix hashes."""
        mine, theirs = self.hashes, other.hashes
        low, high = 0, min(len(self.text), len(other.text))
        if mine[high] == theirs[high]:
            low = high
        while low < high:
            middle = (low + high + 1) // 2
            if mine[middle] == theirs[middle]:
                low = middle
            else:
                high = middle - 1
        if self.text[:low] != other.text[:low]:  # two prefixes with the same hash
            low = next(i for i, (a, b) in enumerate(zip(self.text, other.text)) if a != b)
        return low

    def compare(self, other: Suffix) -> int:
        n = self.agrees(other)
        return (self.text[n:n + 1] > other.text[n:n + 1]) - (self.text[n:n + 1] < other.text[n:n + 1])


def prefix_hashes(suffixes: list[bytes]) -> list[list[int]]:
    """Polynomial hashes of all prefixes of each suffix."""
    size = max(map(len, suffixes))
    data = np.frombuffer(b"".join(s.ljust(size, b"\0") for s in suffixes), dtype="uint8").reshape(-1, size)
    hashes = np.zeros((len(suffixes), size + 1), dtype="uint64")
    np.cumsum((data + np.uint64(1)) * powers(BASE, size), axis=1, out=hashes[:, 1:])
    return hashes.tolist()


def repeated_windows(suffixes: list[Suffix]) -> Iterator[tuple[int, int]]:
    """(row, place) of each window in these segments, all of one anchor, that is also in an
    earlier one."""
    suffixes = sorted(suffixes, key=cmp_to_key(Suffix.compare))
    common = [a.agrees(b) for a, b in zip(suffixes, suffixes[1:])]
    # bytes of the window before the anchor; with fewer, no two suffixes agree far enough
    for back in range(max(0, LENGTH - max(common)), max(len(s.before) for s in suffixes) + 1):
        run, equal = 0, defaultdict(list)
        for i, suffix in enumerate(suffixes):
            if i and common[i - 1] < LENGTH - back:
                run = i
            place = len(suffix.before) - back
            if 0 <= place < suffix.windows:
                equal[run, suffix.before[place:]].append((suffix.order[0], suffix.order[1] + place, suffix.row, place))
        for windows in equal.values():
            if len(windows) > 1:
                windows.sort()
                yield from (window[2:] for window in windows[1:] if window[:2] != windows[0][:2])


def _compare_segments(group: pd.DataFrame) -> pd.DataFrame:
    found = []
    group = group.sort_values("anchor", ignore_index=True)
    segment, place, windows = group["segment"].tolist(), group["place"].tolist(), group["windows"].tolist()
    order = list(zip(group["doc_id"].tolist(), group["start"].tolist()))
    begins = np.flatnonzero(np.diff(group["anchor"], prepend=group["anchor"].iloc[0] - 1)).tolist()
    for begin, end in zip(begins, [*begins[1:], len(group)]):
        if end - begin > 1:
            rows = range(begin, end)
            hashes = prefix_hashes([segment[i][place[i]:] for i in rows])
            found += repeated_windows([Suffix(i, segment[i], place[i], windows[i], order[i], h)
                                       for i, h in zip(rows, hashes)])
    row, place = np.array(found, dtype="int64").reshape(-1, 2).T
    return pd.DataFrame({"doc_id": group["doc_id"].to_numpy()[row], "start": group["start"].to_numpy()[row] + place,
                         "windows": 1})


def cut_segments(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Add the bytes of each of the ``segments``."""
    wanted = segments.groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "windows", "place")).alias("segments"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, segments in zip(batch["doc_id"], batch["text"], batch["segments"]):
                data = text.encode("utf-8", "replace")
                for x in segments:
                    start = x["start"]
                    rows.append((doc_id, x["anchor"], start, x["windows"], x["place"],
                                 data[start:start + x["windows"] + LENGTH - 1]))
            yield pd.DataFrame(rows, columns=["doc_id", "anchor", "start", "windows", "place", "segment"])

    return texts.join(wanted, "doc_id").mapInPandas(
        cut, "doc_id long, anchor long, start long, windows int, place int, segment binary")


def later_windows(cuts: DataFrame) -> DataFrame:
    """The windows of these segments that are also in an earlier one, found by their hashes
    in an aggregation, so that no group of segments meets in one task."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                rows = [(doc_id, start + i, xxh3_128_digest(segment[i:i + LENGTH]))
                        for doc_id, start, windows, segment
                        in zip(part["doc_id"], part["start"], part["windows"], part["segment"])
                        for i in range(windows)]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "hash"])

    # these run twice rather than being written down: the texts are shuffled for them only once
    windows = cuts.mapInPandas(split, "doc_id long, start long, hash binary")
    first = windows.groupBy("hash").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
    return (windows.join(first.where("n > 1"), "hash").where(F.struct("doc_id", "start") > F.col("first"))
            .select("doc_id", "start", F.lit(1).alias("windows")))


def repeated_ranges(docs: DataFrame, group_segments: int) -> DataFrame:
    """Runs of windows that occur earlier: doc_id, start, windows (the run covers
    windows + LENGTH - 1 bytes). Runs may overlap. At most ``group_segments`` segments of one
    anchor are sorted in one task; the windows of more common anchors are counted instead."""
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    segments = texts.where("text is not null").mapInPandas(
        _list_segments, "doc_id long, anchor long, whole long, start long, windows int, place int, again boolean")
    # one shuffle brings the segments of an anchor together; those repeated within a batch stay
    # apart, so that an anchor has few rows even if very many texts share it
    keyed = segments.withColumn("anchor", F.when(F.col("again"), F.xxhash64("doc_id", "start")).otherwise(F.col("anchor")))
    same, anchor = Window.partitionBy("anchor", "whole"), Window.partitionBy("anchor")
    met = (keyed.withColumn("first", F.min("doc_id").over(same))
           .withColumns({"n": F.count("*").over(anchor), "least": F.min("whole").over(anchor), "most": F.max("whole").over(anchor)})
           .where("again or n > 1").withColumn("repeated", F.col("again") | (F.col("doc_id") > F.col("first")))
           .where("repeated or least <> most")
           .select("doc_id", "anchor", "start", "windows", "place", "repeated", (F.col("n") > group_segments).alias("crowded"))
           .checkpoint())
    equal = met.where("repeated").select("doc_id", "start", "windows")
    compared = met.where("not repeated")
    unequal, crowded = compared.agg(F.count("*"), F.max("crowded")).first()
    groups = unequal // group_segments + 1
    partly = (cut_segments(texts, compared.where("not crowded"))
              .groupBy(F.pmod("anchor", F.lit(groups)).alias("bucket"))
              .applyInPandas(_compare_segments, "doc_id long, start long, windows int"))
    if crowded:
        partly = partly.union(later_windows(cut_segments(texts, compared.where("crowded"))))
    return equal.union(partly)


def _remove(data: bytes, ranges) -> tuple[bytes, int]:
    """The bytes left, and the number of runs removed."""
    if ranges is None or not len(ranges):
        return data, 0
    edges = np.zeros(len(data) + 1, dtype="int32")
    start = np.array([r["start"] for r in ranges])
    end = start + np.array([r["windows"] for r in ranges]) + LENGTH - 1
    np.add.at(edges, start, 1)
    np.add.at(edges, np.minimum(end, len(data)), -1)
    gone = np.cumsum(edges[:-1]) > 0
    return np.frombuffer(data, dtype="uint8")[~gone].tobytes(), int((np.diff(gone.astype("int8"), prepend=0) == 1).sum())


def _join_ranges(docs: DataFrame, group_segments: int) -> DataFrame:
    """Add _ranges (null where nothing is repeated)."""
    checkpoint_root(docs.sparkSession)
    ranges = (repeated_ranges(docs, group_segments).groupBy("doc_id")
              .agg(F.collect_list(F.struct("start", "windows")).alias("_ranges")))
    # the texts are shuffled in the same way as for cut_segments, so that Spark does it once
    named = docs.where("doc_id is not null").join(ranges, "doc_id", "left")
    return named.unionByName(docs.where("doc_id is null"), allowMissingColumns=True)


def remove_repeats(docs: DataFrame, group_segments: int = GROUP_SEGMENTS) -> DataFrame:
    """``docs`` with their text, as bytes, less all repeated passages.

    Adds kept (binary), n_bytes (of the whole text), n_removed and n_spans (runs
    removed). A null text counts as empty. From rows without a doc_id nothing is removed, and
    nothing is compared with them. Rows that repeat a doc_id with the same
    text are one document and get the same result; a doc_id must not have two texts.
    """

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def remove(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, ranges):
            data = text.encode("utf-8", "replace")
            kept, spans = _remove(data, found)
            rows.append((kept, len(data), len(data) - len(kept), spans))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return (_join_ranges(docs, group_segments).withColumn("_found", remove(F.coalesce("text", F.lit("")), "_ranges"))
            .select(*[F.col(c) for c in docs.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans")], "_found.*"))


def without_repeats(docs: DataFrame, group_segments: int = GROUP_SEGMENTS) -> DataFrame:
    """``docs`` with their text less all repeated passages. A character that is cut apart
    goes as a whole; a document goes when nothing of its text is left."""

    @F.pandas_udf("string")
    def shorten(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        left = [b"" if found is None else _remove(text.encode("utf-8", "replace"), found)[0]
                for text, found in zip(texts, ranges)]
        return pd.Series([data.decode("utf-8", "ignore") if data else None for data in left], dtype=object)

    # a deterministic function would run twice, in Python workers of its own each time:
    # for the condition and for the text
    left = shorten.asNondeterministic()(F.coalesce("text", F.lit("")), "_ranges")
    return (_join_ranges(docs, group_segments).withColumn("_left", left).where("_ranges is null or _left is not null")
            .withColumn("text", F.when(F.col("_ranges").isNull(), F.col("text")).otherwise(F.col("_left")))
            .select(*docs.columns))
