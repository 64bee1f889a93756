"""Periodic runs in texts: stretches of words that repeat one phrase over and over.

The words of a text get a suffix array with its inverse and the lengths of common prefixes
(LCP). Where an LCP interval of depth q has two parts, the suffixes of the smaller one are
looked at: if the suffix q words on or q words back lies in the other part, the phrase of q
words stands there twice and the next word breaks the period (a branching tandem repeat).
Every run ends in one. Rotated to the left while the words still agree, it spans its run;
equal spans are one run, of the smallest period. The intervals are ranges of the arrays, no
tree is built.

Many texts are sorted at once: their words count as different, so that no match crosses from
one text into another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH, LEAST_REPEATS = 6, 4
#: Words sorted at once, if no single text has more.
WORDS_AT_ONCE = 1 << 18


def _sizes(starts: np.ndarray, end: int) -> np.ndarray:
    return np.diff(np.append(starts, end))


def sort_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the suffixes of a sequence, the place of each in it, and the length of the
    prefix that each in order shares with the one before."""
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    starts = np.flatnonzero(np.append(True, codes[order[1:]] != codes[order[:-1]])[:n])
    sizes = _sizes(starts, n)
    place = np.full(n + 1, -1, "int32")  # of the first suffix with the same prefix; -1 past the end
    place[order] = np.repeat(starts, sizes)
    by_width, parted = [place], np.zeros(n, "int8")
    tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
    while len(tied):
        # suffixes with equal prefixes of 2^k words are ordered by the next 2^k
        width, place = 1 << (len(by_width) - 1), place.copy()
        suffix = order[tied]
        key = place[suffix].astype("int64") * (n + 1) + place[np.minimum(suffix + width, n)] + 1
        found = np.argsort(key, kind="stable")
        suffix, key = suffix[found], key[found]
        order[tied] = suffix
        new = np.append(True, key[1:] != key[:-1])
        same_group = np.append(False, key[1:] // (n + 1) == key[:-1] // (n + 1))
        parted[tied[new & same_group]] = len(by_width)
        starts = np.flatnonzero(new)
        sizes = _sizes(starts, len(tied))
        place[suffix] = tied[np.repeat(starts, sizes)]
        by_width.append(place)
        tied = tied[np.repeat(sizes > 1, sizes)]
    common = np.where(parted > 0, 1 << np.maximum(parted.astype("int64") - 1, 0), 0)
    for k in range(len(by_width) - 3, -1, -1):
        at = np.flatnonzero(parted >= k + 2)
        reach = common[at]
        common[at] += (by_width[k][order[at - 1] + reach] == by_width[k][order[at] + reach]).astype("int64") << k
    return order, place[:n], common


def interval_parts(common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place that parts an LCP interval: the place, and where its left part begins
    and its right part ends."""
    left, right = [0] * (len(common) + 1), [0] * (len(common) + 1)
    places, depths = [0], [-1]  # intervals that are still open, the deepest last
    for i, depth in enumerate([*common.tolist(), 0]):
        while depths[-1] >= depth:
            depths.pop()
            right[places.pop()] = i
        left[i] = places[-1]
        places.append(i)
        depths.append(depth)
    inner = np.flatnonzero(common)
    return inner, np.array(left)[inner], np.array(right)[inner]


def branching_squares(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of each phrase that stands twice in a row and not a word longer."""
    n = len(codes)
    order, place, common = sort_suffixes(codes)
    middle, left, right = interval_parts(common)
    left_smaller = middle - left <= right - middle
    begin, end = np.where(left_smaller, left, middle), np.where(left_smaller, middle, right)
    other_begin, other_end = np.where(left_smaller, middle, left), np.where(left_smaller, right, middle)
    size = end - begin
    part = np.repeat(np.arange(len(middle)), size)
    suffix = order[np.arange(len(part)) + np.repeat(begin - np.cumsum(size) + size, size)]
    period = common[middle][part]
    found = []
    for other in (suffix + period, suffix - period):
        at = np.flatnonzero((other >= 0) & (other < n))
        there = place[other[at]]
        at = at[(there >= other_begin[part[at]]) & (there < other_end[part[at]])]
        found.append((np.minimum(suffix[at], other[at]), period[at]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def rotate_left(codes: np.ndarray, start: int, period: int) -> int:
    """The first place from which on the words up to ``start`` keep the period."""
    step = 64
    while start:
        low = max(0, start - step)
        breaks = np.flatnonzero(codes[low:start] != codes[low + period:start + period])
        if len(breaks):
            return low + int(breaks[-1]) + 1
        start, step = low, 2 * step
    return 0


def find_runs(codes: np.ndarray, least_length: int = LEAST_LENGTH, least_repeats: int = LEAST_REPEATS
              ) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run, by start, then period."""
    start, period = branching_squares(codes)
    further = np.maximum(least_length, least_repeats * period) - 2 * period  # words to the left that a run needs
    at = np.flatnonzero(further <= start)
    for back in (np.minimum(1, further), further):
        at = at[codes[start[at] - back[at]] == codes[start[at] - back[at] + period[at]]]
    runs: list[tuple[int, int, int]] = []
    last_end = last_length = -1
    for end, q in sorted(zip((start[at] + 2 * period[at]).tolist(), period[at].tolist())):
        if end == last_end and 2 * q <= last_length:
            continue  # the same run, its phrase taken several times
        first = rotate_left(codes, end - 2 * q, q)
        if end - first >= max(least_length, least_repeats * q):
            runs.append((first, end - first, q))
            last_end, last_length = end, end - first
    return sorted(set(runs), key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that are left when every run keeps its phrase once, joined by blanks."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept)])


def runs_of_texts(texts: list[bytes], *least: int) -> Iterator[tuple[list[tuple[int, int, int]], bytes, int]]:
    """Runs, collapsed text and number of words of each text."""
    words = [t.split() for t in texts]
    ends = np.cumsum([len(w) for w in words])
    flat = pa.array([w for own in words for w in own], pa.binary()).dictionary_encode()
    own = np.repeat(np.arange(len(words)), [len(w) for w in words])
    codes = flat.indices.to_numpy().astype("int64") + own * len(flat.dictionary)
    runs = find_runs(codes, *least) if len(codes) else []
    at = np.searchsorted(ends, [r[0] for r in runs], side="right").tolist()
    found: dict[int, list[tuple[int, int, int]]] = {}
    for i, (start, length, period) in zip(at, runs):
        found.setdefault(i, []).append((start - int(ends[i]) + len(words[i]), length, period))
    for i, w in enumerate(words):
        yield found.get(i, []), collapse(w, found.get(i, [])), len(w)


def groups_of(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Texts in groups of about ``WORDS_AT_ONCE`` words, six bytes a word."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > 6 * WORDS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    yield group


def collapse_runs(docs: DataFrame, least_length: int = LEAST_LENGTH, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """doc_id, n_words, runs (start, length, period; by start, then period) and collapsed text
    of every document.

    A run is a stretch of words with smallest period p, of at least ``least_length`` words and
    ``least_repeats`` periods, that no neighbouring word extends. The collapsed text keeps the
    first p words of a run and drops the rest, unless another run drops those too; its words
    are joined by one blank. Words are separated by ASCII white space. A null or empty text has
    no words, no runs and an empty collapsed text. Repeated rows are returned each; further
    columns of ``docs`` are left out.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())])

    @F.arrow_udf("n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        rows = [{"n_words": n, "runs": [dict(zip(("start", "length", "period"), r)) for r in runs],
                 "collapsed": collapsed.decode()}
                for group in groups_of(texts.to_pylist())
                for runs, collapsed, n in runs_of_texts(group, least_length, least_repeats)]
        return pa.array(rows, kind)

    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", search(text).alias("_found")).select("doc_id", "_found.*")
