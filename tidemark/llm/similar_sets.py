"""Documents whose sets of word shingles are nearly equal (Jaccard similarity).

Two set relations keep this join from comparing all pairs.

*Index level.* A set's hashed shingles, in order, are cut into blocks by
position. Two linked sets differ in fewer places than there are blocks, so they
agree in whole blocks. The index lists the sets of each block's content; a set
meets only those of its own blocks, and all other lists are skipped. Many sets of a
list share little more than that block; short sketches tell them apart before any
shingles are brought together.

*Answer level.* Among the sets that met, one is compared with all others. The
answers between the others follow from their differences to it: two sets that
don't share any difference are linked only if both are linked to the first one.
For sets that share some, counting these gives the answer.

Equal sets are one set from the start. Very large groups are cut into parts, and every
two parts are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tidemark.llm.components import connected_components
from tidemark.llm.documents import exact_id
from tidemark.session import checkpoint_root

#: Two sets are linked if 100 * intersection >= PERCENT * union.
PERCENT = 90
#: Ranges of hashes that a sketch has a byte for.
SKETCH = 128
#: Shingles of one part of a group, about; a task holds two parts.
PART_SHINGLES = 500_000
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype="uint64")
_UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX[0]
    x = (x ^ (x >> np.uint64(29))) * _MIX[1]
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``size`` words, A-Z lower-cased;
    of fewer words all together, of none nothing."""
    words = text.translate(_UPPER_TO_LOWER).encode("utf-8", "replace").split() if text else []
    if not words:
        return np.empty(0, dtype="uint64")
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype="uint64", count=len(words))
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, dtype="uint64")
    for i in range(size):
        total = scramble(total + hashes[i:len(words) - size + 1 + i])
    return np.unique(total)


@lru_cache(maxsize=1)
def size_classes(percent: int) -> np.ndarray:
    """Lower bounds of size classes: linked sets are in one class or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, -(-bounds[-1] * 100 // percent)))
    return np.array(bounds)


def block_keys(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of the index lists in which a set stands; linked, unequal sets share one."""
    bounds, found = size_classes(percent), []
    own = int(np.searchsorted(bounds, len(shingles), side="right")) - 1
    for size_class in (own, own + 1):  # the class of the larger set of a pair
        most = int(bounds[size_class + 1]) - 1
        differences = 2 * most * (100 - percent) // (100 + percent)
        if not len(shingles) or not differences:
            continue  # linked sets of this size are equal
        spare = (differences + 1) // 12
        blocks = differences + 1 + spare
        place = ((shingles >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype("int64")
        held = np.bincount(place, minlength=blocks)
        content = np.zeros(blocks, dtype="uint64")
        np.add.at(content, place, scramble(shingles))
        keys = scramble(scramble(content + np.arange(blocks, dtype="uint64")) + np.uint64(size_class))
        if percent >= 90:
            # linked sets agree in more than `spare` blocks, so one of these has three
            # shingles unless both sets have more blocks than that which have not
            telling = held >= 3
            enough = (~telling).sum() <= spare
        else:
            # blocks are half as large; of twenty with some shingles each, linked sets
            # agree in none with a probability below one in a thousand
            telling = held >= (3 if blocks < 40 else 5)
            enough = telling.sum() >= 20
        found.append(keys[telling] if enough else keys[held > 0] if percent < 90 else keys)
    return np.unique(np.concatenate(found)) if found else np.empty(0, dtype="uint64")


def sketch(shingles: np.ndarray) -> bytes:
    """A byte of the smallest shingle in each of SKETCH ranges, 0 where there is none."""
    at = np.searchsorted(shingles, np.arange(SKETCH, dtype="uint64") << np.uint64(64 - SKETCH.bit_length() + 1))
    found = np.append(shingles, np.uint64(0))[at] % np.uint64(255) + np.uint64(1)
    return np.where(np.diff(at, append=len(shingles)) > 0, found, 0).astype("uint8").tobytes()


def alike(one: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Whether sketches agree in nearly ``percent`` of the ranges that either set has shingles in.
    With 30 points to spare, linked sets fail this about as rarely as two hashes are equal."""
    filled = (one | others) > 0
    return 100 * ((one == others) & filled).sum(axis=-1) >= (percent - 30) * filled.sum(axis=-1)


def meet_in_lists(key: np.ndarray, node: np.ndarray, sketches: np.ndarray, percent: int = PERCENT
                  ) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs of nodes that lead from each set to all that are alike to it, within lists; rows are
    in the order of ``key``. Not all pairs: a set that was reached is not reached again."""
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    sizes = np.diff(starts, append=len(key))
    first = np.repeat(starts, sizes)
    reached = alike(sketches, sketches[first], percent)
    pairs = [(node[reached], node[first[reached]])]
    missing = np.add.reduceat(~reached, starts)
    for start, size in zip(starts[(missing > 0) & (sizes > 2)], sizes[(missing > 0) & (sizes > 2)]):
        own = np.arange(start, start + size)
        left, waiting = own[~reached[own]], list(own[reached[own]][1:])
        while len(left):
            if not waiting:
                waiting, left = [left[0]], left[1:]
            at = waiting.pop()
            near = alike(sketches[at], sketches[left], percent)
            if near.any():
                pairs.append((node[left[near]], np.full(near.sum(), node[at])))
                waiting.extend(left[near])
                left = left[~near]
    return pairs


def index_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets), block keys and sketch of each text."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = (batch.iloc[at:at + 1000] for batch in batches for at in range(0, len(batch), 1000))
        for batch in parts:
            sets = [shingle_set(t, size) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                                "set_key": [xxh3_128_digest(s.tobytes()) for s in sets],
                                "keys": [block_keys(s, percent).view("int64") for s in sets],
                                "sketch": [sketch(s) for s in sets]})

    return (docs.select(exact_id("doc_id"), "text")
            .mapInPandas(index, "doc_id string, n_shingles long, set_key binary, keys array<long>, sketch binary")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def link_sets(sets: list[np.ndarray], percent: int = PERCENT) -> list[int]:
    """Number of the first set that links lead to, for each set."""
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def join(i: int, others: np.ndarray, between: np.ndarray) -> None:
        """Link set i with those others from which few enough shingles part it."""
        union = (size[i] + size[others] + between) // 2
        for j in others[100 * (union - between) >= percent * union]:
            a, b = sorted((find(i), find(int(j))))
            root[b] = a

    # every set is compared with one of them; only differences to it are looked at from then on
    first = len(sets) // 2
    differences = [np.setxor1d(sets[first], s, assume_unique=True) for s in sets]
    size, apart = np.array([len(s) for s in sets]), np.array([len(d) for d in differences])
    join(first, np.arange(len(sets)), apart)
    member = np.repeat(np.arange(len(sets)), apart)
    _, shingle, held = np.unique(np.concatenate(differences), return_inverse=True, return_counts=True)
    holders, ends = member[np.argsort(shingle, kind="stable")], np.cumsum(held)
    at = np.concatenate([[0], np.cumsum(apart)])
    for i in range(len(sets)):
        own = shingle[at[i]:at[i + 1]]
        common = [holders[ends[k] - held[k]:ends[k]] for k in own[held[own] > 1]]
        if common:
            shared = np.bincount(np.concatenate(common))[:i]
            others = np.flatnonzero(shared)
            join(i, others, apart[i] + apart[others] - 2 * shared[others])
    return [find(i) for i in range(len(sets))]


def meet_alike(sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that join sets that stand in a common list of the index and have alike
    sketches. ``sets`` has the columns first (its number), keys and sketch."""

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def pairs() -> pd.DataFrame:
            rows = pd.concat(held)
            sketches = np.frombuffer(b"".join(rows["sketch"]), dtype="uint8").reshape(-1, SKETCH)
            found = meet_in_lists(rows["key"].to_numpy(), rows["first"].to_numpy(), sketches, percent)
            return pd.DataFrame({"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])})

        for batch in filter(len, batches):  # the last list of a batch can go on in the next one
            whole = int((batch["key"] != batch["key"].iloc[-1]).sum())
            if whole:
                held.append(batch[:whole])
                yield pairs()
                held.clear()
            held.append(batch[whole:])
        if held:
            yield pairs()

    lists = sets.where("first is not null").select("first", F.explode("keys").alias("key"))
    shared = lists.withColumn("held", F.count("*").over(Window.partitionBy("key"))).where("held > 1")
    return (shared.select("first", "key").join(sets.select("first", "sketch"), "first").repartition("key")
            .sortWithinPartitions("key").mapInPandas(meet, "a long, b long").where("a <> b").distinct())


def link_documents(docs: DataFrame, size: int = 3, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents are linked when 100 * intersection >= ``percent`` * union of their sets
    of ``size``-word shingles. component_id is the smallest doc_id that links lead to,
    its own included. A text without words has an empty set and no link. Rows with the
    same doc_id are one document for the links, and are returned each.
    """
    checkpoint_root(docs.sparkSession)
    indexed = index_sets(docs, size, percent).checkpoint()
    filled = indexed.where("n_shingles > 0")
    equal = filled.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.min_by("keys", "doc_id").alias("keys"),
                                          F.min("sketch").alias("sketch"), F.min("n_shingles").alias("n_shingles"))
    met = connected_components(meet_alike(equal, percent))
    sizes = met.join(equal.select(F.col("first").alias("node"), "n_shingles"), "node").groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias("parts")).checkpoint()

    def read_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"component": batch["component"], "parts": batch["parts"], "doc_id": batch["doc_id"],
                                "shingles": [shingle_set(t, size).view("int64") for t in batch["text"]]})

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", ignore_index=True)
        found = link_sets([s.view("uint64") for s in group["shingles"]], percent)
        return pd.DataFrame({"a": group["doc_id"], "b": group["doc_id"].to_numpy()[found]})

    part = F.pmod(F.xxhash64("doc_id"), "parts")
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: (i != part) | (F.col("parts") == 1)))
    links = (docs.select("doc_id", "text").join(met.join(sizes, "component").withColumnRenamed("node", "doc_id"), "doc_id")
             .select("component", "parts", "doc_id", "text")
             .mapInPandas(read_sets, "component long, parts long, doc_id long, shingles array<long>")
             .select("component", "doc_id", "shingles", part.alias("part"), other.alias("other"))
             .groupBy("component", F.least("part", "other"), F.greatest("part", "other"))
             .applyInPandas(link, "a long, b long").where("a <> b"))
    if not sizes.where("parts > 1").isEmpty():  # links of different tasks can lead on from each other
        links = connected_components(links).where("node <> component").toDF("a", "b")
    same = filled.join(equal.select("set_key", "first"), "set_key").select("doc_id", "first", "n_shingles")
    joined = same.join(links.withColumnRenamed("a", "first"), "first", "left")
    linked = joined.select("doc_id", "n_shingles", F.coalesce("b", "first").alias("component_id"))
    return linked.union(indexed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id")))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, the one of the smallest doc_id. Rows
    without a doc_id can't be told apart by it and are all kept."""
    named = docs.where(F.col("doc_id").isNotNull())
    first = (link_documents(named, size, percent).where("doc_id = component_id")
             .select(F.col("doc_id").alias("_first")).distinct())
    kept = named.join(first, F.col("doc_id") == F.col("_first"), "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where(F.col("doc_id").isNull()))
