"""Language-model scores of texts by logistic mixing of context predictors.

A token is coded in two steps.  Its class, a hash of the word's ending, is coded
bit by bit: several predictors, each with the bit counts of one hashed context
(none, the class before, the one before that, both), give a probability, and a
mixer adds these up in the logistic domain.  The mixer's weights are gated by the
bit's place and by how much the longest context has seen; they are refined
online, step by step, on documents that the predictors have not counted.  Then
the word is coded among those of its class by its corpus count.

This prediction is then mixed with the counts of the word after the whole word
before it.  How much these count is learned online, token by token, in each text.

The counts come from the whole corpus.  No table of words or pairs passes through
the driver or one task: documents are scored in blocks, and each block gets the
counts of its own words and pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

BITS = 6
CLASSES = 1 << BITS
#: UTF-8 bytes of text in one block, about.
BLOCK_BYTES = 12_000_000
RATE = 0.2
#: Training tokens whose pairs are looked up together, about.  Pairs are told apart by 32
#: bits among these, so that one in a thousand or fewer is taken for another.
SHARE_TOKENS = 4_000_000
#: Pairs that a task counts before it hands them on.
HELD_PAIRS = 4_000_000
#: Tokens after a word that weigh as much as the prediction without it.
STRENGTHS = np.array([1.0, 10.0, 100.0, 1000.0, 10000.0, 1e12])


def tokens_of(text: str) -> list[bytes]:
    """The words between ASCII white space, A-Z lower-cased, and an end token (empty)."""
    return [*text.encode("utf-8", "replace").lower().split(), b""]


@lru_cache(maxsize=1 << 18)
def class_of_ending(ending: bytes) -> int:
    return crc32(ending) % CLASSES


def classes_of(words: list[bytes]) -> list[int]:
    """Class of each word, by its last three bytes."""
    return list(map(class_of_ending, [word[-3:] for word in words]))


def code_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of all texts in a row, as places in the second array, of distinct words;
    and where each text starts."""
    found = [tokens_of(text) for text in texts]
    tokens = pa.array(list(chain.from_iterable(found)), pa.large_binary()).dictionary_encode()
    return (tokens.indices.to_numpy(), tokens.dictionary.to_numpy(zero_copy_only=False),
            np.cumsum([0, *map(len, found[:-1])]))


def classes_before(classes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the second last and the last token before each; 0 before a text."""
    second, last = np.roll(classes, 2), np.roll(classes, 1)
    second[starts] = last[starts] = 0
    second[starts[starts + 1 < len(classes)] + 1] = 0
    return second, last


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tokens, and class triples of either half of the documents (as half * CLASSES^3 + triple)."""
    triples = np.zeros(2 * CLASSES ** 3, dtype="int64")
    for batch in batches:
        if batch.empty:
            continue
        codes, words, starts = code_texts(batch["text"].tolist())
        classes = np.array(classes_of(words))[codes]
        second, last = classes_before(classes, starts)
        half = np.repeat(batch["half"].to_numpy(), np.diff([*starts, len(codes)]))
        triples += np.bincount(((half * CLASSES + second) * CLASSES + last) * CLASSES + classes, minlength=len(triples))
        yield pd.DataFrame({"word": words, "triple": -1, "n": np.bincount(codes)})
    seen = np.flatnonzero(triples)
    yield pd.DataFrame({"word": None, "triple": seen, "n": triples[seen]})


def corpus_counts(docs: DataFrame) -> DataFrame:
    """Counts over all ``docs``: rows (word, -1, n) and (null, triple, n)."""
    return (docs.select(F.coalesce("text", F.lit("")).alias("text"),
                        F.pmod(F.xxhash64("text"), F.lit(2)).alias("half"))
            .mapInPandas(_count, "word binary, triple int, n long")
            .groupBy("word", "triple").agg(F.sum("n").alias("n")))


def bit_counts(triples: np.ndarray) -> list[np.ndarray]:
    """Counts of 0 and 1 at each node of the class's binary code, for each context.

    ``triples`` is indexed [second last class, last class, class]; each result has
    the shape [1 or CLASSES, 1 or CLASSES, node, 2].
    """
    found = []
    for axes in ((0, 1), (0,), (1,), ()):
        n = triples.sum(axis=axes, keepdims=True) if axes else triples
        nodes = np.zeros((*n.shape[:2], CLASSES, 2), dtype="float32")
        for depth in range(BITS):
            nodes[:, :, 1 << depth:2 << depth] = n.reshape(*n.shape[:2], 1 << depth, 2, -1).sum(axis=-1)
        found.append(nodes)
    return found


class Mixer:
    """Gated logistic mixing of the context predictors."""

    def __init__(self, counts: list[np.ndarray]):
        self.counts = counts
        self.depth = np.array([0, *(node.bit_length() - 1 for node in range(1, CLASSES))])
        self.weights = np.full((BITS, 6, len(counts)), 0.4)

    def inputs(self, before: int) -> tuple[np.ndarray, np.ndarray]:
        """Logits [last class, node, predictor] and gates [last class, node] where the
        second last class is ``before``."""
        logits = []
        for n in self.counts:
            n = n[before if n.shape[0] > 1 else 0]
            logits.append(np.broadcast_to(np.log((n[..., 1] + 0.4) / (n[..., 0] + 0.4)), (CLASSES, CLASSES)))
        seen = self.counts[-1][before].sum(axis=-1)
        return np.stack(logits, axis=-1), np.minimum(np.log2(seen + 1) / 2, 5).astype(int)

    def predict(self, logits: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """Probability of a 1 at each node."""
        total = (logits * self.weights[self.depth, gates]).sum(axis=-1)
        return 1 / (1 + np.exp(-np.clip(total, -12, 12)))

    def refine(self, outcomes: np.ndarray, rounds: int = 5) -> None:
        """Follow the coding cost of bits that the predictors have not counted, one
        context after another; ``outcomes`` is indexed like the longest context."""
        for _ in range(rounds):
            for before in np.flatnonzero(outcomes.sum(axis=(1, 2, 3))):
                logits, gates = self.inputs(before)
                n = outcomes[before]
                error = n[..., 1] - n.sum(axis=-1) * self.predict(logits, gates)
                step, seen = np.zeros_like(self.weights), np.zeros(self.weights.shape[:2])
                at = (np.broadcast_to(self.depth, gates.shape), gates)
                np.add.at(step, at, error[..., None] * logits)
                np.add.at(seen, at, n.sum(axis=-1))
                self.weights += RATE * step / np.maximum(seen, 1)[..., None]

    def class_scores(self) -> np.ndarray:
        """log10 probability of each class after each two: [second last, last, class]."""
        scores = np.zeros((CLASSES,) * 3, dtype="float32")
        for before in range(CLASSES):
            one = self.predict(*self.inputs(before))
            bit = np.log10(np.stack([1 - one, one], axis=-1))  # [last, node, bit]
            total = bit[:, 1]
            for depth in range(1, BITS):
                total = (total[..., None] + bit[:, 1 << depth:2 << depth]).reshape(CLASSES, -1)
            scores[before] = total
        return scores


def fit_classes(counts: DataFrame) -> np.ndarray:
    """Learn predictors and mixer from the counted class triples, of which there are at
    most 2 * CLASSES^3, whatever the size of the corpus."""
    found = counts.where("triple >= 0").select("triple", "n").toPandas()
    halves = np.zeros(2 * CLASSES ** 3, dtype="float32")
    halves[found["triple"]] = found["n"]
    halves = halves.reshape(2, CLASSES, CLASSES, CLASSES)
    mixer = Mixer(bit_counts(halves[0]))
    mixer.refine(bit_counts(halves[1])[-1])
    mixer.counts = bit_counts(halves.sum(axis=0))
    return mixer.class_scores()


#: Columns that scoring adds.
RESULTS = (("n_tokens", "long"), ("n_known", "long"), ("train_tokens", "long"), ("base_score", "double"),
           ("score", "double"), ("bits_per_byte", "double"))


def pair_keys(codes: np.ndarray, words: np.ndarray, shares: int) -> np.ndarray:
    """Key of each token with the one before it: the share in the upper 32 bits, a hash in
    the lower.  ``codes`` are places in ``words``, of whole texts in a row; the first word
    of a text follows an end token."""
    hashes = pd.util.hash_array(words, categorize=False)[codes]
    mixed = np.roll(hashes, 1) * np.uint64(0x9E3779B97F4A7C15) + hashes
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed >> np.uint64(32)) % np.uint64(shares) << np.uint64(32)) | (mixed & np.uint64(0xFFFFFFFF))


def keys_of_texts(texts: list[str], shares: int) -> np.ndarray:
    codes, words, _ = code_texts(texts)
    return pair_keys(codes, words, shares)


def to_bytes(numbers: np.ndarray) -> bytes:
    """32-bit numbers, first all their lowest bytes, then the next: small ones compress well."""
    return numbers.astype("<u4").view("u1").reshape(-1, 4).T.tobytes()


def from_bytes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, "u1").reshape(4, -1).T).view("<u4").ravel()


def by_share(keys: np.ndarray) -> Iterator[tuple[int, slice, bytes]]:
    """Each share of the sorted keys: its number, its place and the steps between its hashes."""
    shares, starts = np.unique(keys >> np.uint64(32), return_index=True)
    for share, start, end in zip(shares.tolist(), starts, [*starts[1:], len(keys)]):
        yield share, slice(start, end), to_bytes(np.diff(keys[start:end] & np.uint64(0xFFFFFFFF), prepend=np.uint64(0)))


def pair_counts(docs: DataFrame, shares: int) -> DataFrame:
    """Counts of all pairs of neighbouring tokens, packed: share, steps, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            rows = [(share, steps, to_bytes(n[at])) for share, at, steps in by_share(keys)]
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in
                                               zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))],
                                              ["share", "steps", "n"])

        held: list[np.ndarray] = []
        for batch in batches:
            if batch.num_rows:
                held.append(keys_of_texts(batch["text"].to_pylist(), shares))
            if sum(map(len, held)) > HELD_PAIRS:
                yield packed()
                held.clear()
        if held:
            yield packed()

    return (docs.select(F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(count, "share long, steps binary, n binary"))


def look_up(learned: pa.Table, asked: pa.Table) -> pa.Table:
    """Counts of the asked pairs of one share, for each block."""
    keys = [np.cumsum(from_bytes(steps), dtype="uint32") for steps in learned["steps"].to_pylist()]
    keys = np.concatenate([np.zeros(0, "uint32"), *keys])
    n = np.concatenate([np.zeros(0, "uint32"), *map(from_bytes, learned["n"].to_pylist())])
    order = np.argsort(keys)
    keys, upto = keys[order], np.concatenate([[0], np.cumsum(n[order], dtype="int64")])
    found = []
    for steps in asked["steps"].to_pylist():
        wanted = np.cumsum(from_bytes(steps), dtype="uint32")
        counts = upto[np.searchsorted(keys, wanted, "right")] - upto[np.searchsorted(keys, wanted)]
        found.append(to_bytes(np.minimum(counts, 0xFFFFFFFF)))
    return pa.table({"block": asked["block"], "share": asked["share"], "pairs": pa.array(found, pa.binary())})


def mix_with_pairs(plain: np.ndarray, pairs: np.ndarray, before: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """log10 probability of each text, from the probability of each token without the word
    before it, the count of the pair and that of the word before.

    Each strength gives one predictor. They start with equal weights, and each token
    multiplies a predictor's weight by the probability it gave; the product over a text
    is the mean of the predictors' products.
    """
    totals = np.stack([np.add.reduceat(np.log10((pairs + a * plain) / (before + a)), starts) for a in STRENGTHS])
    best = totals.max(axis=0)
    return best + np.log10((10 ** (totals - best)).mean(axis=0))


def score_documents(docs: DataFrame, training: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """log10 probabilities of whole texts, learned from all of ``training``.

    Replaces the text of ``docs`` by n_tokens, n_known (tokens with a training count),
    train_tokens, base_score (add-one unigrams), score (the mixed model) and
    bits_per_byte of the latter. Words without a training count are one event for the
    base and one event per class for the model, weighed by how often its words occur
    only once. A null text counts as empty: its end token only. Repeated rows are
    scored each, rows without a doc_id too. Columns of ``docs`` named like results are replaced.
    """
    checkpoint_root(docs.sparkSession)
    counts = corpus_counts(training).checkpoint()
    words = counts.where("triple < 0").select("word", "n")
    by_class = (words.groupBy((F.crc32(F.expr("substring(word, -3, 3)")) % CLASSES).cast("int").alias("class"))
                .agg(F.sum("n").alias("n"), F.count("*").alias("words"),
                     F.sum((F.col("n") == 1).cast("long")).alias("once")).toPandas().set_index("class")
                .reindex(range(CLASSES), fill_value=0))
    tokens, distinct = int(by_class["n"].sum()), int(by_class["words"].sum())
    unseen = (by_class["once"].to_numpy() + 1) / (by_class["n"].to_numpy() + 2)
    seen_tokens = np.maximum(by_class["n"].to_numpy(), 1)
    class_scores = docs.sparkSession.sparkContext.broadcast(fit_classes(counts))
    shares = tokens // SHARE_TOKENS + 1

    docs = docs.drop(*(name for name, _ in RESULTS))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // block_bytes + 1)).alias("block")
    blocked = docs.select(blocks, *[c for c in docs.columns if c != "text"],
                          F.coalesce("text", F.lit("")).alias("text"))

    def list_words(block: pa.Table) -> pa.Table:
        _, found, _ = code_texts(block["text"].to_pylist())
        return pa.table({"block": pa.repeat(block["block"][0], len(found)), "word": pa.array(found, pa.binary())})

    def ask_pairs(block: pa.Table) -> pa.Table:
        keys = np.unique(keys_of_texts(block["text"].to_pylist(), shares))
        found, _, steps = zip(*by_share(keys))
        return pa.table({"block": pa.repeat(block["block"][0], len(found)), "share": pa.array(found, pa.int64()),
                         "steps": pa.array(steps, pa.binary())})

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        pairs = known.filter(pc.is_valid(known["pairs"])).sort_by("share")["pairs"].to_pylist()
        known = known.filter(pc.is_valid(known["word"]))
        counts = dict(zip(known["word"].to_numpy(), known["n"].to_numpy().tolist()))
        written = block["text"].to_pylist()
        codes, distinct_words, starts = code_texts(written)
        n, classes = np.array([counts.get(w, 0) for w in distinct_words]), np.array(classes_of(distinct_words))
        base = np.log10((n + 1) / (tokens + distinct + 1))
        within = np.log10(np.where(n > 0, (1 - unseen[classes]) * n / seen_tokens[classes], unseen[classes]))
        _, places = np.unique(pair_keys(codes, distinct_words, shares), return_inverse=True)
        plain = class_scores.value[(*classes_before(classes[codes], starts), classes[codes])] + within[codes]
        pairs = np.concatenate(list(map(from_bytes, pairs)))[places]
        found = pd.DataFrame({"n_tokens": np.diff([*starts, len(codes)]),
                              "n_known": np.add.reduceat((n > 0).astype("int64")[codes], starts),
                              "train_tokens": tokens, "base_score": np.add.reduceat(base[codes], starts),
                              "score": mix_with_pairs(10 ** plain, pairs, np.roll(n[codes], 1), starts)})
        size = np.array([max(1, len(t.encode("utf-8", "replace"))) for t in written])
        found["bits_per_byte"] = -found["score"] * np.log2(10) / size
        block = block.drop_columns(["block", "text"])
        for name, _ in RESULTS:
            block = block.append_column(name, pa.array(found[name].to_numpy()))
        return block

    schema = blocked.drop("block", "text").schema
    for name, kind in RESULTS:
        schema = schema.add(name, kind)
    # all passes take the same columns, so that the texts are shuffled once
    known = (blocked.groupBy("block").applyInArrow(list_words, "block long, word binary")
             .join(words, "word"))
    asked = blocked.groupBy("block").applyInArrow(ask_pairs, "block long, share long, steps binary")
    pairs = (pair_counts(training, shares).groupBy("share").cogroup(asked.groupBy("share"))
             .applyInArrow(look_up, "block long, share long, pairs binary"))
    known = known.unionByName(pairs, allowMissingColumns=True)
    return blocked.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score, schema)
