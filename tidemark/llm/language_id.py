"""Language identification by unigrams summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, which
a forward pass computes in one go: no single segmentation is trusted, so rare
spellings and missing pieces cost little.  A text is scored word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.merging import prefixes_of
from tidemark.llm.sentencepiece_codec import SPACE, load_codec

WORD = regex.compile(r"\p{L}+")
#: Labelled documents to learn from, about, in equal parts of all languages; the classifier
#: needs no more.
TRAINING_DOCUMENTS = 4000
#: A language's part, at least, however many languages there are.
LEAST_DOCUMENTS = 100
MAX_WORDS = 300_000
#: Characters scored together, those that fill up shorter words included.
CHARACTERS_AT_ONCE = 400_000
#: Characters after which probabilities are scaled, before they get too small for a number.
SCALED_AFTER = 16
UNDETERMINED = "und"


def piece_counts(labelled: DataFrame, vocabulary: str) -> DataFrame:
    """How often each language uses each piece: lang, piece, n."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = load_codec(vocabulary)
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                ids = [codec.encode(" ".join(WORD.findall(t.lower()))) for t in texts]
                n = np.bincount(np.concatenate(ids))
                pieces = np.flatnonzero(n)
                yield pd.DataFrame({"lang": lang, "piece": pieces, "n": n[pieces]})

    return (labelled.select("lang", "text").mapInPandas(count, "lang string, piece int, n long")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")))


def code_points(texts: list[str]) -> np.ndarray:
    """One row for each text, filled up with zeros."""
    return np.array(texts, dtype=str).view("uint32").reshape(len(texts), -1)


def extend(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Hashes of strings with one more character."""
    return hashes * np.uint64(0x5851F42D4C957F2D) + characters


class LanguageModel(dict):
    """Log probabilities of words in each language; remembers those met so far, as the row
    of each word in ``scores``."""

    def __init__(self, languages: list[str], pieces: dict[str, int], chances: np.ndarray):
        """``chances`` has the probability of each piece (row) in each language."""
        super().__init__()
        self.languages = languages
        # the last row stands for any character outside the vocabulary
        self.chances = np.vstack([chances, chances.min(axis=0) / 100])
        self.longest = max(map(len, pieces))
        self.scores = np.empty((0, len(languages)))
        # hashes of all pieces and their beginnings, sorted, with the piece or -1
        begun = [*pieces, *(prefixes_of(pieces) - pieces.keys())]
        hashes = np.zeros(len(begun), dtype="uint64")
        for column in code_points(begun).T:
            hashes = np.where(column > 0, extend(hashes, column), hashes)
        order = np.argsort(hashes)
        self.begun = hashes[order]
        self.piece = np.array([pieces.get(text, -1) for text in begun])[order]

    @classmethod
    def fit(cls, labelled: DataFrame, vocabulary: str) -> LanguageModel | None:
        """None without any labelled text. The counts that reach the driver are bounded by
        the vocabulary times the number of languages."""
        counts = piece_counts(labelled, vocabulary).toPandas()
        if counts.empty:
            return None
        languages = sorted(counts["lang"].unique())
        codec = load_codec(vocabulary)
        n = np.full((max(codec.ids.values()) + 1, len(languages)), 0.1)
        n[counts["piece"], counts["lang"].map(languages.index)] += counts["n"]
        n /= n.sum(axis=0)
        return cls(languages, codec.ids, n)

    def learn(self, words: set[str]) -> None:
        if len(self) + len(words) > MAX_WORDS:
            self.clear()
            self.scores = self.scores[:0]
        new = sorted((w for w in words if w not in self), key=len, reverse=True)
        self.update(zip(new, range(len(self), len(self) + len(new))))
        parts, at = [self.scores], 0
        while at < len(new):
            end = at + max(1, CHARACTERS_AT_ONCE // len(new[at]))
            parts.append(self.score_words(new[at:end]))
            at = end
        self.scores = np.concatenate(parts)

    def score_words(self, words: list[str]) -> np.ndarray:
        """Score all words together, one character of the forward pass after another: the
        probability of each prefix is summed over the pieces that end there. Prefixes are
        kept as long as a piece could start after them."""
        characters = code_points([SPACE + w for w in words]).T
        size = np.count_nonzero(characters, axis=0)
        result, scale = np.zeros((2, len(words), len(self.languages)))
        forward = {0: np.ones_like(result)}
        open_ = []  # where a piece may have begun: the place, the words, their hashes since then
        for end, character in enumerate(characters, 1):
            rows = np.flatnonzero(size >= end)
            now = forward[end] = forward[end - 1] * self.chances[-1]
            open_.append((end - 1, rows, np.zeros(len(rows), dtype="uint64")))
            still_open = []
            for start, rows, hashes in open_:
                hashes = extend(hashes, character[rows])
                found = np.minimum(np.searchsorted(self.begun, hashes), len(self.begun) - 1)
                known = self.begun[found] == hashes
                rows, piece = rows[known], self.piece[found[known]]
                if len(rows):
                    still_open.append((start, rows, hashes[known]))
                    ends = rows[piece >= 0]
                    now[ends] += forward[start][ends] * self.chances[piece[piece >= 0]]
            open_ = still_open
            done = size == end
            result[done] = np.log(now[done]) + scale[done]
            forward.pop(end - self.longest, None)
            if end % SCALED_AFTER == 0:
                scale += np.log(now)
                forward = {place: chance / now for place, chance in forward.items()}
        return result

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """Language and its probability for each text."""
        words = [WORD.findall(t.lower()) if t else [] for t in texts]
        self.learn({w for ws in words for w in ws})
        for ws in words:
            if not ws:
                yield UNDETERMINED, 0.0
                continue
            total = self.scores[[self[w] for w in ws]].sum(axis=0)
            best = int(total.argmax())
            yield self.languages[best], 1 / float(np.exp(total - total[best]).sum())


def choose_training(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """About ``documents`` rows (lang, text), as many of each language, taken by a hash of the
    text. Of a language with fewer all are taken, and of any language one text at least."""
    place = F.xxhash64("text")
    labelled = labelled.select("lang", "text").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    found = labelled.groupBy("lang").agg(F.count("*").alias("n"), F.min(place).alias("first")).collect()
    each = max(documents / max(1, len(found)), LEAST_DOCUMENTS)
    # the hashes are spread over all signed 64-bit numbers
    last = [(r["lang"], max(r["first"], int(each / r["n"] * (1 << 64)) - (1 << 63)) if each < r["n"] else (1 << 63) - 1)
            for r in found]
    bounds = labelled.sparkSession.createDataFrame(last, "lang string, last long")
    return labelled.join(F.broadcast(bounds), "lang").where(place <= F.col("last")).select("lang", "text")


def identify_languages(docs: DataFrame, labelled: DataFrame, vocabulary: str,
                       training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``docs`` with lang_pred and score, the probability (0 to 1) of that language.

    Learns every language of ``labelled`` (lang, text), from about ``training_documents``
    rows in all; rows without language or text are passed over. A text that
    is null or has no letter is ``und`` with score 0, as is every text if nothing is
    labelled. Columns lang_pred and score of ``docs`` are replaced.
    """
    chosen = choose_training(labelled, training_documents)
    model = docs.sparkSession.sparkContext.broadcast(LanguageModel.fit(chosen, vocabulary))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = []
        for at in range(0, len(texts), 500):
            part = texts.iloc[at:at + 500].tolist()
            found += [(UNDETERMINED, 0.0)] * len(part) if model.value is None else model.value.predict(part)
        return pd.DataFrame(found, columns=["lang", "score"])

    found: Column = F.col("_found")
    return (docs.withColumn("_found", predict("text"))
            .withColumns({"lang_pred": found["lang"], "score": found["score"]}).drop("_found"))
