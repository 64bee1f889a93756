"""Packing of tokenized documents into sequences of bounded length.

Documents are cut into pieces, and pieces are dealt at random into groups of a
bounded number of tokens.  Within a group, Karmarkar-Karp differencing finds
the sequences: partial partitions with the largest imbalances are merged so
that the heavy sequences of one meet the light ones of the other.  This gives
sequences of nearly equal length; when the longest exceeds the capacity, the
group gets one more sequence and is differenced again.
"""

from __future__ import annotations

import heapq
import os
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.documents import exact_id
from tidemark.llm.token_count import byte_alphabet
from tidemark.session import checkpoint_root

CAPACITY = 4096
#: Longest piece of a document that does not fill a sequence by itself.  Shorter
#: pieces balance better, longer ones cut fewer documents.
LONGEST_REST = 512
#: Sequences that one group fills on average.
GROUP_SEQUENCES = 192
MAX_WORDS = 600_000
PUNCTUATION = string.punctuation.encode()


class WordTokens(dict):
    """Token ids (little-endian 32-bit) of the words met so far, given as UTF-8.

    For tokenizers that ignore case and white space and never merge letters with
    what follows them: the ids of a text are those of its lower-cased words in a row,
    and punctuation after a word of letters is a word of its own.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.alphabet = byte_alphabet()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > MAX_WORDS:
            self.clear()
        letters = word.rstrip(PUNCTUATION)
        if not is_plain(letters):
            ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        elif letters != word:
            self[word] = found = self[letters] + self[word[len(letters):]]
            return found
        else:  # nothing to normalize or to cut, so the merges alone give the ids
            ids = [token.id for token in self.merge(word.decode("latin-1").translate(self.alphabet))]
        self[word] = found = array("I", ids).tobytes()
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        data = [t.encode("utf-8", "replace") for t in texts]
        # the strings of special tokens, such as <|end|>, are told by their case
        data = [(d if b"<|" in d else d.lower()).replace(b"\n", b" ") for d in data]
        words = pc.split_pattern(pa.array(data, pa.large_binary()), pattern=b" ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(list(map(self.__getitem__, distinct)), pa.large_binary()).take(coded.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", ids.type))
        return joined.to_pylist()


def is_plain(word: bytes) -> bool:
    """Whether the word is all lower-case letters, composed, of at most two bytes each."""
    if word.isalpha():
        return word.islower()
    text = word.decode("utf-8", "replace")
    return text.isalpha() and max(text) < "\u0800" and text == text.lower() and is_normalized("NFC", text)


@lru_cache(maxsize=2)
def load_words(path: str) -> WordTokens:
    # Spark runs a task on each core, so the tokenizer needs no threads of its own
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(path)


def cut_lengths(tokens: int, capacity: int = CAPACITY, longest: int = LONGEST_REST) -> list[int]:
    """Piece lengths of a document: full sequences first, then equal pieces of at
    most ``longest`` tokens."""
    full, rest = divmod(tokens, capacity)
    parts = -(-rest // longest)
    return [capacity] * full + [rest // parts + (i < rest % parts) for i in range(parts)]


def tokenize_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of every whole document, in token ids with ``end_id`` after the last.

    Columns: doc_id, start (ids of the document before the piece), length, ids
    (binary, little-endian unsigned 32-bit), doc_tokens.  A null or empty text has
    the end id only.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = load_words(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                rows = []
                for doc_id, ids in zip(part["doc_id"], words.encode(part["text"].tolist())):
                    ids += end
                    tokens, start = len(ids) // 4, 0
                    for length in cut_lengths(tokens, capacity):
                        rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], tokens))
                        start += length
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])

    return (docs.select(exact_id("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(cut, "doc_id string, start long, length long, ids binary, doc_tokens long")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def difference(lengths: list[int], sequences: int) -> list[list[int]]:
    """Divide the lengths among so many sequences, nearly equally (Karmarkar-Karp).

    Returns the places of the lengths in each sequence.  A partial partition is a
    list of (total, members), heaviest first; members are nested pairs, so that a
    merge doesn't copy them.  Sequences that are still empty are left out.
    """
    order = count()
    heap = [(-n, next(order), [(n, i)]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        free = sequences - len(one)
        # the heaviest of the other go to the empty ones, the rest to the lightest
        merged = other[:free] + one[:len(one) - max(0, len(other) - free)]
        merged += [(a + b, (x, y)) for (a, x), (b, y)
                   in zip(one[len(one) - max(0, len(other) - free):], reversed(other[free:]))]
        merged.sort(key=lambda part: -part[0])
        lightest = merged[-1][0] if len(merged) == sequences else 0
        heapq.heappush(heap, (lightest - merged[0][0], next(order), merged))

    def members(tree) -> list[int]:
        found, open_ = [], [tree]
        while open_:
            node = open_.pop()
            if isinstance(node, tuple):
                open_ += node
            else:
                found.append(node)
        return found

    return [members(tree) for _, tree in heap[0][2]] if heap else []


def fill_sequences(lengths: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Sequences of at most ``capacity`` tokens; their number rises until all fit.
    Pieces that fill a sequence by themselves take no part in the differencing."""
    full = [[i] for i, n in enumerate(lengths) if n == capacity]
    rest = [i for i, n in enumerate(lengths) if n < capacity]
    sequences = max(1, -(-sum(lengths[i] for i in rest) // capacity))
    while True:
        found = [[rest[i] for i in members]
                 for members in difference([lengths[i] for i in rest], sequences)]
        if all(sum(lengths[i] for i in members) <= capacity for members in found):
            return full + found
        sequences += 1


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY,
                group_sequences: int = GROUP_SEQUENCES) -> DataFrame:
    """Give each piece its place: sequence_id and offset, gapless from 0 in each sequence.

    ``pieces`` needs doc_id, start and length (1 to ``capacity``); its other columns
    stay, but for a sequence_id or offset of its own.  Groups hold ``group_sequences`` sequences on average, whatever the size of
    the table, so no task gets more than that at once.  An empty table gives none.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()  # tokenizing and cutting run once
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(total / (capacity * group_sequences)))
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def place(key: tuple, group: pa.Table) -> pa.Table:
        group = group.drop_columns("pack_group").sort_by([("doc_id", "ascending"), ("start", "ascending")])
        lengths = group["length"].to_pylist()
        sequence, offset = np.zeros(len(group), dtype="int64"), np.zeros(len(group), dtype="int64")
        for number, members in enumerate(fill_sequences(lengths, capacity)):
            at = 0
            for i in sorted(members):
                sequence[i], offset[i] = (key[0].as_py() << 32) + number, at
                at += lengths[i]
        return group.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return (pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
            .groupBy("pack_group").applyInArrow(place, schema))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """Whole documents as packed pieces with their token ids.

    Null texts count as empty: such a document is its end id.  Repeated rows are
    packed each; columns of ``docs`` beside doc_id and text are left out.
    """
    return pack_pieces(tokenize_pieces(docs, tokenizer, end_id, capacity), capacity)
