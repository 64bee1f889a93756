"""Documents rearranged so that a model learns to fill in their middle.

A document is a piece table: descriptors (buffer, start, end) over two buffers that
never change, its text and the marks. Two cuts split the text's descriptor into prefix,
middle and suffix; an arrangement permutes these and the marks. Output and hashes run
over the descriptors. The inverse permutation puts a text back together.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK = MARKS = b"<P>", b"<S>", b"<M>"
#: Order of (prefix, middle, suffix, prefix mark, suffix mark, middle mark) in the output.
ARRANGEMENTS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}


class Piece(NamedTuple):
    buffer: int
    start: int
    end: int


class PieceTable:
    """A text as descriptors over immutable buffers."""

    def __init__(self, buffers: Sequence[bytes], pieces: Iterable[Piece]):
        self.buffers, self.pieces = buffers, list(pieces)

    @classmethod
    def of(cls, text: bytes) -> PieceTable:
        return cls((text, b"".join(MARKS)), [Piece(0, 0, len(text))])

    def cut(self, places: Iterable[int]) -> PieceTable:
        """Split the last descriptor at ascending places of its buffer."""
        *pieces, (buffer, start, end) = self.pieces
        for place in places:
            pieces.append(Piece(buffer, start, place))
            start = place
        return PieceTable(self.buffers, [*pieces, Piece(buffer, start, end)])

    def with_marks(self) -> PieceTable:
        ends = np.cumsum([len(m) for m in MARKS]).tolist()
        return PieceTable(self.buffers, [*self.pieces, *map(Piece, (1, 1, 1), (0, *ends), ends)])

    def permute(self, order: Iterable[int]) -> PieceTable:
        return PieceTable(self.buffers, [self.pieces[i] for i in order])

    def chunks(self) -> Iterable[memoryview]:
        views = [memoryview(b) for b in self.buffers]
        return (views[p.buffer][p.start:p.end] for p in self.pieces)

    def text(self) -> bytes:
        return b"".join(self.chunks())

    def digest(self) -> str:
        found = sha256()
        for chunk in self.chunks():
            found.update(chunk)
        return found.hexdigest()


def unit_starts(text: bytes) -> np.ndarray:
    """Where the units of a UTF-8 text start, and its end: a unit is a run of letters
    A-Z and a-z, or any other single character."""
    data = np.frombuffer(text, "uint8")
    letter = (data | 32) - np.uint8(97) < 26
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.append(np.flatnonzero(starts), len(data))


def characters(text: memoryview) -> int:
    return int(np.count_nonzero((np.frombuffer(text, "uint8") & 0xC0) != 0x80))


def rearrange(text: bytes, form: str, cuts: Iterable[int]) -> PieceTable:
    """The text in this form, cut at two ascending places."""
    return PieceTable.of(text).cut(cuts).with_marks().permute(ARRANGEMENTS[form])


def restore(output: bytes, form: str) -> PieceTable:
    """The text from which ``rearrange`` made this output."""
    if form == "plain":
        return PieceTable.of(output)
    order, places, at = ARRANGEMENTS[form], [], 0
    for mark in (MARKS[i - 3] for i in order if i >= 3):
        at = output.index(mark, at)
        places += [at, at + len(mark)]
        at += len(mark)
    inverse = np.argsort(order).tolist()
    return PieceTable.of(output).cut(places[1:]).permute(inverse[:3])


def choose(text: bytes, starts: np.ndarray, draws: Sequence[int], percent: int, spm_percent: int) -> tuple[str, list[int]]:
    """Form and cuts of a text by four whole numbers drawn for it."""
    units = len(starts)  # one more than units: a cut may also follow the last one
    cuts = sorted((draws[0] % units, draws[1] % units))
    if not text or draws[2] % 100 >= percent or any(mark in text for mark in MARKS):
        return "plain", []
    return "spm" if draws[3] % 100 < spm_percent else "psm", [int(starts[c]) for c in cuts]


def fill_in_middle(docs: DataFrame, percent: int = 90, spm_percent: int = 20, seed: int = 1,
                   texts: bool = True) -> DataFrame:
    """Each document, rearranged: doc_id, n (its units), form, prefix_chars, middle_chars,
    output, and the hashes output_sha256 and restored_sha256 (of the text put back together
    from output and form).

    ``percent`` of the documents are rearranged, ``spm_percent`` of these with the suffix
    first. Form and cuts follow from ``seed`` and doc_id alone, so a second run gives the
    same texts. A null text is an empty one, and a null doc_id draws like an empty id. Empty
    texts, and those in which a mark occurs, stay plain: their output is the text, and
    prefix_chars and middle_chars are null. Repeated rows are rearranged alike; further
    columns of ``docs`` are left out. Without ``texts`` the column output is left out.
    """
    kind = ("struct<n:long,form:string,prefix_chars:long,middle_chars:long,output_sha256:string,"
            "restored_sha256:string" + (",output:string>" if texts else ">"))

    @F.arrow_udf(kind)
    def arrange(column: pa.Array, drawn: pa.Array) -> pa.Array:
        rows = []
        for text, draws in zip(column.to_pylist(), drawn.to_pylist()):
            starts = unit_starts(text)
            form, cuts = choose(text, starts, draws, percent, spm_percent)
            table = rearrange(text, form, cuts) if cuts else PieceTable.of(text)
            output = table.text()
            row = {"n": len(starts) - 1, "form": form, "output_sha256": table.digest(),
                   "restored_sha256": restore(output, form).digest()}
            if cuts:
                view = memoryview(text)
                row |= {"prefix_chars": characters(view[:cuts[0]]), "middle_chars": characters(view[cuts[0]:cuts[1]])}
            rows.append(row | {"output": output.decode()} if texts else row)
        fields = [(name, pa.int64() if name in ("n", "prefix_chars", "middle_chars") else pa.string())
                  for name in ("n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256",
                               *(["output"] if texts else []))]
        return pa.array(rows, pa.struct(fields))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", arrange(text, draws).alias("_arranged")).select("doc_id", "_arranged.*")
