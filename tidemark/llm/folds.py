"""Which documents a model learns from, and which are held out."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: str, folds: int, fold: int = 2) -> Column:
    """True where the CRC-32 of the id as text falls in ``fold``; a null id is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))
