"""Words of a text, and bounded samples of rows to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII characters that are no letter or digit end a word.
_BREAKS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """UTF-8 words of a text with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().translate(_BREAKS).split()


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fold, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of the key, small enough to broadcast."""
    return rows.orderBy(F.xxhash64(key), key).limit(most)
