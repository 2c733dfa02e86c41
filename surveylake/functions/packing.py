"""Carry many short texts through a shuffle as one.

Spark keeps each text of a row in a field of its own, with its place and padding. For rows of short answers that
is most of what a shuffle writes; joined to one text, they need less than half.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.schema import STRING_COLUMNS

PACKED = ("_texts", "_as_they_are")
_BETWEEN, _NULL = "\x1f", "\x1e"


def pack_texts(df: DataFrame, columns: Sequence[str] = STRING_COLUMNS) -> DataFrame:
    """``df`` with the string ``columns`` replaced by the two columns of ``PACKED``, which are equal for equal texts only.

    Texts that hold one of the control characters used here, or bytes that are not UTF-8, stay an array.
    """
    texts, together = F.array(*columns), F.concat_ws("", *columns)
    plain = ~together.contains(_BETWEEN) & ~together.contains(_NULL) & F.is_valid_utf8(together)
    return df.select(*[c for c in df.columns if c not in columns], F.when(plain, F.array_join(texts, _BETWEEN, _NULL)).alias(PACKED[0]),
                     F.when(~plain, texts).alias(PACKED[1]))


def unpack_texts(df: DataFrame, columns: Sequence[str] = STRING_COLUMNS) -> DataFrame:
    """Undo :func:`pack_texts`; the ``columns`` come last."""
    rest = [c for c in df.columns if c not in PACKED]
    split = df.select(*rest, F.split(PACKED[0], _BETWEEN).alias(PACKED[0]), PACKED[1])
    return split.select(*rest, *(F.when(F.col(PACKED[1]).isNull(), F.nullif(F.get(PACKED[0], F.lit(i)), F.lit(_NULL)))
                                 .otherwise(F.get(PACKED[1], F.lit(i))).alias(c) for i, c in enumerate(columns)))
