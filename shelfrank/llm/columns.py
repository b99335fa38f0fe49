"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a uniform number in the open interval (0, 1), so that task retries are deterministic."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / float(1 << 52)


def in_fold(id_col: str, num_folds: int, fold: int) -> Column:
    """Check whether a document is in ``fold`` of ``num_folds`` deterministic folds. Null ids belong to no fold."""
    return (F.crc32(F.col(id_col).cast("string")) % num_folds).eqNullSafe(fold)
