"""Deterministic train/test split by vehicle."""

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32

HOLDOUT_MODULUS = 4


def is_held_out() -> Column:
    """Flag holdout vehicles by hashing only the id, so the split is stable as data is added."""
    return crc32(col("id").cast("binary")) % HOLDOUT_MODULUS == 0
