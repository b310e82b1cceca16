"""A repeatable train/hold-out split keyed by a row key.

The side of a row depends only on its key and a seed: the first eight hex
digits of ``md5("<seed>:<key>")`` are compared with the hold-out share. It is
independent of row order and partitioning, needs no shuffle and can be
reproduced in any SQL engine that has ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions.columns import col

DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = 0.2


def _threshold(test_share: float) -> str:
    if not 0.0 < test_share < 1.0:
        raise ValueError("test_share must lie strictly between 0 and 1")
    return format(int(test_share * 16 ** 8), "08x")


def is_test_side(key: str | Column, seed: int = DEFAULT_SEED,
                 test_share: float = DEFAULT_TEST_SHARE) -> Column:
    """True for rows on the hold-out side."""
    key_col = col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
    return F.substring(digest, 1, 8) < F.lit(_threshold(test_share))


def side(key: str | Column, seed: int = DEFAULT_SEED,
         test_share: float = DEFAULT_TEST_SHARE) -> Column:
    """``'test'`` or ``'train'`` for each row."""
    return F.when(is_test_side(key, seed, test_share), F.lit("test")).otherwise(F.lit("train"))
