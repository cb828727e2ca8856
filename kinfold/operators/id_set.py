"""Filter rows by id using a bitmap to avoid a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.columns import bit_mask
from kinfold.operators.lookup import MeasuredTable


def bitmap_word_index(id_col: Column | str) -> Column:
    """Return the index of the 64-bit word that holds an id's `bit_mask`. Null maps to a dedicated word."""
    return F.coalesce(F.shiftright(id_col, 6), F.lit(2**60))


class IdSet:
    """An exact bitmap of the ids in a table's first column, including null, stored as one row per 64-bit word.

    Sequential ids take a few bits each, so tens of millions can be broadcast. Sparse ids take a row each and fall back
    to a shuffle join if there are too many. Any additional columns are grouping keys, with one set per group.
    """

    def __init__(self, ids: DataFrame) -> None:
        id_col, *group_cols = ids.columns
        grouped = ids.groupBy(bitmap_word_index(id_col).alias("_stretch"), *group_cols)
        self._words = MeasuredTable(
            grouped.agg(F.bit_or(bit_mask(F.zeroifnull(id_col))).alias("_bits"))
        )
        self.is_small = self._words.is_small

    def inside(self, df: DataFrame, id_col: str = "id") -> DataFrame:
        """Return the rows whose id is in the set."""
        return df.join(self._words.join_side, self._holds(id_col), "left_semi")

    def outside(
        self, df: DataFrame, id_col: str = "id", *, where: Column | bool = True
    ) -> DataFrame:
        """Return the rows whose id is not in the set, or not in any of the sets that `where` selects for the row."""
        return df.join(
            self._words.join_side, self._holds(id_col) & F.lit(where), "left_anti"
        )

    @staticmethod
    def _holds(id_col: str) -> Column:
        is_set = F.col("_bits").bitwiseAND(bit_mask(F.zeroifnull(id_col))) != 0
        return (bitmap_word_index(id_col) == F.col("_stretch")) & is_set
