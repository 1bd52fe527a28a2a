"""Bitmaps that encode sets of small integers as 64-bit words, making set union a constant-size aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_word_index(position_col: str) -> Column:
    """Return the index of the ``word`` that contains the given bit position."""
    return F.expr(f"{position_col} div 64").alias("word")


def bitmap_word_agg(position_col: str) -> Column:
    """Aggregate the bit positions belonging to one word into a ``bits`` mask."""
    return F.expr(f"bit_or(shiftleft(1L, int({position_col} % 64)))").alias("bits")


def explode_bitmap(word_col: str = "word", bits_col: str = "bits") -> Column:
    """Explode a bitmap word into one row per set bit, holding its position in the bitmap."""
    offsets_expr = f"filter(sequence(0, 63), place -> bit_get({bits_col}, place) = 1)"
    return F.explode(
        F.expr(f"transform({offsets_expr}, place -> {word_col} * 64 + place)")
    )
