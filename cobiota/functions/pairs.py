"""Column expressions for the endpoints of an undirected edge."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def swap_columns_when(
    condition: Column, first_col: str = "source", second_col: str = "target"
) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that swaps the two columns where the condition is true."""
    a, b = F.col(first_col), F.col(second_col)
    return {
        first_col: F.when(condition, b).otherwise(a),
        second_col: F.when(condition, a).otherwise(b),
    }


def ordered_pair(
    first_col: str = "source", second_col: str = "target"
) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that orders each row's values so that ``first_col <= second_col``.

    Unlike ``least`` and ``greatest``, this preserves a null endpoint instead of turning the edge into a self-loop.
    """
    return swap_columns_when(
        F.col(first_col) > F.col(second_col), first_col, second_col
    )


def explode_endpoints(first_col: str = "source", second_col: str = "target") -> Column:
    """Explode an edge into one row per endpoint."""
    return F.explode(F.array(first_col, second_col))


def explode_both_directions(
    first_col: str = "source", second_col: str = "target"
) -> Column:
    """Explode an edge into one row per direction, with the columns ``node`` and ``partner``."""
    forward = F.struct(
        F.col(first_col).alias("node"), F.col(second_col).alias("partner")
    )
    backward = F.struct(
        F.col(second_col).alias("node"), F.col(first_col).alias("partner")
    )
    return F.inline(F.array(forward, backward))
