"""Serial ids for new rows, assigned in a global order without one global task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import global_row_number


def assign_ids(
    rows: DataFrame, start_after: Column | int, order: Sequence[str], id_col: str = "new_id"
) -> DataFrame:
    """Number ``rows`` ``start_after + 1, + 2, ...`` in ``order``, as a serial key would.

    ``start_after`` is the current maximum id: a Column of a one-row aggregate
    (0 for an empty table) or a number.  ``order`` must be a total order; the
    numbering is spread over balanced ranges of it (``ordered.global_row_number``).
    """
    base = start_after if isinstance(start_after, Column) else F.lit(int(start_after))
    return global_row_number(rows, order, base, id_col)
