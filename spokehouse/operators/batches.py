"""Split a feed's history into batches by load date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def build_batch_filters(cutoffs: Sequence[date]) -> dict[str, Column]:
    """Build ``load_date`` filters that assign every row to exactly one batch, oldest first.

    Each cutoff is the first day of a batch. The keys are batch names derived from the date bounds.
    """
    load_date = col("load_date")
    bounds = sorted(set(cutoffs))
    filters = {}
    for start, end in zip([None, *bounds], [*bounds, None]):
        after_start = load_date >= start if start else lit(True)
        before_end = load_date < end if end else lit(True)
        filters[f"{start or 'start'}_to_{end or 'end'}"] = after_start & before_end
    return filters
