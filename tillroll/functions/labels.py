"""Build and parse combination labels such as `cha:POS,cur:EUR,sty:NEW`.

Labels are not escaped, so two combinations can share one. Group by the dimensions, never by the label.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import DIMENSIONS


def combination_label(dimensions: Sequence[str] = DIMENSIONS) -> Column:
    """Build a label from a row's non-null dimensions, or an empty string if all are null."""
    return F.concat_ws(",", *(F.concat(F.lit(f"{name}:"), name) for name in dimensions))


def label_value(label: Column | str, dimension: str) -> Column:
    """Extract the value of the label's first `dimension:` segment, or null if there is none."""
    segment_start = F.instr(F.concat(F.lit(","), label), f",{dimension}:")
    remainder = F.substr(label, segment_start + len(f"{dimension}:"))
    return F.when(segment_start > 0, F.substring_index(remainder, ",", 1))


def label_values(label: Column | str) -> dict[str, Column]:
    """Extract all five dimension values from a label, keyed by dimension name."""
    return {dimension: label_value(label, dimension) for dimension in DIMENSIONS}
