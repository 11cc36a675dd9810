"""Join rows on values within a tolerance, using an equi-join instead of a range join."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.logic import all_of


def band_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    tolerances: Mapping[str, float],
    band_widths: Mapping[str, float] | None = None,
) -> DataFrame:
    """Join on ``join_keys`` where each column in ``tolerances`` differs by at most its tolerance.

    These numeric columns must exist on both sides and are dropped from the result. Each is
    bucketed into bands twice as wide as its tolerance, so a left row probes only two bands.
    Larger ``band_widths`` reduce that to one for most rows.
    """
    band_cols = []
    for name, tolerance in tolerances.items():
        band_col, width = f"{name}_band", (band_widths or {}).get(
            name, 2 * tolerance or 1
        )
        min_band, value_band, max_band = (
            F.floor((F.col(name) + offset).cast("double") / float(width) + 0.5)
            for offset in (-tolerance, 0, tolerance)
        )
        left = left.withColumn(band_col, F.explode(F.sequence(min_band, max_band)))
        right = right.withColumn(band_col, value_band)
        right = right.withColumnRenamed(name, f"{name}_right")
        band_cols.append(band_col)

    def is_within_tolerance(name: str) -> Column:
        return F.abs(F.col(name) - F.col(f"{name}_right")) <= tolerances[name]

    # Force a sort-merge join: Spark's size estimate ignores the explode, so a broadcast is unsafe.
    pairs = (
        left.hint("merge")
        .join(right, [*join_keys, *band_cols])
        .filter(all_of(map(is_within_tolerance, tolerances)))
    )
    return pairs.drop(
        *band_cols, *tolerances, *[f"{name}_right" for name in tolerances]
    )
