"""Bounded lookback windows, computed on overlapping slices with a single shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickbars.functions.numbers import floor_divide
from tickbars.functions.times import MINUTES_PER_DAY
from tickbars.plans.slices import SLICE


@dataclass(frozen=True)
class Lookback:
    """Per-symbol slices of ``length`` steps, each extended by the preceding ``reach`` steps.

    ``step`` names an integer column that is unique within a symbol, such as the minute or the
    position, so a slice never holds more than ``length + reach`` rows. Call ``spread``, compute
    over ``window``, then call ``settle``.
    """

    step: str
    reach: int
    length: int = MINUTES_PER_DAY

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row to its slice and replicate it to later slices whose lookback covers it."""
        step = F.col(self.step)
        slices = F.sequence(
            floor_divide(step, self.length),
            floor_divide(step + self.reach, self.length),
        )
        return df.withColumn(SLICE, F.explode(slices))

    @property
    def window(self) -> WindowSpec:
        """The ordered window per symbol and slice. Frames may look back at most ``reach`` steps."""
        return Window.partitionBy("symbol", SLICE).orderBy(self.step)

    @property
    def is_own(self) -> Column:
        """Whether a row is in its original slice rather than an overlap copy."""
        return floor_divide(self.step, self.length) == F.col(SLICE)

    def settle(self, df: DataFrame) -> DataFrame:
        """Drop the overlap copies, leaving each original row exactly once."""
        return df.filter(self.is_own).drop(SLICE)
