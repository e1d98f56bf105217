"""Split examples chronologically into training and holdout sets to prevent data leakage."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.workspace import materialize

TRAINING_SHARE = Fraction(4, 5)


def split_by_time(
    examples: DataFrame, training_share: Fraction = TRAINING_SHARE
) -> tuple[DataFrame, DataFrame]:
    """Return the training examples before a cutoff and the holdout examples at or after it.

    The cutoff lies exactly ``training_share`` of the way from the first to the last ``minute``.
    """
    examples = materialize(examples)
    first_minute, last_minute = examples.agg(F.min("minute"), F.max("minute")).first()
    if first_minute is None:
        return examples, examples
    elapsed = F.col("minute") - first_minute
    is_training = (
        elapsed * training_share.denominator
        < (last_minute - first_minute) * training_share.numerator
    )
    return examples.filter(is_training), examples.filter(~is_training)
