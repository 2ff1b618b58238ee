"""The news provider's sentiment scale."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# The provider's labels, from the most negative to the most positive.
LABELS = ("Bearish", "Somewhat-Bearish", "Neutral", "Somewhat-Bullish", "Bullish")


def label_score(label: Column) -> Column:
    """Map a label to a score from -2 (Bearish) to 2 (Bullish), or null without an exact match."""
    score = when(label == LABELS[0], -2)
    for value, name in enumerate(LABELS[1:], start=-1):
        score = score.when(label == name, value)
    return score
