"""Deal scoring based on a price's position within a price range."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from offerlens.functions.expressions import ColumnOrName, as_column

# Minimum deal score for each recommendation, in descending order, and the default label for lower scores.
RECOMMENDATION_BANDS = ((80, "Buy Now!"), (60, "Good Deal"), (40, "Average Price"))
LOWEST_RECOMMENDATION = "Overpriced"


def deal_score(price: ColumnOrName, low: ColumnOrName, high: ColumnOrName) -> Column:
    """Score a price linearly from 100 at ``low`` towards 0 at ``high``, rounded to one decimal place.

    The range is one rupee wider than ``high - low``, so a single price scores 100. Stored scores depend
    on the order of these floating-point operations.
    """
    price_offset = as_column(price) - as_column(low)
    range_width = as_column(high) - as_column(low) + 1
    return F.round((1 - price_offset / range_width) * 100, 1)


def recommendation(score: ColumnOrName) -> Column:
    """Map a deal score to the recommendation label shown to shoppers."""
    band_labels = [
        when(as_column(score) >= min_score, label)
        for min_score, label in RECOMMENDATION_BANDS
    ]
    return coalesce(*band_labels, lit(LOWEST_RECOMMENDATION))


def savings(price: ColumnOrName, high: ColumnOrName) -> Column:
    """Compute the savings relative to the highest price, rounded to whole rupees."""
    return F.round(as_column(high) - as_column(price))
