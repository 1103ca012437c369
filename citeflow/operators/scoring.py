"""Metrics for evaluating predictions against observed outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count_if, try_divide


def area_under_roc(df: DataFrame, probability_col: str, label_col: str) -> float | None:
    """Compute ROC AUC: the probability that a positive row outranks a negative one, with ties counting half.

    Probabilities are rounded to six decimal places, which bounds the number of rows to sort.
    Returns None unless both classes are present.
    """
    bins_df = df.groupBy(bround(probability_col, 6).alias("level")).agg(
        count_if(label_col).cast("double").alias("positives"),
        count_if(~col(label_col)).cast("double").alias("negatives"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("level")) - col("negatives") / 2
    )
    total_pairs = F.sum("positives") * F.sum("negatives")
    concordant_pairs = F.sum(col("positives") * col("beaten"))
    return (
        bins_df.withColumn("beaten", negatives_below)
        .agg(try_divide(concordant_pairs, total_pairs))
        .first()[0]
    )
