"""Test that fitting the preprocessing does not evaluate the train/test split just to count rows."""

from pyspark.sql import functions as F

from matchform.models.preprocessing import compute_feature_statistics
from tests.helpers import collect_tuples


def test_method_selection_does_not_evaluate_split_column(spark):
    udf_calls = spark.sparkContext.accumulator(0)
    split_udf = F.udf(
        lambda row_id: udf_calls.add(1) or ("train" if row_id < 9 else "test")
    )
    statistics_df = compute_feature_statistics(
        spark.range(12).withColumn("split", split_udf("id")), ["id"]
    )
    assert udf_calls.value == 0
    assert collect_tuples(statistics_df.select("n_train", "median", "scale")) == [
        (9, 4.0, 4.0)
    ]
