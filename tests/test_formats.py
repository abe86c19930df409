"""Tables with mostly double columns use a stronger compression codec and round-trip unchanged."""

import pyarrow.parquet as pq

from matchform.sources.formats import PARQUET
from tests.helpers import assert_same_rows


def test_zstd_is_used_only_when_most_columns_are_doubles(spark, tmp_path):
    source_df = spark.range(0, 50, numPartitions=1).selectExpr(
        "id", "sqrt(id) AS root", "nullif(id % 3, 0) / 7D AS part"
    )
    for codec, df in {"ZSTD": source_df, "SNAPPY": source_df.drop("part")}.items():
        PARQUET.writer(df).save(str(tmp_path / codec))
        (file,) = (tmp_path / codec).glob("*.parquet")
        assert pq.read_metadata(file).row_group(0).column(0).compression == codec
        assert_same_rows(PARQUET.reader(spark).load(str(file)), df, tolerance=0)
