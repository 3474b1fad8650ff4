"""As-of join: match each row to the latest earlier record with the same key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, struct

from stormledger.functions.times import epoch_micros
from stormledger.operators.ordering import running_aggregate


def asof_join_previous(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    label_col: str,
) -> DataFrame:
    """Add a ``previous`` struct with the time and label of the latest strictly earlier ``right_df`` record, or null.

    Timestamp ties are broken by the smallest label. Null keys and timestamps never match. The inputs
    are unioned and sorted instead of joined, which avoids a Cartesian product per key.
    """
    recency = (-epoch_micros(col(time_col))).alias("recency")
    lookup_df = right_df.dropna(subset=[*keys, time_col, label_col]).select(
        *keys, time_col, struct(recency, label_col, time_col).alias("previous")
    )
    timeline_df = left_df.unionByName(lookup_df, allowMissingColumns=True)
    left_first_order = [asc_nulls_first(time_col), col("previous").isNotNull()]
    filled_df = running_aggregate(
        timeline_df.withColumn("_is_row", col("previous").isNull()),
        keys,
        left_first_order,
        "previous",
        F.min,
    )
    return filled_df.filter("_is_row").select(
        *left_df.columns, col("previous").dropFields("recency").alias("previous")
    )
