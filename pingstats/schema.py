"""The ping table's fixed schema and the column lists that define a ping's identity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 16 columns of a ping record, in feed order, with their types.
PING_FIELDS: list[tuple[str, T.DataType]] = [
    ("device_id", T.StringType()),
    ("id_type", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("horizontal_accuracy", T.DoubleType()),
    ("timestamp", T.LongType()),
    ("ip_address", T.StringType()),
    ("device_os", T.StringType()),
    ("os_version", T.StringType()),
    ("user_agent", T.StringType()),
    ("country", T.StringType()),
    ("source_id", T.StringType()),
    ("publisher_id", T.StringType()),
    ("app_id", T.StringType()),
    ("location_context", T.StringType()),
    ("geohash", T.StringType()),
]

PING_COLUMNS: list[str] = [name for name, _ in PING_FIELDS]

# Every field is nullable: feeds deliver nulls in every column.
PING_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype in PING_FIELDS])

DOUBLE_COLUMNS = [name for name, dtype in PING_FIELDS if isinstance(dtype, T.DoubleType)]
LONG_COLUMNS = [name for name, dtype in PING_FIELDS if isinstance(dtype, T.LongType)]
STRING_COLUMNS = [name for name, dtype in PING_FIELDS if isinstance(dtype, T.StringType)]

# Columns added by normalization, in output order.
NORMALIZED_COLUMNS = ["datetime", "round_latitude", "round_longitude"]

# A ping's identity: same device, same 0.0001-degree cell, same second.
IDENTITY_COLUMNS = ["device_id", "round_latitude", "round_longitude", "datetime"]

# Grouping form of the identity: the rounded-up epoch second stands in for its text,
# which it maps to one-to-one, so shuffles carry a long instead of a string.
IDENTITY_KEY = ["device_id", "round_latitude", "round_longitude", "up_seconds"]

PARTITION_COLUMN = "date_partition"


def conform(df: DataFrame) -> DataFrame:
    """Select the 16 ping columns in feed order, cast to their declared types."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in PING_FIELDS])
