"""Column names, labels and schemas for the ride data.

The app exports in Portuguese: ``data_inicio`` and ``data_fim`` are the start and end time, ``local_inicio`` and
``local_fim`` the start and end location, and ``categoria``, ``distancia`` and ``proposito`` the ride's category,
distance and purpose. All exported values are strings.
"""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RIDE_COLUMNS = (
    "data_inicio",
    "data_fim",
    "categoria",
    "local_inicio",
    "local_fim",
    "distancia",
    "proposito",
)
ROUTE = ("local_inicio", "local_fim")
DAY = "dt_refe"

# Columns required in every delivery, and columns that must be populated for every ride.
REQUIRED_COLUMNS = ("data_inicio", "categoria", "distancia", "proposito")
REQUIRED_VALUES = ("data_inicio", "categoria", "distancia")

# Labels counted by the summary, after lowercasing.
BUSINESS = "negocio"
PERSONAL = "pessoal"
MEETING = "reunião"

DISTANCE_TYPE = DecimalType(21, 6)
TOTAL_DISTANCE_TYPE = DecimalType(31, 6)
PUBLISHED_DISTANCE_TYPE = DecimalType(17, 2)

RIDE_SCHEMA = StructType([StructField(name, StringType()) for name in RIDE_COLUMNS])
SILVER_SCHEMA = StructType([*RIDE_SCHEMA, StructField(DAY, StringType())])
BATCH_SCHEMA = StructType([StructField("batch_no", IntegerType()), *RIDE_SCHEMA])
MESSAGE_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("ride_id", LongType()),
        StructField("sent_at", TimestampNTZType()),
        *RIDE_SCHEMA,
    ]
)
LINE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)
GOLD_SCHEMA = StructType(
    [
        StructField(DAY, StringType()),
        StructField("qt_corr", IntegerType()),
        StructField("qt_corr_neg", IntegerType()),
        StructField("qt_corr_pess", IntegerType()),
        StructField("vl_max_dist", PUBLISHED_DISTANCE_TYPE),
        StructField("vl_min_dist", PUBLISHED_DISTANCE_TYPE),
        StructField("vl_avg_dist", PUBLISHED_DISTANCE_TYPE),
        StructField("qt_corr_reuni", IntegerType()),
        StructField("qt_corr_nao_reuni", IntegerType()),
    ]
)
MEASURES = tuple(name for name in GOLD_SCHEMA.names if name != DAY)
