"""Exploratory queries over the layers and the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.operators.cleaning import clean_rides
from ridelog.operators.exploration import (
    day_census,
    profile_layers,
    preview_layers,
    register_views,
    count_layer_rows,
    show_layers,
)
from ridelog.operators.summary import daily_summary
from ridelog.plans.job import JobOptions, run_job
from ridelog.plans.layout import create_scratch_layout
from ridelog.queries import sql
from ridelog.queries.inputs import (
    read_export_rides,
    create_layout_and_run_job,
    create_silver_layout,
    read_raw_export,
)
from ridelog.sinks.tables import write_table
from ridelog.sources.catalog import (
    describe_table,
    list_columns,
    list_databases,
    list_tables,
)
from ridelog.sources.datasets import iter_deliveries
from ridelog.sources.tables import read_location, read_partitions


def explore_stored_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on every batch, then show and profile the three layers from their storage locations."""
    layout = create_scratch_layout(spark)
    for delivery in iter_deliveries(spark, data_dir):
        run_job(spark, layout, delivery, options=JobOptions(delivered_days_only=True))
    layers = {
        name: read_location(spark, table) for name, table in layout.layers.items()
    }
    show_layers(layers)
    return profile_layers(layers)


EXPLORE_STORED_LAYERS_SQL = f"""
WITH silver AS {sql.newest(sql.DELIVERED_RIDES)}
SELECT 'rows' AS finding, 'bronze' AS item, count(*) AS amount FROM {sql.newest(sql.DELIVERIES, keys="true")}
UNION ALL SELECT 'rows', 'silver', count(*) FROM silver
UNION ALL SELECT 'rows', 'gold', count(DISTINCT dt_refe) FROM silver
UNION ALL SELECT 'category', categoria, count(*) FROM silver GROUP BY categoria
UNION ALL SELECT 'partition', dt_refe, count(*) FROM silver GROUP BY dt_refe
UNION ALL SELECT 'business_day', dt_refe, count(*) FROM silver WHERE categoria = 'negocio' GROUP BY dt_refe
UNION ALL SELECT 'personal_day', dt_refe, count(*) FROM silver WHERE categoria = 'pessoal' GROUP BY dt_refe"""


def gold_days_with_personal_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily summaries with at least one personal ride, read from gold's storage location."""
    gold_table = create_scratch_layout(spark, compact_gold=True).gold
    write_table(daily_summary(read_export_rides(spark, data_dir)), gold_table)
    return read_location(spark, gold_table).filter(F.col("QT_CORR_PESS") > 0)


GOLD_DAYS_WITH_PERSONAL_RIDES_SQL = (
    f"SELECT * FROM ({sql.summary(sql.EXPORT_RIDES)}) WHERE qt_corr_pess > 0"
)


def sql_days_with_business_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``bronze``, ``silver`` and ``gold`` views, then query gold for days with at least one business ride."""
    register_views(_build_layers(spark, data_dir))
    return spark.sql("SELECT * FROM gold WHERE QT_CORR_NEG > 0")


SQL_DAYS_WITH_BUSINESS_RIDES_SQL = (
    f"SELECT * FROM ({sql.summary(sql.EXPORT_RIDES)}) WHERE qt_corr_neg > 0"
)


def silver_day_lookup(
    spark: SparkSession, data_dir: str, day: str = "2023-12-31"
) -> DataFrame:
    """Read one day's rides from its silver partition."""
    return read_partitions(
        spark, create_silver_layout(spark, data_dir).silver, [(day,)]
    )


SILVER_DAY_LOOKUP_SQL = f"SELECT * FROM {sql.EXPORT_RIDES} WHERE dt_refe = '2023-12-31'"


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver's distinct categories, including spellings the summary counts as neither business nor personal."""
    return read_export_rides(spark, data_dir).select("categoria").distinct()


DISTINCT_CATEGORIES_SQL = f"SELECT DISTINCT categoria FROM {sql.EXPORT_RIDES}"


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each layer."""
    return count_layer_rows(_build_layers(spark, data_dir))


LAYER_ROW_COUNTS_SQL = f"""
SELECT 'bronze' AS layer, count(*) AS row_count FROM ride_export
UNION ALL SELECT 'silver', count(*) FROM {sql.EXPORT_RIDES}
UNION ALL SELECT 'gold', count(DISTINCT dt_refe) FROM {sql.EXPORT_RIDES}"""


def partition_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per silver day partition to reveal data skew and invalid date keys."""
    return day_census(read_export_rides(spark, data_dir))


PARTITION_CENSUS_SQL = f"""
SELECT dt_refe, count(*) AS rides, (count(*) / sum(count(*)) OVER ())::DOUBLE AS share,
    {sql.REAL_DATE} IS NOT NULL AS is_real_date, count(*) OVER () AS partition_count
FROM {sql.EXPORT_RIDES} GROUP BY dt_refe"""


def layer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary rows from each layer as JSON."""
    return preview_layers(_build_layers(spark, data_dir))


def layer_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns, types and partitioning of the three tables registered by a run."""
    layout = create_layout_and_run_job(spark, data_dir)
    return list_columns(
        spark, {layer: table.name for layer, table in layout.layers.items()}
    )


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the database and tables registered by a run, with their type, location and partition count."""
    tables_df = list_tables(spark, create_layout_and_run_job(spark, data_dir).database)
    return list_databases(spark).join(tables_df, "database_name")


def table_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table's extended catalog metadata after a run."""
    return describe_table(spark, create_layout_and_run_job(spark, data_dir).gold.name)


def _build_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build each layer's DataFrame from the initial export without writing any tables."""
    bronze_df = read_raw_export(spark, data_dir)
    silver_df = clean_rides(bronze_df)
    return {"bronze": bronze_df, "silver": silver_df, "gold": daily_summary(silver_df)}
