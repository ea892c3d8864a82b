"""Graph queries over the network of places."""

from pyspark.sql import DataFrame, SparkSession

from ridelog.operators.network import connected_areas, distances_from_hub, rank_places
from ridelog.queries import sql
from ridelog.queries.inputs import read_export_rides


def place_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each place, with edges weighted by ride count."""
    return rank_places(read_export_rides(spark, data_dir))


_RANK_ITERATIONS = ",".join(
    f"""
scores_{step + 1} AS MATERIALIZED (
    SELECT place, (0.15 + 0.85 * (
            SELECT coalesce(sum(score), 0) FROM scores_{step} WHERE place NOT IN (SELECT origin FROM links))
        ) / count(*) OVER () + 0.85 * coalesce(inflow, 0) AS score
    FROM places LEFT JOIN (
        SELECT destination AS place, sum(score * share) AS inflow
        FROM links JOIN scores_{step} ON place = origin GROUP BY destination) USING (place))"""
    for step in range(20)
)

PLACE_RANK_SQL = f"""
WITH links AS MATERIALIZED (
    SELECT local_inicio AS origin, local_fim AS destination,
        count(*) / sum(count(*)) OVER (PARTITION BY local_inicio) AS share
    FROM {sql.EXPORT_RIDES} WHERE local_inicio <> local_fim GROUP BY local_inicio, local_fim),
places AS MATERIALIZED (SELECT origin AS place FROM links UNION SELECT destination FROM links),
scores_0 AS (SELECT place, 1 / count(*) OVER () AS score FROM places),{_RANK_ITERATIONS}
SELECT * FROM scores_20"""


def service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each place with its service area, defined as its connected component in the ride graph."""
    return connected_areas(read_export_rides(spark, data_dir))


def hub_shortest_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path distances over observed routes from the busiest place to every reachable place."""
    return distances_from_hub(read_export_rides(spark, data_dir))
