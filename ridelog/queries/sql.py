"""DuckDB SQL fragments used to build the queries' ``*_SQL`` constants."""

RIDE_COLUMNS = (
    "data_inicio, data_fim, categoria, local_inicio, local_fim, distancia, proposito"
)
MEASURES = "qt_corr, qt_corr_neg, qt_corr_pess, vl_max_dist, vl_min_dist, vl_avg_dist, qt_corr_reuni, qt_corr_nao_reuni"
HAS_REQUIRED_VALUES = (
    "(data_inicio IS NOT NULL AND categoria IS NOT NULL AND distancia IS NOT NULL)"
)
MONTH_KEY = "substr(data_inicio, 7, 4) || '-' || substr(data_inicio, 1, 2)"
REAL_DATE = r"""CASE WHEN regexp_full_match(dt_refe, '\d{4}-\d\d-\d\d') AND dt_refe NOT LIKE '0000%'
    THEN TRY_CAST(dt_refe AS DATE) END"""


def day_key(column: str = "data_inicio") -> str:
    """Build an expression that extracts the day key from a timestamp string column without validating it."""
    return f"substr({column}, 7, 4) || '-' || substr({column}, 1, 2) || '-' || substr({column}, 4, 2)"


def distance(column: str = "distancia") -> str:
    """Build an expression that parses a string column as a decimal distance, or null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN TRY_CAST(trim({column}, ' ') AS DECIMAL(21, 6)) END"""


def parse_ride_time(column: str) -> str:
    """Build an expression that parses a string column as a timestamp, or null if it is not a valid ride time."""
    return rf"""CASE WHEN regexp_full_match({column}, '\d\d-\d\d-\d{{4}} ([01]\d|2[0-3])(:[0-5]\d)?')
        AND substr({column}, 7, 4) <> '0000' THEN try_strptime({column}, ['%m-%d-%Y %H:%M', '%m-%d-%Y %H']) END"""


def clean(source: str) -> str:
    """Build a subquery that cleans the raw rides in ``source``, a table or subquery."""
    return f"""(
    SELECT * REPLACE (lower(categoria) AS categoria, lower(proposito) AS proposito), {day_key()} AS dt_refe
    FROM {source} WHERE {HAS_REQUIRED_VALUES})"""


def summary(
    rides: str,
    keys: str = "dt_refe",
    count_type: str = "INTEGER",
    meeting: str = "reunião",
    business: str = "negocio",
    personal: str = "pessoal",
) -> str:
    """Build a query for the eight summary measures per key. The mean uses integer arithmetic for exact rounding."""
    return f"""
SELECT {keys},
    count(*)::{count_type} AS qt_corr,
    count(*) FILTER (categoria = '{business}')::{count_type} AS qt_corr_neg,
    count(*) FILTER (categoria = '{personal}')::{count_type} AS qt_corr_pess,
    TRY_CAST(round(max(distance), 2) AS DECIMAL(17, 2)) AS vl_max_dist,
    TRY_CAST(round(min(distance), 2) AS DECIMAL(17, 2)) AS vl_min_dist,
    TRY_CAST((sign(sum(millionths)) * ((abs(sum(millionths)) + 5000 * count(distance))
        // nullif(10000 * count(distance), 0)))::DECIMAL(30, 0) * 0.01 AS DECIMAL(17, 2)) AS vl_avg_dist,
    count(*) FILTER (proposito = '{meeting}')::{count_type} AS qt_corr_reuni,
    count(*) FILTER (proposito <> '{meeting}')::{count_type} AS qt_corr_nao_reuni
FROM (SELECT *, {distance()} AS distance, (distance * 1000000)::HUGEINT AS millionths FROM {rides})
GROUP BY {keys}"""


def newest(rides: str, keys: str = "dt_refe", order: str = "run_no") -> str:
    """Build a subquery that selects each key's rides from the latest delivery containing that key."""
    return f"(SELECT * FROM {rides} QUALIFY {order} = max({order}) OVER (PARTITION BY {keys}))"


EXPORT_RIDES = clean("ride_export")
BATCH_RIDES = clean("ride_batches")

PARSED_RIDES = f"""(
    SELECT *, {distance()} AS distance, {parse_ride_time("data_inicio")} AS started_at, {parse_ride_time("data_fim")} AS ended_at,
        date_diff('minute', started_at, ended_at) AS elapsed,
        CASE WHEN elapsed BETWEEN 1 AND 1440 THEN elapsed::INTEGER END AS minutes
    FROM {EXPORT_RIDES})"""

DELIVERIES = f"""(
    SELECT 0 AS run_no, NULL::INTEGER AS batch_no, {RIDE_COLUMNS} FROM ride_export
    UNION ALL
    SELECT (dense_rank() OVER (ORDER BY batch_no))::INTEGER, batch_no, {RIDE_COLUMNS} FROM ride_batches)"""
DELIVERED_RIDES = clean(DELIVERIES)

MESSAGES = "(SELECT DISTINCT * FROM ride_feed)"
FEED_RIDES = clean(
    """(SELECT * FROM ride_feed WHERE ride_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY sent_at DESC, message_id DESC) = 1)"""
)
