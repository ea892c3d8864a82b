"""Small test datasets covering edge cases. All rides, places and corrupted values are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ridelog.operators.cleaning import clean_rides
from ridelog.schema import RIDE_COLUMNS, RIDE_SCHEMA
from ridelog.sources import datasets
from ridelog.sources.literals import create_literal_df

RIDE_FIELDS = [(name, pa.string()) for name in RIDE_COLUMNS]
BATCH_FIELDS = [("batch_no", pa.int32()), *RIDE_FIELDS]
FEED_FIELDS = [
    ("message_id", pa.int64()),
    ("ride_id", pa.int64()),
    ("sent_at", pa.timestamp("us")),
    *RIDE_FIELDS,
]
LINE_FIELDS = [
    ("file_id", pa.int64()),
    ("line_no", pa.int64()),
    ("line_text", pa.string()),
]
WIDE_FIELDS = [
    (name, pa.string())
    for name in "data_inicio categoria proposito distancia local_inicio local_fim valor forma_pagamento".split()
]

TOWER = "Torre Azul - Norte"
PARK = "Parque Sol - Norte"
PORT = 'Porto; "cais 2" 🚗'


def ride(
    start,
    distance="5",
    category="Negocio",
    purpose="Reunião",
    origin=TOWER,
    destination=PARK,
    end=None,
) -> tuple:
    """Build a seven-column ride tuple, using defaults for unspecified fields."""
    return start, end, category, origin, destination, distance, purpose


def make_bronze_df(spark: SparkSession, rides) -> DataFrame:
    """Create a bronze DataFrame from ride tuples."""
    return create_literal_df(spark, rides, RIDE_SCHEMA)


def make_silver_df(spark: SparkSession, rides) -> DataFrame:
    """Create a cleaned silver DataFrame from ride tuples."""
    return clean_rides(make_bronze_df(spark, rides))


# Two simple input batches and the expected (ride count, mean distance) per day after each is loaded.
FIRST_DELIVERY = [
    ride("05-06-2024 08:00", "1"),
    ride("05-07-2024 08:00", "2"),
    ride("05-07-2024 09:00", "4"),
    ride(None),
]
SECOND_DELIVERY = [ride("05-07-2024 10:00", "10"), ride("05-08-2024 08:00", "20")]
EXPECTED_AFTER_FIRST = {"2024-05-06": (1, 1), "2024-05-07": (2, 3)}
EXPECTED_AFTER_SECOND = {
    "2024-05-06": (1, 1),
    "2024-05-07": (1, 10),
    "2024-05-08": (1, 20),
}

UNCHANGED_DAY = [
    ride("02-29-2024 07", "n/d", "Pessoal", None, None, None),
    ride("02-29-2024 07", "n/d", "Pessoal", None, None, None),
]

EXPORT = [
    *[ride("12-31-2023 22:00", "10", end="12-31-2023 22:30")] * 12,
    ride("12-31-2023 23:50", "9", "PESSOAL", "Lazer", end="01-01-2024 00:20"),
    ride("12-31-2023 23:40", "100", "Pessoal", None, end="01-01-2024 00"),
    ride("12-31-2023 24:00", "3.3", "Negócio", "REUNIÃO"),
    ride("12-31-2023 10:60", "30", "Nego\u0301cio", "Reunia\u0303o"),
    ride("12-31-2023", "4,3", " Pessoal", "Reuniao "),
    ride("12/31/2023 08:00", "7.6 KM", "", ""),
    *UNCHANGED_DAY,
    ride(
        "03-03-2024 09:00", "1.004", "Pessoal", "Lazer", PARK, PORT, "03-04-2024 09:00"
    ),
    ride(
        "03-03-2024 09:00", "1.006", "Pessoal", "Lazer", PARK, PORT, "03-04-2024 09:01"
    ),
    ride(
        "03-10-2024 01:45",
        " 1.5e1 ",
        purpose=" ",
        origin=PORT,
        destination=TOWER,
        end="03-10-2024 03:15",
    ),
    ride(
        "03-10-2024 02:30",
        "+4",
        "Frota d'apoio",
        None,
        "Ilha",
        "Ilha",
        "03-10-2024 02:40",
    ),
    ride(
        "03-10-2024 02:30",
        "4.0",
        origin=None,
        destination="Só Chegada",
        end="03-10-2024 02:30",
    ),
    ride(
        "03-10-2024 02:30",
        "4",
        origin="\uffe5 Vila",
        destination="😀 Vila",
        end="03-10-2024 02:10",
    ),
    ride("03-10-2024 12:00", "99999999999999999999"),
    ride("03-26-2024 08:00", "-0.005"),
    ride("03-26-2024 09:00", "NaN", "Pessoal"),
    ride("03-27-2024 08:00", ".5"),
    ride("03-27-2024 09:00", "0", purpose=None),
    ride("03-27-2024 10:00", "2.0000005", "Pessoal", "Lazer", TOWER, PORT),
    ride("01-01-1970 00:00", ""),
    ride("02-30-2024 10:00"),
    ride("2024/03/01 10:00"),
    ride("d'%=:sem data"),
    ride(""),
    ride(None),
    ride("03-28-2024 08:00", None),
    ride("03-28-2024 08:00", category=None),
    (None,) * 7,
]

BATCHES = [
    *[(1, *row) for row in UNCHANGED_DAY],
    (1, *ride("12-31-2023 22:00", "10", end="12-31-2023 22:30")),
    (1, *ride("03-27-2024 08:00", "0.6")),
    (1, *ride("03-27-2024 09:00", "0", purpose=None)),
    (1, *ride("04-01-2024 08:00", "8", "Pessoal")),
    (3, *ride("03-26-2024 08:00", category=None)),
    *[(7, *ride("12-31-2023 21:00", "11", "Pessoal"))] * 2,
    (7, *ride("03-27-2024 11:00", "2", "Frota d'apoio")),
    (7, *ride("")),
]

WIDE_EXPORT = [
    ("03-27-2024 08:00", "NEGOCIO", "Reunião", "6", TOWER, PARK, "21.50", "Pix"),
    ("04-02-2024 08", "Pessoal", None, "1,5", None, PORT, None, "CARTÃO"),
    ("03-26-2024 08:00", None, None, "2", TOWER, PARK, "9.00", None),
]


def message(message_id, ride_id, sent_at, *ride_args, **ride_kwargs) -> tuple:
    """Build a feed message tuple, forwarding the remaining arguments to ``ride``."""
    return (
        message_id,
        ride_id,
        datetime.fromisoformat(sent_at),
        *ride(*ride_args, **ride_kwargs),
    )


FEED = [
    message(10, 1, "2024-03-10 02:45:00", "03-10-2024 02:30"),
    message(20, 2, "2024-03-25 09:00:00", "03-24-2024 08:00", "40"),
    message(31, 3, "2024-03-26 10:00:00", "03-25-2024 09:10", None),
    message(40, 4, "2024-03-26 09:00:00.900", "03-25-2024 09", "2", "Pessoal"),
    message(70, 7, "2024-03-25 23:59:59.500", "03-26-2024 00:00", "1,5", origin=None),
    message(10, 1, "2024-03-10 02:45:00", "03-10-2024 02:30"),
    message(21, 2, "2024-03-26 09:30:00", "03-25-2024 09:29", "4"),
    message(51, 5, "2024-03-26 09:00:01", "03-25-2024 09:00", "7"),
    message(60, None, "2024-03-25 09:30:00", "03-25-2024 09:00"),
    message(80, 8, "2024-03-25 09:40:00", "sem data", "abc"),
    message(40, 4, "2024-03-26 09:00:00.900", "03-25-2024 09", "2", "Pessoal"),
    message(30, 3, "2024-03-25 09:20:00", "03-25-2024 09:10"),
    message(50, 5, "2024-03-26 09:00:01", "03-25-2024 09:05", "70"),
    message(71, 7, "2024-03-26 10:00:00", None),
    message(10, 1, "2024-03-10 02:45:00", "03-10-2024 02:30"),
]

FULL_HEADER = (
    "DATA_INICIO;DATA_FIM;CATEGORIA;LOCAL_INICIO;LOCAL_FIM;PROPOSITO;DISTANCIA"
)

CSV_FILES = {
    1: [
        "",
        FULL_HEADER,
        '01-02-2024 08:00;01-02-2024 08:20;Negocio;"Torre; fundos"; Parque ;Reunião;5',
        "   ",
        "01-02-2024 09:00;;Pessoal;Vila",
        "01-03-2024 09:00;;Pessoal;Vila;Parque;;48;surplus;",
        FULL_HEADER,
        ";;;;;;",
        '#1;null;NULL;"C:\\";\\N;"";1,5',
    ],
    2: [
        '"Categoria";"Proposito";"Data_Inicio";"Distancia"',
        '"PESSOAL";"";"01-02-2024 10";"9"',
    ],
    3: [
        "distancia;App.Canal `x`;data_inicio;local_fim;LOCAL_FIM;categoria;proposito;",
        "100;app;01-02-2024 11:00;a;b;Negocio;Coleta;",
    ],
    4: [
        "DATA_INICIO;CATEGORIA;PROPOSITO;DISTÂNCIA",
        "01-04-2024 08:00;Negocio;Reunião;5",
        "short",
    ],
    5: [
        "data_inicio,categoria,proposito,distancia",
        "01-04-2024 08:00,Negocio,Reunião,5",
    ],
    6: [
        "data_inicio;categoria;CATEGORIA;proposito;distancia",
        "01-04-2024 08:00;Negocio;Pessoal;;5",
    ],
    7: [FULL_HEADER],
    8: ["", "  "],
}

CSV_LINES = [
    (file_id, line_no, text)
    for file_id, lines in CSV_FILES.items()
    for line_no, text in enumerate(lines, start=1)
]


def write_parquet_rows(path: Path, rows, fields) -> None:
    """Write tuples to a single Parquet file."""
    schema = pa.schema(fields)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_csv_file(path: Path, lines, line_terminator: str = "\n") -> str:
    """Write lines to a single text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_terminator for line in lines).encode())
    return str(path)


def write_datasets(data_dir: Path, empty: bool = False) -> str:
    """Write all five datasets to ``data_dir`` and return its path."""
    contents = {
        datasets.EXPORT: (EXPORT, RIDE_FIELDS),
        datasets.BATCHES: (BATCHES[::-1], BATCH_FIELDS),
        datasets.WIDE_EXPORT: (WIDE_EXPORT, WIDE_FIELDS),
        datasets.FEED: (FEED, FEED_FIELDS),
        datasets.CSV_LINES: (CSV_LINES[::-1], LINE_FIELDS),
    }
    for name, (rows, fields) in contents.items():
        write_parquet_rows(
            Path(datasets.dataset_location(str(data_dir), name)),
            [] if empty else rows,
            fields,
        )
    return str(data_dir)
