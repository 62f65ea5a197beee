"""Column names, types and codes of the wildfire detection data.

Column names keep the source's Portuguese names; they are the data contract shared by every
layer. Only this module and `brasa.plans` know them; operators take column names as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Missing-value code used by the source for numeric measures.
SENTINEL = -999.0

# The 13 detection columns, in source order, with their types.
DETECTION_FIELDS = [
    ("ano", T.IntegerType()),
    ("mes", T.IntegerType()),
    ("data_hora", T.TimestampNTZType()),
    ("bioma", T.StringType()),
    ("sigla_uf", T.StringType()),
    ("id_municipio", T.IntegerType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("satelite", T.StringType()),
    ("dias_sem_chuva", T.DoubleType()),
    ("precipitacao", T.DoubleType()),
    ("risco_fogo", T.DoubleType()),
    ("potencia_radiativa_fogo", T.DoubleType()),
]
DETECTION_COLUMNS = [name for name, _ in DETECTION_FIELDS]
DETECTION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in DETECTION_FIELDS])

# The row index written by the extract; its header cell is blank and Spark names it _c0.
INDEX_COLUMN = "_c0"

# Bronze rows carry where they came from, the index and the 13 detection columns.
BRONZE_FIELDS = (
    [("file_name", T.StringType()), ("line_no", T.IntegerType()), (INDEX_COLUMN, T.LongType())]
    + DETECTION_FIELDS
)
BRONZE_COLUMNS = [name for name, _ in BRONZE_FIELDS]
BRONZE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in BRONZE_FIELDS])

# The extract file: index then the 13 detection columns.
EXTRACT_FIELDS = [(INDEX_COLUMN, T.LongType())] + DETECTION_FIELDS
EXTRACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXTRACT_FIELDS])

# Measures that use the -999 code for "missing".
MEASURE_COLUMNS = ["dias_sem_chuva", "precipitacao", "risco_fogo", "potencia_radiativa_fogo"]

# Numeric columns profiled by the column profile report.
NUMERIC_COLUMNS = [
    "ano", "mes", "id_municipio", "latitude", "longitude",
    "dias_sem_chuva", "precipitacao", "risco_fogo", "potencia_radiativa_fogo",
]

# Gold: one row per state, biome, month and year.
GOLD_KEYS = ["sigla_uf", "bioma", "mes", "ano"]
GOLD_FIELDS = [
    ("sigla_uf", T.StringType()),
    ("bioma", T.StringType()),
    ("mes", T.IntegerType()),
    ("ano", T.IntegerType()),
    ("total_focos", T.LongType()),
    ("lat_media", T.DoubleType()),
    ("lon_media", T.DoubleType()),
]
GOLD_COLUMNS = [name for name, _ in GOLD_FIELDS]
GOLD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in GOLD_FIELDS])

# Serving returns the first five gold columns.
SERVING_COLUMNS = ["sigla_uf", "bioma", "mes", "ano", "total_focos"]
DEFAULT_LIMIT = 100
MAX_LIMIT = 10_000

# A detection's identity: the same satellite seeing the same place at the same time.
DETECTION_IDENTITY = ["satelite", "data_hora", "latitude", "longitude"]
