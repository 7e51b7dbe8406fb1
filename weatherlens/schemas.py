"""Schemas of the observation row, the landing file and the weather payload.

The observation row is the flattened form of one current-weather response: 26
positional fields, in the order the landing CSV files carry them.  Every reader
in the package uses these schemas explicitly; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 observation columns in landing-file order, with their default types.
OBSERVATION_COLUMNS: list[tuple[str, str]] = [
    ("datetime", "timestamp"),
    ("lon", "decimal(9,4)"),
    ("lat", "decimal(9,4)"),
    ("weather_id", "int"),
    ("weather_main", "string"),
    ("description", "string"),
    ("icon", "string"),
    ("base", "string"),
    ("temp", "decimal(10,2)"),
    ("pressure", "decimal(10,2)"),
    ("humidity", "decimal(10,2)"),
    ("temp_min", "decimal(10,2)"),
    ("temp_max", "decimal(10,2)"),
    ("visibility", "decimal(10,2)"),
    ("wind_speed", "decimal(10,2)"),
    ("wind_deg", "decimal(10,2)"),
    ("clouds_all", "decimal(10,2)"),
    ("dt", "bigint"),
    ("sys_type", "int"),
    ("sys_id", "int"),
    ("country", "string"),
    ("sunrise", "bigint"),
    ("sunset", "bigint"),
    ("id", "bigint"),
    ("name", "string"),
    ("cod", "string"),
]

OBSERVATION_NAMES: list[str] = [name for name, _ in OBSERVATION_COLUMNS]

CORRUPT_COLUMN = "corrupt_record"

# Timestamp text of the landing files: millisecond precision with a numeric offset.
LANDING_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"


def observation_columns(compat: bool = False) -> list[tuple[str, str]]:
    """Observation columns with their types.

    ``compat=True`` gives the compatible landing layout: every
    decimal is ``decimal(10,0)`` (values round half-up to whole numbers on
    read) and fields 19 and 20 carry each other's names.
    """
    if not compat:
        return list(OBSERVATION_COLUMNS)
    cols = []
    for name, dtype in OBSERVATION_COLUMNS:
        if dtype.startswith("decimal"):
            dtype = "decimal(10,0)"
        if name == "sys_type":
            name = "sys_id"
        elif name == "sys_id":
            name = "sys_type"
        cols.append((name, dtype))
    return cols


def ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns)


def simple_type(dtype: str) -> T.DataType:
    """Spark type of a simple type name used in this module."""
    if dtype.startswith("decimal"):
        precision, scale = dtype[8:-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return {"timestamp": T.TimestampType(), "int": T.IntegerType(), "bigint": T.LongType(),
            "string": T.StringType(), "date": T.DateType(), "double": T.DoubleType()}[dtype]


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(name, simple_type(dtype), True) for name, dtype in columns])


def observation_schema(compat: bool = False) -> T.StructType:
    return struct(observation_columns(compat))


def landing_schema(compat: bool = False, corrupt: bool = True) -> T.StructType:
    """Schema for reading landing files, optionally with the raw-line column."""
    cols = observation_columns(compat)
    if corrupt:
        cols = cols + [(CORRUPT_COLUMN, "string")]
    return struct(cols)


# Record type of a current-weather response body.  Optional parts (rain, snow,
# gust, sea and ground level) are included so that they can be flattened too.
PAYLOAD_DDL = (
    "coord struct<lon: decimal(9,4), lat: decimal(9,4)>, "
    "weather array<struct<id: int, main: string, description: string, icon: string>>, "
    "base string, "
    "main struct<temp: decimal(10,2), feels_like: decimal(10,2), temp_min: decimal(10,2), "
    "temp_max: decimal(10,2), pressure: decimal(10,2), humidity: decimal(10,2), "
    "sea_level: decimal(10,2), grnd_level: decimal(10,2)>, "
    "visibility decimal(10,2), "
    "wind struct<speed: decimal(10,2), deg: decimal(10,2), gust: decimal(10,2)>, "
    "clouds struct<`all`: decimal(10,2)>, "
    "rain struct<`1h`: decimal(10,2)>, "
    "snow struct<`1h`: decimal(10,2)>, "
    "dt bigint, "
    "sys struct<type: int, id: int, country: string, sunrise: bigint, sunset: bigint>, "
    "timezone int, id bigint, name string, cod string"
)

# Top-level fields of the payload record type, in declaration order.
PAYLOAD_FIELDS = ["coord", "weather", "base", "main", "visibility", "wind", "clouds", "rain", "snow",
                  "dt", "sys", "timezone", "id", "name", "cod"]

# Observation column -> path of its source field in the payload, in landing
# order.  ``datetime`` is not in the payload: it is the fetch time.
FLATTEN_PATHS: list[tuple[str, str]] = [
    ("lon", "coord.lon"),
    ("lat", "coord.lat"),
    ("weather_id", "weather[0].id"),
    ("weather_main", "weather[0].main"),
    ("description", "weather[0].description"),
    ("icon", "weather[0].icon"),
    ("base", "base"),
    ("temp", "main.temp"),
    ("pressure", "main.pressure"),
    ("humidity", "main.humidity"),
    ("temp_min", "main.temp_min"),
    ("temp_max", "main.temp_max"),
    ("visibility", "visibility"),
    ("wind_speed", "wind.speed"),
    ("wind_deg", "wind.deg"),
    ("clouds_all", "clouds.all"),
    ("dt", "dt"),
    ("sys_type", "sys.type"),
    ("sys_id", "sys.id"),
    ("country", "sys.country"),
    ("sunrise", "sys.sunrise"),
    ("sunset", "sys.sunset"),
    ("id", "id"),
    ("name", "name"),
    ("cod", "cod"),
]

RAW_RESPONSE_SCHEMA = struct([("fetch_id", "bigint"), ("query", "string"), ("fetched_at", "timestamp"),
                              ("payload", "string"), ("error", "string")])
