"""Read the World Port Index and parse it into typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesselflow.functions.numbers import finite_or_null, try_parse_double
from vesselflow.functions.rules import has_valid_coordinates

# Column headers in the published World Port Index file.
CSV_HEADERS = {
    "port_number": "World Port Index Number",
    "port_name": "Main Port Name",
    "country": "Country Code",
    "latitude": "Latitude",
    "longitude": "Longitude",
}


def read_port_index_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the published port index CSV file with all columns as strings."""
    raw_df = spark.read.options(header=True, multiLine=True, escape='"').csv(path)
    return raw_df.select(
        *(F.col(f"`{header}`").alias(name) for name, header in CSV_HEADERS.items())
    )


def parse_ports(port_index: DataFrame) -> DataFrame:
    """Parse rows for the ports table, keeping those with coordinates and a port number that fits an int."""
    port_number = F.col("port_number").try_cast("int")
    return (
        _parse_numeric_columns(port_index)
        .withColumn("port_number", port_number)
        .dropna(subset="port_number")
    )


def port_sites(port_index: DataFrame) -> DataFrame:
    """Parse the raw port index and return its valid rows as (port, port_lat, port_lon)."""
    return get_port_sites(_parse_numeric_columns(port_index))


def get_port_sites(ports: DataFrame) -> DataFrame:
    """Return the parsed ports that have valid coordinates as (port, port_lat, port_lon).

    A port is identified by name and country, and may have several sites. Combining both in a struct
    key makes joins null-safe and sorts ports by name, then country, nulls first.
    """
    return ports.filter(has_valid_coordinates("latitude", "longitude")).select(
        F.struct("port_name", "country").alias("port"),
        F.col("latitude").alias("port_lat"),
        F.col("longitude").alias("port_lon"),
    )


def _parse_numeric_columns(port_index: DataFrame) -> DataFrame:
    numeric_cols = ["port_number", "latitude", "longitude"]
    df = port_index.select(*CSV_HEADERS).withColumns(
        {name: finite_or_null(try_parse_double(name)) for name in numeric_cols}
    )
    return df.dropna(subset=numeric_cols)
