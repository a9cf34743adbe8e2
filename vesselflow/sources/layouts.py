"""Map the source's 2025 file layout to the common message schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.functions.clock import utc_day
from vesselflow.schemas import MESSAGE

RENAMED_IN_2025 = {
    "base_date_time": "event_time",
    "latitude": "lat",
    "longitude": "lon",
    "transceiver": "transceiver_class",
}


def from_2025_layout(messages: DataFrame) -> DataFrame:
    """Map columns to the common schema by name, zero-padding the numeric MMSI to nine digits."""
    mmsi_str = F.col("mmsi").cast("string")
    mmsi = F.when(
        F.col("mmsi").between(0, 999_999_999), F.lpad(mmsi_str, 9, "0")
    ).otherwise(mmsi_str)
    renamed_df = messages.withColumnsRenamed(RENAMED_IN_2025).withColumn("mmsi", mmsi)
    return renamed_df.select(
        *(F.col(field.name).cast(field.dataType) for field in MESSAGE)
    )


def union_layouts(messages: DataFrame, messages_2025: DataFrame) -> DataFrame:
    """Union messages in the 2018 and 2025 layouts, adding columns for the layout and UTC day."""
    df_2018 = messages.select(F.lit("2018").alias("layout"), *MESSAGE.names)
    df_2025 = from_2025_layout(messages_2025).withColumn("layout", F.lit("2025"))
    return df_2018.unionByName(df_2025).withColumn("event_day", utc_day())
