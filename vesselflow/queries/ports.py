"""Port neighbourhoods, port calls and vessel movements between ports."""

from pyspark.sql import DataFrame, SparkSession

from vesselflow.operators import ports
from vesselflow.sources.recording import Recording


def port_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones in each port's neighbourhood and where neighbourhoods overlap."""
    return ports.neighbourhoods(Recording(spark, data_dir).port_sites)


def port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's port calls with their dwell times."""
    recording = Recording(spark, data_dir)
    calls = ports.detect_port_calls(recording.positions(), recording.port_sites)
    return calls.select(
        "mmsi", "port.*", "first_time", "last_time", "n_positions", "dwell_hours"
    )


def port_dwell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the call count and typical dwell time per port."""
    recording = Recording(spark, data_dir)
    return ports.dwell_summary(
        ports.detect_port_calls(recording.positions(), recording.port_sites)
    )


def port_to_port_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate port-to-port movements, with their mean transit time."""
    recording = Recording(spark, data_dir)
    return ports.flows(recording.positions(), recording.port_sites)


def port_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ports with overlapping neighbourhoods into complexes and count distinct vessels in each."""
    recording = Recording(spark, data_dir)
    return ports.vessels_per_complex(recording.positions(), recording.port_sites)
