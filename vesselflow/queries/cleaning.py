"""Queries that run the quality gate and report on the quality of incoming data."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from vesselflow.operators import profile, quality
from vesselflow.operators.positions import clean_leniently, valid_messages
from vesselflow.plans.audit import gate_output_counts
from vesselflow.queries.replays import stream_messages
from vesselflow.schemas import MESSAGE, RECEIVED_MESSAGE
from vesselflow.sources.recording import Recording
from vesselflow.sources.replay import replay_as_stream
from vesselflow.storage.definitions import ACCEPTED, QUARANTINE
from vesselflow.storage.lake import Lake
from vesselflow.streaming.gate import QualityGate, get_batch_metrics
from vesselflow.streaming.runner import process_available_batches


def _run_quality_gate(spark: SparkSession, data_dir: str) -> Lake:
    return stream_messages(
        Recording(spark, data_dir),
        lambda lake, raw_stream: QualityGate(lake).run(raw_stream),
    )


def silver_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted table, deduplicated to the first valid message per vessel and timestamp."""
    accepted = _run_quality_gate(spark, data_dir)[ACCEPTED].read()
    return accepted.select(*MESSAGE.names, "source_file", "batch_no", "event_day")


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table: every rejected message, unchanged, with all rejection reasons."""

    def quarantine_invalid_messages(lake: Lake, raw_stream: DataFrame) -> None:
        process_available_batches(
            lake, QUARANTINE.name, raw_stream, QualityGate(lake).quarantine
        )

    lake = stream_messages(Recording(spark, data_dir), quarantine_invalid_messages)
    return lake[QUARANTINE].read().select(*RECEIVED_MESSAGE.names, "reasons")


def silver_batch_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input rows, valid keys, quarantined rows, duplicates and inserted keys per batch."""
    return get_batch_metrics(_run_quality_gate(spark, data_dir))


class _InterruptedQualityGate(QualityGate):
    """Quality gate that injects a failure after writing its rows but before recording metrics."""

    STOP = "recovery drill: stopped before the metrics"

    def record(self, batch_metrics: DataFrame, run_no: int) -> None:
        raise InterruptedError(self.STOP)

    def stops_on(self, raw_stream: DataFrame) -> bool:
        """Run the gate and return whether the injected failure occurred. Other failures propagate."""
        try:
            self.run(raw_stream)
        except StreamingQueryException as exc:
            if self.STOP not in str(exc):
                raise
            return True
        return False


def silver_restart_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check crash recovery: interrupt the gate between writes, restart it and count the stored rows."""
    recording = Recording(spark, data_dir)
    lake = Lake.scratch(spark)
    streams = replay_as_stream(recording)
    QualityGate(lake).run(next(streams))
    raw_stream = next(streams)
    if (
        not _InterruptedQualityGate(lake).stops_on(raw_stream)
        and not recording.messages.isEmpty()
    ):
        raise RuntimeError("the recovery drill never reached its planned stop")
    # The first restart replays the interrupted batch; the second is a no-op.
    QualityGate(lake).run(raw_stream)
    QualityGate(lake).run(raw_stream)
    return gate_output_counts(lake)


def rejection_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures per source file and rule to identify bad input files."""
    return quality.rejection_causes(Recording(spark, data_dir).messages)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival lag in days and cumulative completeness for each event day."""
    return profile.arrival_profile(valid_messages(Recording(spark, data_dir).messages))


def sentinel_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages in the study area, nulling "not available" sentinels instead of rejecting rows."""
    return clean_leniently(Recording(spark, data_dir).messages)
