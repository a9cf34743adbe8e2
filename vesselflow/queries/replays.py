"""Shared query helpers for replaying a recording into a scratch lake."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from vesselflow.operators.positions import DEDUP_ORDER, DEDUP_KEY
from vesselflow.plans import publishing, scoring
from vesselflow.plans.publishing import TRAJECTORY_PRODUCT, Products
from vesselflow.session import materialize
from vesselflow.sources.recording import Recording
from vesselflow.sources.replay import (
    backlog_and_newest,
    replay_as_stream,
    is_backlog,
    land_csv_batches,
)
from vesselflow.storage.definitions import TRAJECTORIES
from vesselflow.storage.lake import Lake


def stream_messages(
    recording: Recording, job: Callable[[Lake, DataFrame], None]
) -> Lake:
    """Run a streaming job on the message backlog, then resume it for the latest batch."""
    lake = Lake.scratch(recording.spark)
    for messages in replay_as_stream(recording):
        job(lake, messages)
    return lake


def stream_csv_files(
    recording: Recording,
    job: Callable[[Lake], None],
    split_batches: Callable[[DataFrame], Iterable[DataFrame]] = backlog_and_newest,
) -> Lake:
    """Land the CSV files in the groups given by ``split_batches``, running a streaming job after each."""
    lake = Lake.scratch(recording.spark)
    for lines in split_batches(recording.csv_lines):
        land_csv_batches(lines, lake.landing)
        job(lake)
    return lake


def get_positions_before_and_after_latest_batch(
    recording: Recording,
) -> tuple[DataFrame, DataFrame]:
    """Return the positions available for publishing before and after the latest batch."""
    positions = materialize(
        recording.positions().select(*DEDUP_KEY, *DEDUP_ORDER, "event_day")
    )
    return positions.filter(is_backlog(recording.messages)), positions


def published(recording: Recording, products: Products) -> Lake:
    """Return a scratch lake with ``products`` published for all days of the recording."""
    lake = Lake.scratch(recording.spark)
    publishing.publish_history(lake, recording.positions(), products)
    return lake


def publish_and_read_product(recording: Recording, product: Products) -> DataFrame:
    """Publish a single product for all days and read it back in its declared column order."""
    (spec,) = product
    return (
        published(recording, product)[spec]
        .read()
        .select(*(field.name for field in spec.columns))
    )


def scored(recording: Recording, products: Products = TRAJECTORY_PRODUCT) -> Lake:
    """Return a scratch lake with ``products`` published and speed anomaly scores for every day."""
    lake = published(recording, products)
    scoring.score_days(lake, lake[TRAJECTORIES].days())
    return lake
