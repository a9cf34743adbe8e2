"""Quality gate that splits raw messages into accepted and quarantined rows and records metrics."""

from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql import functions as F

from vesselflow.functions import rules
from vesselflow.functions.clock import (
    SECONDS_PER_DAY,
    collect_with_day_numbers,
    utc_day,
)
from vesselflow.functions.numbers import sum_if
from vesselflow.operators.positions import (
    DEDUP_ORDER,
    DEDUP_KEY,
    deduplicate,
    rejected_messages,
    valid_messages,
)
from vesselflow.operators.skew import repartition_by_group_size, is_hot_key
from vesselflow.operators.totals import union_by_name
from vesselflow.schemas import RECEIVED_MESSAGE
from vesselflow.session import bulk_write_settings, run_concurrently
from vesselflow.storage.definitions import (
    ACCEPTED,
    GATE_LEDGER,
    METRICS,
    QUARANTINE,
    RAW,
)
from vesselflow.storage.lake import Lake
from vesselflow.storage.table import as_partitioned
from vesselflow.streaming.runner import process_available_batches

STAGE = "silver"

# This many of a run's largest days get dedicated tasks. Outlier days from bad timestamps share those tasks.
MAX_LISTED_DAYS = 400

# Break ties on all remaining columns so that deduplication is deterministic on replay.
_TIE_BREAKERS = tuple(
    name for name in RECEIVED_MESSAGE.names if name not in (*DEDUP_ORDER, *DEDUP_KEY)
)
SURVIVOR_ORDER = (*DEDUP_ORDER, *_TIE_BREAKERS)

_FILE_PATH_COLUMN = "_metadata.file_path"


class QualityGate:
    """Validate and deduplicate raw messages, writing to four tables with no cross-table transaction.

    Each write overwrites the partitions for its run number, so replaying a run that failed between
    writes produces the same result as an uninterrupted run.
    """

    def __init__(self, lake: Lake, job_day: date | None = None):
        self.lake = lake
        self.job_day = job_day

    def run(self, raw_df: DataFrame | None = None) -> None:
        """Process rows added to the ``raw_df`` stream since the last run. Defaults to the lake's raw table."""
        with bulk_write_settings(self.lake.spark):
            if raw_df is None:
                files_df = (
                    self.lake[RAW].read_stream(as_files=True).select(_FILE_PATH_COLUMN)
                )
                process_available_batches(
                    self.lake, "quality_gate", files_df, self._admit_files
                )
            else:
                process_available_batches(self.lake, "quality_gate", raw_df, self.admit)

    def admit(self, messages: DataFrame, run_no: int) -> None:
        """Validate and write raw messages. The input must consist of complete ingestion batches."""
        ledger_df, _ = run_concurrently(
            self.lake.spark,
            lambda: self._accept(messages, run_no),
            lambda: self.quarantine(messages, run_no),
        )
        self.record(ledger_df, run_no)

    def quarantine(self, messages: DataFrame, run_no: int) -> None:
        """Write rows that fail validation to the quarantine table with their rejection reasons."""
        self.lake[QUARANTINE].write_run(rejected_messages(messages), run_no)

    def record(self, ledger_df: DataFrame, run_no: int) -> None:
        """Write the run's metrics and ledger. The ledger goes last, as it marks the rows ready to publish."""
        metrics_df = ledger_df.groupBy("batch_no").agg(
            F.lit(STAGE).alias("stage"),
            F.coalesce(F.lit(self.job_day), F.date_sub(F.max("landed_on"), 1)).alias(
                "job_day"
            ),
            F.current_timestamp().alias("run_at"),
            F.sum("rows_in").alias("rows_in"),
            F.sum("valid_keys").alias("valid_keys"),
            F.sum(F.col("rows_in") - F.col("valid_rows")).alias("rows_quarantined"),
            F.sum("keys_inserted").alias("keys_inserted"),
        )
        self.lake[METRICS].write_run(metrics_df.to(METRICS.schema), run_no)
        self.lake[GATE_LEDGER].write_run(ledger_df, run_no)

    def _admit_files(self, files_df: DataFrame, run_no: int) -> None:
        """Process the raw table files listed in a micro-batch.

        Reading from the table allows column pruning, whereas each micro-batch scan decodes every column.
        """
        paths = [path for (path,) in files_df.collect()]
        self.admit(
            self.lake[RAW].read().filter(F.col(_FILE_PATH_COLUMN).isin(paths)), run_no
        )

    def _accept(self, messages: DataFrame, run_no: int) -> DataFrame:
        """Insert the new positions and return the ledger rows, one per batch and event day."""
        batch_counts = collect_with_day_numbers(_compute_batch_counts(messages))
        key_counts = (
            self._insert(messages, batch_counts, run_no)
            if any(row.valid_rows for row in batch_counts)
            else Counter()
        )

        def get_key_metrics(row: Row) -> dict:
            n_inserted, n_duplicates = (
                key_counts[row.batch_no, row.event_day, is_new]
                for is_new in (True, False)
            )
            return {
                "valid_keys": n_inserted + n_duplicates,
                "keys_inserted": n_inserted,
            }

        return self.lake[GATE_LEDGER].entries(
            row.asDict() | get_key_metrics(row) for row in batch_counts
        )

    def _insert(
        self, messages: DataFrame, batch_counts: list[Row], run_no: int
    ) -> Counter[tuple[int, int, bool]]:
        """Insert keys not written by an earlier run, touching only the days in ``messages``.

        A single shuffle co-locates each key's duplicates with its existing row and determines the
        output file layout. Returns key counts by (batch, day, is_new), observed during the write.
        """
        accepted_table = self.lake[ACCEPTED]
        rows_per_day = Counter()
        for row in batch_counts:
            rows_per_day[row.event_day] += row.valid_rows
        # Exclude this run's own rows; otherwise a replay would treat them as duplicates and erase them.
        existing_keys_df = (
            accepted_table.read(+rows_per_day)
            .filter(F.col("run_no") < run_no)
            .select("event_day", *DEDUP_KEY)
        )
        rows_per_day += dict(
            collect_with_day_numbers(existing_keys_df.groupBy("event_day").count())
        )

        valid_df = valid_messages(messages)
        is_hot_mmsi = F.col("mmsi").isin(
            [mmsi for row in batch_counts for mmsi in row.flooding]
        )
        deduped_hot_df = deduplicate(
            valid_df.filter(is_hot_mmsi), SURVIVOR_ORDER, (*DEDUP_KEY, "batch_no")
        )
        combined_df = union_by_name(
            valid_df.filter(~is_hot_mmsi), deduped_hot_df, existing_keys_df
        )
        partitioned_df = repartition_by_group_size(
            combined_df,
            F.unix_date("event_day"),
            dict(rows_per_day.most_common(MAX_LISTED_DAYS)),
            F.xxhash64("mmsi"),
        )

        # Existing keys have a null batch_no here, so they sort before their incoming duplicates.
        sort_order = [
            F.asc_nulls_first("batch_no"),
            *map(F.asc_nulls_last, SURVIVOR_ORDER[1:]),
        ]
        dedup_window = Window.partitionBy(
            "sort_key", "event_day", "mmsi", "event_time", "task"
        ).orderBy(*sort_order)
        dedup_columns = {
            "is_new": F.row_number().over(dedup_window) == 1,
            "prior_batch": F.lag("batch_no").over(dedup_window),
        }
        flagged_df = partitioned_df.withColumn("sort_key", _sort_key()).withColumns(
            dedup_columns
        )
        first_per_batch_df = flagged_df.filter("NOT batch_no <=> prior_batch")

        # The approx_top_k sketch is sized to hold every possible label, so its counts are exact.
        batches = sorted({row.batch_no for row in batch_counts} - {None})
        n_labels = 2 * len(batch_counts)
        batch_index = (
            F.array_position(F.lit(batches).cast("array<long>"), F.col("batch_no")) - 1
        )
        label = (
            F.unix_date("event_day").cast("long") * len(batches) + batch_index
        ) * 2 + F.col("is_new").cast("int")
        observation = Observation()
        counts_expr = F.expr(f"approx_top_k(label, {n_labels}, {2 * n_labels}) AS keys")
        observed_df = first_per_batch_df.withColumn("label", label).observe(
            observation, counts_expr
        )
        accepted_table.write_run(observed_df.filter("is_new"), run_no, as_partitioned)

        def decode_label(label: int) -> tuple[int, int, bool]:
            day, batch_index = divmod(label // 2, len(batches))
            return batches[batch_index], day, bool(label % 2)

        return Counter(
            {decode_label(label): n_keys for label, n_keys in observation.get["keys"]}
        )


def _sort_key() -> Column:
    """Encode the MMSI and second of the day as a single numeric sort key.

    Spark compares full rows only when the first sort column ties, which is rare for this key within a day.
    """
    second_of_day = F.pmod(F.unix_seconds("event_time"), F.lit(SECONDS_PER_DAY))
    return F.col("mmsi").try_cast("int").cast("long") * SECONDS_PER_DAY + second_of_day


def _compute_batch_counts(messages: DataFrame) -> DataFrame:
    """Count total and valid rows and list hot MMSIs per batch and event day. Only aggregates are shuffled."""
    valid_mmsi = F.when(rules.is_valid(), F.col("mmsi")).alias("mmsi")
    mmsi_counts_df = messages.groupBy(
        "batch_no", utc_day().alias("event_day"), valid_mmsi
    ).agg(F.count("*").alias("n"), F.max("landed_at").alias("landed_at"))
    return mmsi_counts_df.groupBy("batch_no", "event_day").agg(
        F.sum("n").alias("rows_in"),
        sum_if(F.col("mmsi").isNotNull(), "n").alias("valid_rows"),
        F.collect_list(F.when(is_hot_key("n"), F.col("mmsi"))).alias("flooding"),
        utc_day(F.max("landed_at")).alias("landed_on"),
    )


def get_batch_metrics(lake: Lake) -> DataFrame:
    """Return quality gate metrics per batch, including the number of duplicates dropped within each batch."""
    return (
        lake[METRICS]
        .read()
        .filter(F.col("stage") == STAGE)
        .withColumn(
            "surplus_copies",
            F.col("rows_in") - F.col("valid_keys") - F.col("rows_quarantined"),
        )
        .select(
            "batch_no",
            "rows_in",
            "valid_keys",
            "rows_quarantined",
            "surplus_copies",
            "keys_inserted",
        )
    )
