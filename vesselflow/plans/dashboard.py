"""Operations dashboard datasets, built from the published products for one day or all days."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vesselflow.functions import grid
from vesselflow.functions.grid import CELL_COLUMNS
from vesselflow.functions.numbers import sum_or_zero
from vesselflow.models.features import SPEED_COLUMNS
from vesselflow.operators.ranking import top_k_per_group, with_rank
from vesselflow.operators.skew import broadcast_if_small
from vesselflow.operators.totals import union_by_name
from vesselflow.plans.scoring import EVALUATED
from vesselflow.storage.definitions import (
    HEX_PRESENCE,
    HEX_TRAFFIC,
    PORT_PRESENCE,
    SPEED_SCORES,
    TRAFFIC,
    TRAJECTORIES,
)
from vesselflow.storage.lake import Lake
from vesselflow.storage.table import TableSpec

MAP_CELLS = 3000
RANKED_PORTS = 12

_PORT_KEY = ("port_name", "country")


class Dashboard:
    """Dashboard queries. If ``day`` is set, only its partitions are read and rows are sorted for display."""

    traffic, presence = TRAFFIC, PORT_PRESENCE

    def __init__(self, lake: Lake, day: date | None = None):
        self.lake = lake
        self.day = day

    def kpis(self) -> DataFrame:
        """Count positions, vessels, evaluated vessels and alerts; return zeros if the selected day has no data."""
        positions = self._read(self.traffic).select("event_day", "n_positions")
        vessels = self._read(TRAJECTORIES).select(
            "event_day", F.lit(1).alias("n_vessels")
        )
        scores = self._read(SPEED_SCORES).select(
            "event_day", "eval_state", "is_anomaly"
        )
        kpi_inputs = union_by_name(positions, vessels, scores)
        aggregations = [
            sum_or_zero("n_positions").alias("n_positions"),
            sum_or_zero("n_vessels").alias("n_vessels"),
            F.count_if(F.col("eval_state") == EVALUATED).alias("n_evaluated"),
            F.count_if("is_anomaly").alias("n_alerts"),
        ]
        if self.day:
            return kpi_inputs.agg(F.lit(self.day).alias("event_day"), *aggregations)
        return kpi_inputs.groupBy("event_day").agg(*aggregations)

    def intensity_map(self, k: int = MAP_CELLS) -> DataFrame:
        """Return each day's top ``k`` cells by position count, with their centres."""
        cells = (
            self._read(TRAFFIC)
            .groupBy("event_day", *CELL_COLUMNS)
            .agg(F.sum("n_positions").alias("n_positions"))
        )
        top_cells = self._busiest(cells, CELL_COLUMNS, k).withColumns(
            grid.cell_centre()
        )
        return top_cells.select(
            "event_day", *CELL_COLUMNS, "centre_lat", "centre_lon", "n_positions"
        )

    def port_ranking(self, k: int = RANKED_PORTS) -> DataFrame:
        """Return each day's top ``k`` ports by vessel count, with chart labels."""
        return self._displayed(
            self._ranked_ports(k).filter(F.col("port_rank") <= k), "port_rank"
        )

    def port_page(self) -> DataFrame:
        """Enrich ``vessels_in_port`` with each port's vessel count, rank and label (top ports only)."""
        ports = self._ranked_ports(RANKED_PORTS).withColumnRenamed(
            "n_vessels", "port_vessels"
        )
        port_key = F.struct(*_PORT_KEY)
        port_lookup = broadcast_if_small(
            ports.withColumn("port", port_key).drop(*_PORT_KEY)
        )
        page = (
            self.vessels_in_port()
            .withColumn("port", port_key)
            .join(port_lookup, ["event_day", "port"])
        )
        vessel_columns = ["mmsi", "n_positions", "first_time", "last_time"]
        return self._displayed(page, "list_rank").select(
            "event_day",
            "list_rank",
            *_PORT_KEY,
            *vessel_columns,
            "port_vessels",
            "port_rank",
            "display_label",
        )

    def vessels_in_port(self) -> DataFrame:
        """Return all vessels seen near ports, ranked by descending position count."""
        order_by = [F.desc("n_positions"), "port_name", "mmsi", "country"]
        ranked = with_rank(self._read(self.presence), ["event_day"], order_by)
        return self._displayed(ranked, "rank").select(
            "event_day",
            F.col("rank").cast("int").alias("list_rank"),
            *_PORT_KEY,
            "mmsi",
            "first_time",
            "last_time",
            "n_positions",
        )

    def alerts(self) -> DataFrame:
        """Return speed alerts ranked by descending anomaly score, with values rounded for display."""
        anomalies = self._read(SPEED_SCORES).filter("is_anomaly")
        ranked = with_rank(anomalies, ["event_day"], [F.desc("score"), "mmsi"])
        return self._displayed(ranked, "rank").select(
            "event_day",
            "mmsi",
            F.col("rank").cast("int").alias("alert_rank"),
            *(F.round(name, 2).alias(name) for name in SPEED_COLUMNS),
            F.round("score", 5).alias("score"),
            "model_version",
        )

    def _busiest(self, cells: DataFrame, cell_key: Sequence[str], k: int) -> DataFrame:
        top_cells = top_k_per_group(
            cells,
            ["event_day"],
            [F.desc("n_positions"), *cell_key],
            k,
            cell_key,
            "cell_rank",
        )
        return self._displayed(top_cells, "cell_rank")

    def _ranked_ports(self, n_labelled: int) -> DataFrame:
        """Rank all visited ports per day. Each window partition is bounded by the port catalogue size."""
        # Presence holds one row per vessel and port, so counting rows counts distinct vessels.
        counts = (
            self._read(self.presence)
            .groupBy("event_day", *_PORT_KEY)
            .agg(F.count("*").alias("n_vessels"))
        )
        rank = F.row_number().over(
            Window.partitionBy("event_day").orderBy(F.desc("n_vessels"), *_PORT_KEY)
        )
        separator = F.lit(" · ")
        label = F.concat(
            F.format_string("%02d", "port_rank"),
            separator,
            "port_name",
            separator,
            "country",
        )
        display_label = F.when(F.col("port_rank") <= n_labelled, label).alias(
            "display_label"
        )
        return counts.withColumn("port_rank", rank).select(
            "event_day", "port_rank", *_PORT_KEY, display_label, "n_vessels"
        )

    def _read(self, product: TableSpec) -> DataFrame:
        return self.lake[product].read([self.day] if self.day else None)

    def _displayed(self, df: DataFrame, rank_column: str) -> DataFrame:
        return df.orderBy(rank_column) if self.day else df


class HexDashboard(Dashboard):
    """Dashboard queries backed by the H3 grid products."""

    traffic, presence = HEX_TRAFFIC, HEX_PRESENCE

    def intensity_map(self, k: int = MAP_CELLS) -> DataFrame:
        centre_aggs = [F.min(name).alias(name) for name in ("centre_lat", "centre_lon")]
        by_cell = self._read(HEX_TRAFFIC).groupBy("event_day", "h3_cell")
        top_cells = self._busiest(
            by_cell.agg(*centre_aggs, F.sum("n_positions").alias("n_positions")),
            ["h3_cell"],
            k,
        )
        return top_cells.select(
            "event_day",
            "cell_rank",
            "h3_cell",
            "centre_lat",
            "centre_lon",
            "n_positions",
        )
