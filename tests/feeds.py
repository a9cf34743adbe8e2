"""Builders for small test feeds. All vessels, ports and messages are synthetic."""

import io
import math
import random
import uuid
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from vesselflow.schemas import RECEIVED_MESSAGE
from vesselflow.session import create_local_df
from vesselflow.sources.port_index import CSV_HEADERS, port_sites
from vesselflow.sources.replay import to_raw_messages
from vesselflow.storage.table import build_file_stream_reader

NAN, INF = math.nan, math.inf
ALPHA = "111111111"
BRAVO = "022222222"
CHARLIE = "333333333"

# Port number, name, country, latitude and longitude, in the catalogue's raw format.
PORT_ROWS = [
    ("1.0", "Aldmouth", "Norland", "40.0", "-70.0"),
    ("1.0", "Aldmouth", "Norland", "40.0", "-70.0"),
    ("2", "Aldmouth", "Norland", " 40.03 ", "-70.0"),
    ("3.0", "aldmouth ", None, "40.06", "-70.03"),
    ("4.0", None, "Norland", "40.1", "-70.06"),
    ("5.0", "Île Brève", "Sudland", "40.01", "-69.85"),
    ("6.0", "Dateline East", "Sudland", "52.0", "180"),
    ("7.0", "Dateline West", "Sudland", "52.01", "179.97"),
    ("8.0", "Polar Quay", "Sudland", "89.99", "10"),
    ("9.0", "Off The Globe", "Sudland", "95", "10"),
    ("n/a", "No Number", "Sudland", "40.0", "-70.0"),
    ("10.0", "No Place", "Sudland", "NaN", ""),
    ("1e12", "Huge Number", "Sudland", "-33", "18"),
]

_FAULTS = {
    "mmsi": [
        None,
        "",
        "000000000",
        "00",
        "12345678",
        "1234567890",
        " 11111111",
        "111111111\n",
        "１" * 9,
    ],
    "event_time": [None],
    "lat": [None, NAN, INF, 91.0, -90.0, 90.0, 0.0, -0.0],
    "lon": [None, NAN, -INF, 181.0, -180.0, 180.0, 0.0],
    "sog": [None, NAN, -0.1, 60.0, 60.1, 102.3],
    "cog": [None, NAN, -1.0, 360.0, 359.9],
    "heading": [None, NAN, -1.0, 359.5, 511.0],
    "vessel_name": [None, "", "tern ", 'THE "TERN", II', "TÄRNA"],
    "vessel_type": [None, -1, 0, 37, 98, 100],
    "nav_status": [None, 15],
    "length_m": [None, NAN, INF, 0.0, -3.0, 31.0],
    "width_m": [None, NAN, 0.0, 9.0],
    "draft_m": [NAN, INF, 0.0, -1.0, 3.5, 12.0],
}


def at(day: int, hours: float = 0, seconds: float = 0) -> datetime:
    """Return a UTC timestamp offset from midnight on the given day of June 2023."""
    return datetime(2023, 6, 1, tzinfo=UTC) + timedelta(
        days=day - 1, hours=hours, seconds=seconds
    )


def june_date(day: int) -> date:
    return at(day).date()


def make_message(
    mmsi: str | None = ALPHA,
    event_time: datetime | None = at(1),
    batch_no: int = 1,
    **overrides,
) -> dict:
    """Build a valid message near Aldmouth, then apply ``overrides``. Batch n lands on June n + 1."""
    return {
        **dict.fromkeys(RECEIVED_MESSAGE.names),
        "mmsi": mmsi,
        "event_time": event_time,
        "lat": 40.0,
        "lon": -70.0,
        "sog": 10.0,
        "cog": 90.0,
        "heading": 90.0,
        "vessel_name": "TERN",
        "vessel_type": 31,
        "nav_status": 0,
        "length_m": 30.0,
        "width_m": 8.0,
        "transceiver_class": "A",
        "source_file": f"batch_{batch_no}.csv",
        "batch_no": batch_no,
        "landed_at": at(batch_no + 1, 14),
        **overrides,
    }


def create_messages_df(spark: SparkSession, messages: Iterable[Mapping]) -> DataFrame:
    return create_local_df(spark, messages, RECEIVED_MESSAGE)


def sites(spark: SparkSession) -> DataFrame:
    return port_sites(spark.createDataFrame(port_index()))


def port_index() -> pa.Table:
    return pa.Table.from_pylist([dict(zip(CSV_HEADERS, row)) for row in PORT_ROWS])


def make_edge_case_messages() -> list[dict]:
    """Build valid tracks plus invalid values, conflicts, antipodal points, edge-case timestamps and bulk duplicates."""
    rng = random.Random(7)
    valid_rows = _make_valid_tracks(rng)
    rows = valid_rows + [
        {**row, "lat": 0.0, "lon": 0.0} for row in rng.sample(valid_rows, 3)
    ]
    for name, values in _FAULTS.items():
        rows += [
            {**rng.choice(valid_rows), name: value}
            for value in values
            for _ in range(3)
        ]
    for row in valid_rows[::9]:
        rows.append(
            {**row, "cog": 360.0, "event_time": row["event_time"] - timedelta(hours=1)}
        )
    for row in valid_rows[::40]:
        rows.append(
            make_message(row["mmsi"], row["event_time"], row["batch_no"] + 1, lat=39.0)
        )
    for _ in range(40):
        rows.append(
            make_message(
                CHARLIE, at(9), 9, lat=rng.uniform(-80, 80), lon=rng.uniform(-180, 180)
            )
        )
    rows += [
        make_message(BRAVO, at(9, 2 + sign), 9, lat=10.0 * sign, lon=90.0 * sign)
        for sign in (1, -1)
    ]
    rows += [
        make_message(ALPHA, at(10, 0, seconds), 10, lon=seconds)
        for seconds in (-0.5, -0.25, 0, 0.25, 600)
    ]
    rows.append(
        make_message(ALPHA, datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC), 10)
    )
    rows += rng.sample(rows, 60) + [valid_rows[100]] * 700
    rng.shuffle(rows)
    return rows


def _make_valid_tracks(rng: random.Random) -> list[dict]:
    """Generate tracks near a port, the date line and the pole, including early- and late-arriving rows."""
    regions = [
        (40.04, -70.0, 0.08),
        (40.01, -69.9, 0.1),
        (52.0, 180.0, 0.02),
        (89.98, 10.0, 0.02),
    ]
    rows = []
    for vessel in range(12):
        lat, lon, jitter_deg = regions[vessel % len(regions)]
        event_time = at(7, rng.randrange(48))
        for _ in range(1 if vessel == 5 else 90):
            event_time += timedelta(
                seconds=rng.choice([1, 60, 60, 600, 600, 7200, 7201, 21600, 21601])
            )
            batch_no = (event_time - at(1)).days + 1 + rng.choice([0] * 10 + [-1, 1, 5])
            motion = {
                "lat": lat + rng.uniform(-jitter_deg, jitter_deg),
                "lon": (lon + rng.uniform(-jitter_deg, jitter_deg) + 180) % 360 - 180,
                "sog": rng.randrange(200) / 10,
            }
            rows.append(
                make_message(f"{vessel + 1:09d}", event_time, batch_no, **motion)
            )
    return rows


def write_recording(output_dir: Path, messages: Iterable[Mapping]) -> str:
    """Write the messages and synthetic reference tables as Parquet and return the directory path."""
    requests = [
        (june_date(9), 40.0, -70.0),
        (june_date(9), 39.0, -70.0),
        (None, 40.0, -70.0),
        (june_date(9), NAN, 0.0),
    ]
    vessel_types = [[0, 31, 37], ["none", "tow", "yacht"], ["none", "tug", "leisure"]]
    tables = {
        "ais_messages": _to_arrow_table(messages),
        "port_index": port_index(),
        "vessel_types": pa.table(
            vessel_types, ["type_code", "type_name", "type_group"]
        ),
        "sector_requests": pa.table(
            [range(2 * len(requests)), *zip(*requests * 2)],
            ["request_id", "wanted_day", "lat", "lon"],
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet", write_statistics=False)
    return str(output_dir)


def write_edge_case_recording(output_dir: Path) -> str:
    return write_recording(output_dir, make_edge_case_messages())


def make_csv_line(
    mmsi: str = ALPHA,
    event_time: datetime = at(1),
    lat: float = 40.0,
    sog: float = 10.0,
) -> str:
    return f"{mmsi},{event_time:%Y-%m-%dT%H:%M:%S},{lat},-70.0,{sog},90.0,511,TERN,,,31,0,30,8,3.5,31,A"


def make_zip_archive(members: Mapping[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


class MessageStreamSource:
    """A file-based streaming source of raw messages that tests can append to."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.folder = base_dir / "inbox"
        self.folder.mkdir()
        self.stream = to_raw_messages(
            build_file_stream_reader(spark, RECEIVED_MESSAGE).parquet(str(self.folder))
        )

    def deliver(self, messages: Iterable[Mapping]) -> DataFrame:
        pq.write_table(
            _to_arrow_table(messages), self.folder / f"{uuid.uuid4().hex}.parquet"
        )
        return self.stream


def _to_arrow_table(messages: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(messages), to_arrow_schema(RECEIVED_MESSAGE))
