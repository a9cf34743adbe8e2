"""Table definitions for the daily job, including the comments used in the data dictionary."""

from pyspark.sql.types import ArrayType, StructType

from vesselflow.schemas import (
    BATCH_NO,
    BINARY,
    BOOLEAN,
    DATE,
    DOUBLE,
    EVENT_DAY,
    INT,
    LONG,
    MESSAGE,
    RECEIVED_MESSAGE,
    STRING,
    TIMESTAMP,
    column,
)
from vesselflow.storage.table import DAY_COLUMN, RUN_COLUMN, TableSpec

MMSI = MESSAGE["mmsi"]
RUN_NO = column(
    RUN_COLUMN, LONG, "Run of the writing stream; a replayed run replaces its own rows."
)
JOB_DAY = column("job_day", DATE, "Day that the job was run for.")
RUN_AT = column("run_at", TIMESTAMP, "When the row was written.")
EVENT_HOUR = column("event_hour", INT, "UTC hour, 0 to 23.")
WINDOW_START = column("window_start", TIMESTAMP, "Start of the time window.")
N_POSITIONS = column("n_positions", LONG, "Accepted positions that the row covers.")
N_VESSELS = column("n_vessels", LONG, "Distinct emitters; not additive across rows.")
FIRST_TIME = column("first_time", TIMESTAMP, "Earliest signal.")
LAST_TIME = column("last_time", TIMESTAMP, "Latest signal.")
PORT_NAME = column("port_name", STRING, "Port name as the catalogue writes it.")
COUNTRY = column("country", STRING, "Country as the catalogue writes it.")
CELL_ROW = column("cell_row", INT, "floor(128 * latitude).")
CELL_COL = column("cell_col", INT, "floor(128 * longitude).")
H3_CELL = column("h3_cell", STRING, "H3 id at resolution 8.")
LAT_DEGREE = column("lat_degree", INT, "floor(latitude).")
LON_DEGREE = column("lon_degree", INT, "floor(longitude).")
MEAN_SOG = column(
    "mean_sog", DOUBLE, "Plain mean of the reported speeds, in knots.", "knots"
)
MODEL_VERSION = column("model_version", STRING, "Version of the speed anomaly model.")
CUTOFF_DAY = column(
    "cutoff_day", DATE, "The model learned from the days before this one."
)
ROWS_IN = column("rows_in", LONG, "Rows that reached the quality gate.")
VALID_KEYS = column(
    "valid_keys", LONG, "Distinct vessel instants among the valid rows."
)
KEYS_INSERTED = column(
    "keys_inserted", LONG, "Valid keys that no earlier batch had brought."
)
READMITTED_ROWS = column(
    "readmitted_rows", LONG, "Positions of the day taken back from the quarantine."
)

RAW_COLUMNS = (
    *RECEIVED_MESSAGE,
    column("ingested_at", TIMESTAMP, "When the row was ingested."),
)

LANDED_FILES = TableSpec(
    "landed_files",
    "Every file seen in the landing folder, and whether it was read or ignored.",
    (
        column("file_name", STRING, "Name of the file."),
        BATCH_NO,
        column(
            "is_new",
            BOOLEAN,
            "False if the name had landed before; such a file is ignored.",
        ),
    ),
)

RAW = TableSpec(
    "raw_messages",
    "Messages exactly as they landed. Append only; each file is read once.",
    RAW_COLUMNS,
    ("batch_no",),
)

ACCEPTED = TableSpec(
    "accepted_positions",
    "One valid message per vessel and instant. Insert only: the first accepted copy stays.",
    (*RAW_COLUMNS, EVENT_DAY, RUN_NO),
    (DAY_COLUMN, RUN_COLUMN),
)

QUARANTINE = TableSpec(
    "quarantine",
    "Rejected messages, unchanged, with every rule that they fail.",
    (
        *RAW_COLUMNS,
        column("reasons", STRING, "Codes of the failed rules, comma separated."),
        RUN_NO,
    ),
    (RUN_COLUMN,),
)

GATE_LEDGER = TableSpec(
    "gate_ledger",
    "What each batch brought for each event day; tells publishing which days changed.",
    (
        BATCH_NO,
        EVENT_DAY,
        ROWS_IN,
        column("valid_rows", LONG, "Rows that passed all rules, repeats included."),
        VALID_KEYS,
        KEYS_INSERTED,
        column("landed_on", DATE, "UTC day on which the last of these rows landed."),
        RUN_NO,
    ),
    (RUN_COLUMN,),
)

READMISSIONS = TableSpec(
    "readmissions",
    "What each pass over the quarantine added to each day; tells publishing to reopen those days.",
    (EVENT_DAY, READMITTED_ROWS, RUN_NO),
    (RUN_COLUMN,),
)

METRICS = TableSpec(
    "metrics",
    "Counts per batch of the ingestion stage (bronze) and of the quality gate (silver).",
    (
        BATCH_NO,
        JOB_DAY,
        RUN_AT,
        column("new_files", LONG, "Files read."),
        column(
            "ignored_files", LONG, "Files ignored because their name had landed before."
        ),
        column("rows_before", LONG, "Rows in the raw table before the batch."),
        column("rows_after", LONG, "Rows in the raw table after the batch."),
        ROWS_IN,
        VALID_KEYS,
        column("rows_quarantined", LONG, "Rows that failed a rule."),
        KEYS_INSERTED,
        column("stage", STRING, "bronze or silver."),
        RUN_NO,
    ),
    ("stage", RUN_COLUMN),
)

PORTS = TableSpec(
    "ports",
    "The world port catalogue, typed.",
    (
        column("port_number", INT, "Number in the catalogue; not unique."),
        PORT_NAME,
        COUNTRY,
        column("latitude", DOUBLE, "Degrees, WGS84."),
        column("longitude", DOUBLE, "Degrees, WGS84."),
    ),
)

TRAJECTORIES = TableSpec(
    "trajectories",
    "One trajectory per day and vessel.",
    (
        EVENT_DAY,
        MMSI,
        N_POSITIONS,
        FIRST_TIME,
        LAST_TIME,
        column("first_lat", DOUBLE, "Latitude of the earliest signal."),
        column("first_lon", DOUBLE, "Longitude of the earliest signal."),
        column("last_lat", DOUBLE, "Latitude of the latest signal."),
        column("last_lon", DOUBLE, "Longitude of the latest signal."),
        column(
            "distance_km",
            DOUBLE,
            "Summed great-circle distance between the day's positions.",
            "km",
        ),
        MEAN_SOG,
    ),
    (DAY_COLUMN,),
    key=(DAY_COLUMN, "mmsi"),
    version="2.1",
)

PORT_PRESENCE = TableSpec(
    "port_presence",
    "Vessels seen near a port, per day. Seen near does not mean berthed.",
    (EVENT_DAY, MMSI, PORT_NAME, COUNTRY, N_POSITIONS, FIRST_TIME, LAST_TIME),
    (DAY_COLUMN,),
    key=(DAY_COLUMN, "mmsi", "port_name", "country"),
)

TRAFFIC = TableSpec(
    "cell_hour_traffic",
    "Positions and vessels per grid cell and hour.",
    (EVENT_DAY, EVENT_HOUR, CELL_ROW, CELL_COL, N_POSITIONS, N_VESSELS),
    (DAY_COLUMN,),
    key=(DAY_COLUMN, "event_hour", "cell_row", "cell_col"),
)

HEX_PRESENCE = TableSpec(
    "hex_port_presence",
    "Vessels seen in a port's H3 cell of resolution 7 or in the ring around it, per day.",
    PORT_PRESENCE.columns,
    (DAY_COLUMN,),
    key=PORT_PRESENCE.key,
)

HEX_TRAFFIC = TableSpec(
    "hex_hour_traffic",
    "Positions and vessels per H3 cell and hour, with the ports that those positions were near.",
    (
        EVENT_DAY,
        EVENT_HOUR,
        H3_CELL,
        column("centre_lat", DOUBLE, "Latitude of the cell's centre."),
        column("centre_lon", DOUBLE, "Longitude of the cell's centre."),
        N_POSITIONS,
        N_VESSELS,
        column(
            "ports",
            ArrayType(StructType([PORT_NAME, COUNTRY])),
            "All those ports, in order.",
        ),
    ),
    (DAY_COLUMN,),
    key=(DAY_COLUMN, "event_hour", "h3_cell"),
)

HEX_POSITIONS = TableSpec(
    "accepted_by_cell",
    "The accepted positions with their H3 cell, compacted so that each file covers a range of cells.",
    (*RECEIVED_MESSAGE, H3_CELL, EVENT_DAY),
    (DAY_COLUMN,),
)

PUBLISH_CONTROL = TableSpec(
    "publish_control",
    "The state in which each day of each product was last published; written after the product.",
    (
        EVENT_DAY,
        column("product", STRING, "Name of the product's table."),
        column("control_batch", LONG, "Highest batch among the published positions."),
        READMITTED_ROWS,
        column("publication_id", STRING, "Identifies the run that published the day."),
        JOB_DAY,
        RUN_AT,
    ),
    (DAY_COLUMN, "product"),
)

SPEED_SCORES = TableSpec(
    "speed_scores",
    "Speed anomaly score per day and vessel, with the speeds behind it.",
    (
        EVENT_DAY,
        MMSI,
        N_POSITIONS,
        MEAN_SOG,
        column(
            "track_knots", DOUBLE, "Distance over elapsed time; null under ten minutes."
        ),
        column("speed_gap", DOUBLE, "Absolute difference between the two speeds."),
        column("eval_state", STRING, "evaluado, sin_historial or traza_insuficiente."),
        column(
            "score",
            DOUBLE,
            "Anomaly score less the model's threshold; null if not evaluated.",
        ),
        column(
            "is_anomaly",
            BOOLEAN,
            "Whether the score is positive; null if not evaluated.",
        ),
        MODEL_VERSION,
    ),
    (DAY_COLUMN,),
)

SPEED_TREES = TableSpec(
    "speed_trees",
    "The trees of every speed anomaly model, one row per node.",
    (
        column("tree_no", INT, "Number of the tree, from 0."),
        column(
            "node_no", INT, "1 for the root; node n has the children 2n and 2n + 1."
        ),
        column("n_samples", INT, "Training rows that reached the node."),
        column(
            "feature_no", INT, "Index of the feature that is tested; null in a leaf."
        ),
        column(
            "split_value", DOUBLE, "Greater values go to child 2n + 1; null in a leaf."
        ),
        column(
            "path_length", DOUBLE, "In a leaf: its depth plus the depth it was spared."
        ),
        MODEL_VERSION,
    ),
    ("model_version",),
)

SPEED_MODELS = TableSpec(
    "speed_models",
    "One row per speed anomaly model; written once its trees are stored.",
    (
        MODEL_VERSION,
        column(
            "fingerprint",
            STRING,
            "SHA-256 that identifies the recipe and the training rows.",
        ),
        CUTOFF_DAY,
        column(
            "parameters",
            STRING,
            "The recipe as JSON: forest parameters, seed and features.",
        ),
        column("train_rows", LONG, "Vessel-days in the training set."),
        column("train_first_day", DATE, "Earliest day in the training set."),
        column("train_last_day", DATE, "Latest day in the training set."),
        column(
            "score_threshold", DOUBLE, "Training scores above this value are alerts."
        ),
        column(
            "baseline_sog", DOUBLE, "99th percentile of the training set's mean speed."
        ),
        RUN_AT,
    ),
)

SPEED_CHAMPIONS = TableSpec(
    "speed_champions",
    "History of the champion model; the latest promotion is the one in force.",
    (
        column("promotion_no", LONG, "Counts the promotions."),
        MODEL_VERSION,
        CUTOFF_DAY,
        RUN_AT,
    ),
)

SPEED_EVALUATIONS = TableSpec(
    "speed_evaluations",
    "Coverage and alert counts per scored day, against a plain speed threshold.",
    (
        EVENT_DAY,
        MODEL_VERSION,
        column("n_total", LONG, "Vessels of the day."),
        column("n_evaluated", LONG, "Vessels that were scored."),
        column("coverage", DOUBLE, "Share of the vessels that were scored."),
        column("baseline_alerts", LONG, "Scored vessels above the speed threshold."),
        column("model_alerts", LONG, "Alerts of the model."),
        column("both_alerts", LONG, "Vessels flagged by both."),
        column(
            "alert_rate", DOUBLE, "Share of the scored vessels that the model flags."
        ),
    ),
    (DAY_COLUMN,),
)

SCORE_CONTROL = TableSpec(
    "score_control",
    "The revision of the products from which each day was last scored.",
    (
        EVENT_DAY,
        column(
            "window_marks", STRING, "Control marks of the day and its training window."
        ),
        column("revision", STRING, "SHA-256 of the recipe and the marks."),
        column("scoring_id", STRING, "Identifies the run that scored the day."),
        RUN_AT,
    ),
    (DAY_COLUMN,),
)

VESSELS = TableSpec(
    "vessels",
    "One row per vessel with the most frequently reported value of each static attribute.",
    (
        MMSI,
        MESSAGE["vessel_name"],
        MESSAGE["imo"],
        MESSAGE["call_sign"],
        MESSAGE["vessel_type"],
        MESSAGE["length_m"],
        MESSAGE["width_m"],
        MESSAGE["transceiver_class"],
        column("n_messages", LONG, "Messages received from the vessel."),
    ),
)

VESSEL_SKETCHES = TableSpec(
    "vessel_sketches",
    "A mergeable summary of the distinct vessels per day and one-degree square.",
    (
        EVENT_DAY,
        LAT_DEGREE,
        LON_DEGREE,
        column("vessel_sketch", BINARY, "HyperLogLog of the mmsi."),
    ),
    (DAY_COLUMN,),
)

MESSAGES_BY_DAY = TableSpec(
    "messages_by_day",
    "All received messages, unvalidated, partitioned by their UTC day for analysis.",
    (*RECEIVED_MESSAGE, EVENT_DAY),
    (DAY_COLUMN,),
)

MESSAGE_HISTORY = TableSpec(
    "message_history",
    "Messages of all source layouts in the common schema.",
    (
        column("layout", STRING, "Year in which the source's layout began."),
        *MESSAGE,
        EVENT_DAY,
    ),
    (DAY_COLUMN,),
)

CELL_MESSAGES = TableSpec(
    "cell_messages",
    "Received messages with their day and grid cell, for lookups by both.",
    (*RECEIVED_MESSAGE, CELL_ROW, CELL_COL, EVENT_DAY),
    (DAY_COLUMN,),
)

DAILY_JOB_TABLES = (
    LANDED_FILES,
    RAW,
    ACCEPTED,
    QUARANTINE,
    GATE_LEDGER,
    READMISSIONS,
    METRICS,
    PORTS,
    TRAJECTORIES,
    PORT_PRESENCE,
    TRAFFIC,
    HEX_PRESENCE,
    HEX_TRAFFIC,
    HEX_POSITIONS,
    PUBLISH_CONTROL,
    SPEED_SCORES,
    SPEED_TREES,
    SPEED_MODELS,
    SPEED_CHAMPIONS,
    SPEED_EVALUATIONS,
    SCORE_CONTROL,
)
