"""Declared schemas of the input tables. Timestamps are UTC; columns missing from a file are read as null."""

from hazecast.domain import GAP_FLAGS, MEASURES
from hazecast.feature_sets import CALENDAR_FIELDS, HOURLY

_MEASURES_DDL = ", ".join(f"{measure} double" for measure in MEASURES)

_FEATURE_COLUMNS = (
    *HOURLY.measures,
    *GAP_FLAGS,
    *HOURLY.features[len(HOURLY.measures) :],
    *HOURLY.labels,
)
_FEATURES_DDL = ", ".join(
    f"{name} {'int' if name in (*GAP_FLAGS, *CALENDAR_FIELDS) else 'double'}"
    for name in _FEATURE_COLUMNS
)

_TERM_DDL = "struct<feature string, center double, spread double, weight double>"
# A categorical split has no threshold; `left_values` lists the categories routed to the left child.
NODE_FIELDS_DDL = (
    "tree_no int, node_no int, feature string, threshold double, left_no int, right_no int, "
    "leaf_value double, cover bigint, gain double, left_values array<double>"
)

SCHEMAS = {
    "locations": "city string, latitude double, longitude double",
    "readings": f"reading_id bigint, city string, ts timestamp_ntz, {_MEASURES_DDL}",
    "backfill_responses": (
        "response_id bigint, city string, feed string, start_date date, end_date date, http_status int, payload string"
    ),
    "live_polls": "poll_id bigint, city string, polled_at timestamp_ntz, aq_payload string, wx_payload string",
    "live_readings": f"write_id bigint, city string, ts timestamp_ntz, written_at timestamp_ntz, {_MEASURES_DDL}",
    "features": f"ts timestamp_ntz, city string, {_FEATURES_DDL}",
    "online_fields": "city string, field_name string, field_value string",
    "feature_requests": "request_id bigint, city string, ts timestamp_ntz",
    "forecast_log": (
        "forecast_id bigint, city string, ts timestamp_ntz, model_family string, horizon_h int, "
        "data_split string, aqi_now double, predicted_delta double"
    ),
    "model_versions": (
        "run_id string, model_name string, model_version int, current_stage string, "
        "creation_timestamp bigint, test_rmse double, test_r2 double"
    ),
    # `fills` holds each feature's imputation value, which replaced nulls during training.
    "model_artifacts": (
        f"run_id string, intercept double, features array<string>, terms array<{_TERM_DDL}>, "
        f"nodes array<struct<{NODE_FIELDS_DDL}>>, fills array<double>"
    ),
    # Tree models trained by this project can have millions of nodes, so store one row per node instead of an array.
    "model_nodes": f"run_id string, {NODE_FIELDS_DDL}",
    "sequence_artifacts": (
        "run_id string, scaling array<struct<feature string, center double, spread double>>, "
        "intercepts array<struct<horizon_h int, intercept double>>, "
        "terms array<struct<horizon_h int, step int, feature string, weight double>>"
    ),
    "network_artifacts": (
        "run_id string, scaling array<struct<feature string, center double, spread double>>, horizons array<int>, "
        "architecture struct<steps int, inputs int, outputs int, step_units int, hidden_units int>, "
        "label_scale double, weights array<double>"
    ),
    "metric_files": "run_date date, model_family string, csv_text string",
}

# For tables that are both delivered externally and written by jobs: the keys used to detect rows that already exist.
DELIVERY_KEYS = {
    "readings": ("city", "ts"),
    "features": ("city", "ts"),
    "backfill_responses": ("response_id",),
    "online_fields": ("city",),
    "model_versions": ("run_id",),
    "model_artifacts": ("run_id",),
    "model_nodes": ("run_id",),
    "sequence_artifacts": ("run_id",),
    "network_artifacts": ("run_id",),
    "metric_files": ("run_date", "model_family"),
}
