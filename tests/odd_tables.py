"""Small input tables in which nearly every row is an edge case. All data, including malformed payloads, is synthetic."""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from hazecast.domain import HORIZONS, MEASURES, MODEL_MEASURES, WEATHER
from hazecast.feature_sets import HOURLY, RECURSIVE_FEATURES
from hazecast.sources.payloads import FEEDS
from tests.support import write_input_table, hour

NAN = float("nan")
# Daylight saving time starts on 10 March 2024 in the test session's time zone, skipping an hour.
PRE_DST_START = datetime(2024, 3, 5)
LIVE_START = datetime(2025, 2, 8)
POLL_DAY = datetime(2025, 2, 16)


def _make_measures(rng: Random, step: float, **overrides: float | None) -> dict:
    values = {measure: round(rng.uniform(-3, 60), 1) for measure in MODEL_MEASURES}
    values |= {
        "aqi": float(round(110 + 60 * math.sin(step / 4) + rng.uniform(-20, 20))),
        "nh3": None,
    }
    return values | {"pressure": round(rng.uniform(1000, 1020), 1)} | overrides


def _make_series(
    rng: Random, city: str, steps, start: datetime = PRE_DST_START, **overrides
) -> list[dict]:
    return [
        {
            "city": city,
            "ts": hour(step, start),
            **_make_measures(rng, step, **overrides),
        }
        for step in steps
    ]


def _inject_missing_data(rng: Random, rows: list[dict]) -> list[dict]:
    for row in rng.sample(rows, len(rows) // 5):
        row[rng.choice(MEASURES)] = rng.choice([None, NAN, -0.0, 0.0])
    return rows


def readings() -> list[dict]:
    rng = Random(1)
    gaps = {*range(80, 86), *range(100, 107), *range(150, 190), *range(391, 399)}
    rows = [
        *_inject_missing_data(
            rng,
            _make_series(
                rng, "Gappy", [step for step in range(400) if step not in gaps]
            ),
        ),
        *_make_series(rng, "Gappy", [17.25, 17.5, 160 + 1e-6 / 3600, 408.5]),
        *_make_series(
            rng, "Long", [-2000, 0.5, 1, *range(1900, 2162)], datetime(2024, 11, 12)
        ),
        *_make_series(rng, "Half past", [step + 0.5 for step in range(260)]),
        *_make_series(
            rng, 'O\'Dry, "no/weather"', range(200), **dict.fromkeys(WEATHER)
        ),
        *_make_series(rng, "No AQI", range(120), aqi=NAN),
        *_make_series(rng, "Stuck", range(330), aqi=50.0, pm25=0.1, no2=-1.5),
        *_make_series(rng, "stuck ", [*range(70), *range(90, 95)], so2=-2.0),
        *_make_series(rng, "Every third", range(0, 300, 3)),
        *_make_series(rng, "One feature row", range(73)),
        *_make_series(rng, "Zé", range(3), datetime(1969, 12, 31, 22, 30), aqi=0.0),
        *_make_series(rng, "Zé", range(2), aqi=620.0),
        *_make_series(rng, "", [0], aqi=-4.0),
        *_make_series(rng, "Late history", [17, 20.5, 21], POLL_DAY),
    ]
    rows += _inject_missing_data(
        rng, _make_series(rng, "Gappy", [200] * 700 + list(range(0, 60, 2)))
    )
    ids = rng.sample(range(-50, 10**6), len(rows))
    return [
        {"reading_id": reading_id, **row}
        for reading_id, row in sorted(zip(ids, rows), key=lambda _: rng.random())
    ]


def live_readings() -> list[dict]:
    rng = Random(2)
    rows = [
        *_inject_missing_data(
            rng,
            _make_series(
                rng, "Long", [step for step in range(212) if step % 17], LIVE_START
            ),
        ),
        *_inject_missing_data(
            rng,
            _make_series(rng, "Long", [5, 5, 5, 100, 100, 210, 211, 30.25], LIVE_START),
        ),
        *_make_series(
            rng, "Silent", [*range(20), *range(205, 210)], LIVE_START, nh3=1.5
        ),
        *_make_series(
            rng, "Zero online", range(200, 213), LIVE_START, temperature=None
        ),
        *_make_series(rng, "Blank", [212], LIVE_START, **dict.fromkeys(MEASURES, NAN)),
        *_make_series(rng, "Late history", [16.5, 20.5], POLL_DAY),
        *_make_series(rng, "Range edge", [16.5], POLL_DAY, aqi=0.0),
    ]
    delays = [-0.2, 0.1, 0.1, 0.1, 1, 2, 2 + 1 / 3600, 40]
    rows = [
        {"write_id": write_id, "written_at": hour(rng.choice(delays), row["ts"]), **row}
        for write_id, row in zip(rng.sample(range(10**4), len(rows)), rows)
    ]
    return rng.sample(rows + rows[::9], len(rows) + len(rows[::9]))


def payload(rng: Random, feed: str, day: datetime, hours: int = 24, **overrides) -> str:
    hourly = {
        "time": [hour(step, day).isoformat(timespec="minutes") for step in range(hours)]
    }
    hourly |= {
        variable: [round(rng.uniform(1, 180), 1) for _ in range(hours)]
        for variable in FEEDS[feed].values()
    }
    return json.dumps(
        {"latitude": 1.0, "timezone": "GMT", "hourly": hourly | overrides}
    )


def _make_payloads(rng: Random, feed: str, day: datetime) -> list[str | None]:
    first_var, second_var, third_var, *_ = FEEDS[feed].values()
    valid_json = payload(rng, feed, day)
    iso_date = day.date().isoformat()
    edge_case_times = [
        f"{iso_date}T03:00:00Z",
        f"{iso_date}T04:00-03:00",
        None,
        "pending",
        f"{iso_date}T03:00",
        "2025-02-30T01:00",
        iso_date,
        7,
    ]
    edge_case_values = [
        None,
        "n/a",
        "NaN",
        "",
        "12.5",
        "-3",
        "1e2",
        "Infinity",
        True,
        [1],
        {"a": 1},
        "1d",
        0,
        1e-3,
    ]
    return [
        valid_json,
        json.dumps(json.loads(payload(rng, feed, day)), indent=1),
        payload(rng, feed, day, time=edge_case_times),
        payload(
            rng,
            feed,
            day,
            **{first_var: edge_case_values, second_var: [], third_var: 5},
        ),
        payload(rng, feed, day, **{first_var: [None] * 24}),
        payload(rng, feed, day - timedelta(days=7)),
        payload(rng, feed, day + timedelta(days=1)),
        payload(rng, feed, day, time=["pending"]),
        payload(rng, feed, day, time=[]),
        payload(rng, feed, day, time="soon"),
        *(
            valid_json[:-1],
            valid_json[: len(valid_json) // 2],
            valid_json + " trailing",
            valid_json + valid_json,
            f"[{valid_json}]",
        ),
        *(
            valid_json.replace('"', "'"),
            '{"error": true}',
            "<html>Busy</html>",
            "",
            None,
        ),
    ]


def backfill_responses() -> list[dict]:
    rng = Random(3)
    date_ranges = [
        (date(2025, 1, 31), date(2025, 2, 10)),
        (date(2025, 1, 1), date(2025, 1, 30)),
        (date(2025, 2, 9),) * 2,
    ]
    rows = [
        {"city": f"City {index % 7}", "feed": feed, "http_status": 200, "payload": body}
        for feed in FEEDS
        for index, body in enumerate(
            _make_payloads(rng, feed, datetime(2024, 3, 10)), start=feed == "weather"
        )
    ]
    valid_row = rows[0]
    rows += [
        valid_row | {"http_status": None},
        valid_row | {"http_status": 429},
        valid_row | {"feed": "Air_Quality"},
    ]
    rows += [
        valid_row
        | {
            "city": city,
            "payload": payload(rng, "air_quality", datetime(2024, 3, 10), 30),
        }
        for city in ("City 0", "Dry")
    ]
    rows = [
        {
            "response_id": response_id,
            **dict(zip(("start_date", "end_date"), rng.choice(date_ranges))),
            **row,
        }
        for response_id, row in zip(rng.sample(range(1000), len(rows)), rows)
    ]
    return rows + rows[::4]


def live_polls() -> list[dict]:
    rng = Random(4)
    air_payloads, weather_payloads = (
        _make_payloads(rng, feed, POLL_DAY) for feed in FEEDS
    )
    rows = [
        {
            "city": city,
            "polled_at": hour(rng.choice([3.5, 20.25, 20.5, 21.9]), POLL_DAY),
            "aq_payload": body,
        }
        for index, body in enumerate(air_payloads)
        for city in ("Long", f"Polled {index}", f"Polled {index // 2}")
    ]
    rows = [
        {"poll_id": index, "wx_payload": rng.choice(weather_payloads[:12]), **row}
        for index, row in enumerate(rows)
    ]
    return rows + rows[::5]


def online_fields() -> list[dict]:
    rng = Random(5)
    all_features = {name: str(round(rng.uniform(0, 90), 2)) for name in HOURLY.features}
    records = {
        "Gappy": all_features
        | {"aqi": "150", "_timestamp": "1739732400.9", "AQI": "7"},
        "Pascal": all_features
        | {"aqi": " 4.9e2 ", "pressure": "101300", "_timestamp": "1e300"},
        "Young": {
            "aqi": "151.",
            "pm25": "0",
            "hour": "0",
            "humidity": "nan",
            "o3": "",
            "co": "1d",
            "_timestamp": "-0.5",
        },
        "Zero online": all_features | {"aqi": "-0.0", "_timestamp": "None"},
        "Polled 1": {"pm25": ".5", "no2": "1e999", "so2": "0x10", "_timestamp": "0"},
        "Silent": {"aqi": "-3", "nh3": "n/a", "_timestamp": "253402300799"},
        "Nowhere else": {"aqi": "Infinity"},
    }
    return [
        {"city": city, "field_name": name, "field_value": value}
        for city in records
        for name, value in records[city].items()
    ]


def feature_requests() -> list[dict]:
    rng = Random(6)
    offsets = [0, 0, 0.5, -0.5, 1, 2, 2 + 1e-6 / 3600, 5, -9000, 9000]
    reading_rows = readings()
    lookup_keys = [
        (row["city"], hour(rng.choice(offsets), row["ts"]))
        for row in rng.sample(reading_rows, 500)
    ]
    lookup_keys += [("Stuck", hour(329 + offset, PRE_DST_START)) for offset in offsets]
    lookup_keys += [
        (None, POLL_DAY),
        ("Gappy", None),
        (None, None),
        ("Unknown", POLL_DAY),
        ("Zé", datetime(1969, 12, 31, 23, 59)),
    ]
    rows = [
        {"request_id": index, "city": city, "ts": ts}
        for index, (city, ts) in enumerate(lookup_keys)
    ]
    return rows + rows[::7] + rows[-5:]


def forecast_log() -> list[dict]:
    rng = Random(7)
    rows = [
        {
            "forecast_id": index,
            "city": row["city"],
            "ts": row["ts"],
            "model_family": (
                "flat"
                if row["city"] == "Stuck"
                else rng.choice(["ridge", "Ridge", "../odd name"])
            ),
            "horizon_h": rng.choice([0, 1, 24]),
            "data_split": rng.choice(["train", "val", "test", "test", "Test"]),
            "aqi_now": rng.choice([None, NAN, 0.0, 80.0, 120.0, 120.0, 490.0]),
            "predicted_delta": rng.choice([None, NAN, -900.0, -5.5, 3.0, 3.0, 40.0]),
        }
        for index, row in enumerate(readings())
    ]
    return rows + rows[::6]


def make_random_tree(
    rng: Random, tree_no: int, features: list[str], depth: int
) -> list[dict]:
    """Return the nodes of an unbalanced decision tree that may split on the same feature several times."""
    nodes = []

    def build_subtree(remaining_depth: int) -> dict:
        node = {"tree_no": tree_no, "node_no": len(nodes)}
        nodes.append(node)
        if remaining_depth == 0:
            node.update(leaf_value=rng.uniform(-9, 9), cover=rng.randint(1, 50))
        else:
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(rng.randrange(remaining_depth))
            node.update(
                feature=rng.choice(features), threshold=float(rng.randint(0, 120))
            )
            node.update(
                left_no=left["node_no"],
                right_no=right["node_no"],
                cover=left["cover"] + right["cover"],
            )
            node.update(gain=rng.choice([0.0, 2.0]))
        return node

    build_subtree(depth)
    return rng.sample(nodes, len(nodes))


def model_artifacts() -> list[dict]:
    rng = Random(8)

    def make_tree_artifact(run_id: str, features: list[str], depths: list[int]) -> dict:
        nodes = [
            node
            for index, depth in enumerate(depths)
            for node in make_random_tree(rng, 3 * index + 1, features, depth)
        ]
        return {
            "run_id": run_id,
            "intercept": 0.25,
            "features": features,
            "terms": [],
            "nodes": nodes,
        }

    def make_linear_artifact(run_id: str, features: list[str]) -> dict:
        terms = [
            {
                "feature": name,
                "center": 1010.0 if "pressure" == name else 20.0,
                "spread": 30.0,
                "weight": rng.uniform(-4, 4),
            }
            for name in reversed(features)
        ]
        return {
            "run_id": run_id,
            "intercept": -0.5,
            "features": features,
            "terms": terms,
            "nodes": [],
        }

    return [
        make_tree_artifact(
            "forest_1h/2",
            ["humidity", "aqi", "hour", "pm25_lag_24h", "aqi_rolling_3h"],
            [4, 0, 3],
        ),
        make_linear_artifact(
            "ridge_6h/3",
            [
                "pressure",
                "aqi_lag_72h",
                "precipitation_lag_1h",
                "month_cos",
                "aqi_change_3h",
                "pm25",
            ],
        ),
        make_tree_artifact(
            "boostcat_24h/1", ["aqi", "temperature_change_6h", "o3"], [3, 2]
        ),
        make_linear_artifact("ridge_24h/1", ["aqi", "co"]),
        make_tree_artifact("boost_24h/1", ["so2"], [0]),
        make_tree_artifact(
            "recursive_1h/1", rng.sample(RECURSIVE_FEATURES, 33), [4, 4, 3]
        ),
        make_tree_artifact("unregistered", ["aqi"], [1]),
    ]


def sequence_artifacts() -> list[dict]:
    rng = Random(9)
    features = ["humidity_lag_6h", "aqi", "precipitation", "aqi_change_1h"]
    terms = [
        {
            "horizon_h": horizon,
            "step": step,
            "feature": name,
            "weight": rng.uniform(-0.3, 0.3),
        }
        for horizon in HORIZONS
        for step in range(1, 25)
        for name in features
    ]
    return [
        {
            "run_id": "sequence_multihorizon/2",
            "scaling": [
                {"feature": name, "center": 20.0 + n, "spread": 30.0 - n}
                for n, name in enumerate(features)
            ],
            "intercepts": [
                {"horizon_h": horizon, "intercept": horizon / 10}
                for horizon in reversed(HORIZONS)
            ],
            "terms": rng.sample(terms, len(terms)),
        }
    ]


def model_versions() -> list[dict]:
    versions = [
        ("ridge_1h", 1, "Production", 10),
        ("ridge_1h", 2, "None", 50),
        ("ridge_1h", 3, "Archived", 60),
        ("forest_1h", 1, "Production", 30),
        ("forest_1h", 2, "Production", 5),
        ("ridge_6h", 3, "Production", 10),
        ("boost_6h", 1, "production", 99),
        ("ridge_12h", 1, "Production", 10),
        ("boost_24h", 1, "Production", 20),
        ("boostcat_24h", 1, "Production", 20),
        ("ridge_24h", 1, "Staging", 30),
        ("forest_24h", 1, "None", 30),
        ("Ridge_48h", 1, "Production", 10),
        ("ridge_048h", 1, "Production", 10),
        ("boostabs_72h", 1, "Production", 10),
        ("recursive_1h", 1, "Production", 10),
        ("recursive_1h", 2, "None", 20),
        ("sequence_multihorizon", 1, "Production", 10),
        ("sequence_multihorizon", 2, "Staging", 20),
    ]
    return [
        {
            "run_id": f"{name}/{version}",
            "model_name": name,
            "model_version": version,
            "current_stage": stage,
            "creation_timestamp": created_at,
            "test_rmse": None if name == "ridge_6h" else 5.0,
            "test_r2": {"boostcat_24h": -0.2, "ridge_6h": None}.get(name, 0.5),
        }
        for name, version, stage, created_at in versions
    ]


def metric_files() -> list[dict]:
    csv_texts = {
        (
            2,
            "ridge",
        ): "\n \r\nmodel,horizon_h,test_RMSE,test_MAE,n_test\r\nL(α=1),1,2.0,,12\r\n\r\nL,6,9,1,1.5\r\nL,12,NaN\r\n",
        (
            2,
            "boost",
        ): 'TEST_rmse,extra,"Horizon_H",best_params,model\n2.0,x,48,"a, ""b""", padded \n8,,6,"",B\n1,,,,"q"',
        (
            2,
            "forest",
        ): "model,horizon_h,test_RMSE,test_R2\nF,1,2.5,0.9\nF,six,1,junk\nF,48,2.0,0.1,surplus\n",
        (2, "sequence"): "model,horizon_h,test_RMSE\nS,12,7\nS,24,7\nS2,24,7\n",
        (2, "boostcat"): "\n",
        (1, "forest"): "model,horizon_h,test_RMSE\nF,1,0.1\n,,\n",
        (1, "ridge"): "model,horizon_h,test_RMSE\n",
        (1, "boost"): "",
    }
    return [
        {"run_date": date(2025, 2, day), "model_family": family, "csv_text": csv_text}
        for (day, family), csv_text in csv_texts.items()
    ]


def locations() -> list[dict]:
    cities = [
        "Gappy",
        "Pascal",
        "Young",
        "Zero online",
        "Polled 1",
        "Silent",
        "No record",
        "City 0",
        "City 1",
        "City 4",
    ]
    return [
        {"city": city, "latitude": 10.5 + index, "longitude": -3.0}
        for index, city in enumerate(cities)
    ]


def write_all_tables(data_dir: Path) -> None:
    for build_records in (
        *(
            locations,
            readings,
            backfill_responses,
            live_polls,
            live_readings,
            online_fields,
        ),
        *(
            feature_requests,
            forecast_log,
            model_versions,
            model_artifacts,
            sequence_artifacts,
            metric_files,
        ),
    ):
        write_input_table(data_dir, build_records.__name__, build_records())
