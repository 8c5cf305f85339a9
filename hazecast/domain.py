"""Domain constants for the forecasting service: measures, horizons, health bands and model families."""

from datetime import date, datetime
from typing import NamedTuple

SERIES_KEY = ("city", "ts")

POLLUTANTS = ("pm25", "pm10", "no2", "o3", "co", "so2")
PARTICLES = ("pm25", "pm10")
GASES = ("no2", "o3", "co", "so2")
WEATHER = (
    "temperature",
    "humidity",
    "precipitation",
    "wind_speed",
    "pressure",
    "cloud_cover",
)

AQI_AND_POLLUTANTS = ("aqi", *POLLUTANTS)
AIR_MEASURES = (*AQI_AND_POLLUTANTS, "nh3")
MEASURES = (*AIR_MEASURES, *WEATHER)
# Ammonia is stored but too rarely reported to train on.
MODEL_MEASURES = (*AQI_AND_POLLUTANTS, *WEATHER)

GAP_FLAGS = ("is_imputed", "is_long_gap")
HORIZONS = (1, 6, 12, 24, 48, 72)
SPLITS = ("train", "val", "test")
SEED = 42

AQI_MIN = 0.0
AQI_MAX = 500.0

# Model families that can be served, in tie-break order.
SERVED_FAMILIES = ("boostcat", "boost", "forest", "ridge")
# Model families whose reports are compared to select the best model for each horizon.
CANDIDATE_FAMILIES = (*SERVED_FAMILIES, "sequence")
# The registry name of the hourly sequence model, which covers all horizons.
SEQUENCE_MODEL = "sequence_multihorizon"

# Results never depend on the wall clock. Jobs take the time as an argument and default to these values.
DEFAULT_AS_OF_TIME = datetime(2025, 2, 16, 20, 30)
DEFAULT_RUN_DATE = DEFAULT_AS_OF_TIME.date()
DEFAULT_BACKFILL_DATE = date(2025, 2, 10)


class Band(NamedTuple):
    """A health band covering AQI values from the previous band's upper bound (exclusive) to `upper` (inclusive)."""

    name: str
    upper: float
    colour: str
    advice: str


# The US EPA bands with their conventional colours.
BANDS = (
    Band("Good", 50, "green", "The air is clean; no precautions are needed."),
    Band(
        "Moderate",
        100,
        "yellow",
        "Fine for most people; ease off if you react strongly to pollution.",
    ),
    Band(
        "Unhealthy for Sensitive",
        150,
        "orange",
        "Children, seniors and heart or lung patients should take it easy.",
    ),
    Band("Unhealthy", 200, "red", "Keep time outside short and move exercise indoors."),
    Band(
        "Very Unhealthy",
        300,
        "purple",
        "Go out only if you must, and wear a well-fitting particle mask.",
    ),
    Band(
        "Hazardous",
        float("inf"),
        "maroon",
        "Remain inside with windows shut and filter the air if you can.",
    ),
)
UNKNOWN_BAND = "Unknown"
