"""AQI column expressions: health bands, forecast guardrails and alerts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from hazecast.domain import AQI_MAX, AQI_MIN, BANDS, UNKNOWN_BAND, Band
from hazecast.functions.names import lookup
from hazecast.functions.numbers import clamp

ALERT_AQI = 150
# A predicted delta of greater magnitude is treated as a model error.
MAX_PLAUSIBLE_DELTA = 130.0
# Maximum absolute delta to serve, by horizon in hours. Other horizons use the default.
DELTA_LIMITS = {1: 15.0, 6: 30.0, 12: 50.0, 24: 70.0, 48: 90.0, 72: 100.0}
DEFAULT_DELTA_LIMIT = 80.0


def band(aqi: Column, bands: Sequence[Band] = BANDS) -> Column:
    """Return the name of the band that `aqi` falls in. Upper bounds are inclusive and the last band is unbounded."""
    band_name = when(aqi.isNull(), UNKNOWN_BAND)
    for candidate in bands[:-1]:
        band_name = band_name.when(aqi <= candidate.upper, candidate.name)
    return band_name.otherwise(bands[-1].name)


def band_colour(band_name: Column) -> Column:
    return coalesce(lookup({b.name: b.colour for b in BANDS}, band_name), lit("gray"))


def health_advice(band_name: Column) -> Column:
    return coalesce(lookup({b.name: b.advice for b in BANDS}, band_name), lit(""))


def clamp_aqi(aqi: Column) -> Column:
    """Clamp a predicted AQI to the valid range."""
    return clamp(aqi, AQI_MIN, AQI_MAX)


def guarded_forecast(current_aqi: Column, delta: Column, horizon: Column) -> Column:
    """Return the forecast AQI with `delta` clamped to the horizon's limit, or null if `delta` is implausible."""
    limit = coalesce(lookup(DELTA_LIMITS, horizon), lit(DEFAULT_DELTA_LIMIT))
    return when(
        F.abs(delta) <= MAX_PLAUSIBLE_DELTA,
        clamp_aqi(current_aqi + clamp(delta, -limit, limit)),
    )


def is_alert(aqi: Column, horizon: Column) -> Column:
    """Flag forecasts at or above the alert threshold, and current readings (horizon 0) strictly above it."""
    return coalesce(
        when(horizon == 0, aqi > ALERT_AQI).otherwise(aqi >= ALERT_AQI), lit(False)
    )
