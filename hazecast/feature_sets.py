"""Feature set definitions. Batch jobs, streaming jobs and serving all derive their columns from these."""

from collections.abc import Collection
from dataclasses import dataclass

from hazecast.domain import (
    AQI_AND_POLLUTANTS,
    HORIZONS,
    MEASURES,
    MODEL_MEASURES,
    POLLUTANTS,
    WEATHER,
)

CALENDAR_FIELDS = ("hour", "day", "month", "day_of_week", "is_weekend")
CALENDAR = (*CALENDAR_FIELDS, "hour_sin", "hour_cos", "month_sin", "month_cos")
# Cardinality of each calendar field. Each covers the full domain, so values unseen in training can still be scored.
CALENDAR_CARDINALITIES = dict(zip(CALENDAR_FIELDS, (24, 32, 13, 7, 2)))

_MEASURES_BY_SUBJECT = {"aqi": ("aqi",), "pollutant": POLLUTANTS, "weather": WEATHER}


@dataclass(frozen=True)
class FeatureGroup:
    """A group of window features of one kind, over several measures and step sizes.

    `subject` is "aqi", "pollutant" or "weather". The kinds "lag", "rolling" and "change" look back;
    "t_plus" and "delta" look ahead and serve as labels.
    """

    subject: str
    kind: str
    steps: tuple[int, ...]
    unit: str = "h"

    @property
    def members(self) -> dict[str, tuple[str, int]]:
        """A mapping from column name to (measure, step), ordered by measure and then by step."""
        return {
            f"{measure}_{self.kind}_{step}{self.unit}": (measure, step)
            for measure in _MEASURES_BY_SUBJECT[self.subject]
            for step in self.steps
        }

    @property
    def packed_name(self) -> str:
        """The name of the single array column that holds the whole group."""
        return f"{self.subject}_{self.kind}_{'_'.join(map(str, self.steps))}{self.unit}"


@dataclass(frozen=True)
class FeatureSet:
    """The measures, calendar columns, window features and label horizons of a feature table.

    With `partial_windows`, rolling means use the available values; otherwise they require a complete window.
    """

    measures: tuple[str, ...]
    calendar: tuple[str, ...]
    groups: tuple[FeatureGroup, ...]
    horizons: tuple[int, ...] = ()
    unit: str = "h"
    partial_windows: bool = False

    @property
    def features(self) -> tuple[str, ...]:
        """The model inputs, in training order."""
        return (
            *self.measures,
            *self.calendar,
            *(name for group in self.groups for name in group.members),
        )

    @property
    def label_groups(self) -> tuple[FeatureGroup, ...]:
        kinds = ("t_plus", "delta") if self.horizons else ()
        return tuple(
            FeatureGroup("aqi", kind, self.horizons, self.unit) for kind in kinds
        )

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(name for group in self.label_groups for name in group.members)

    @property
    def lookback(self) -> int:
        """The maximum number of preceding rows that a row's features can depend on."""
        return max(step for group in self.groups for step in group.steps)

    def derived_from(self, measures: Collection[str]) -> list[str]:
        """Return the `measures` that are features themselves, followed by the features derived from them."""
        derived = (
            name
            for group in self.groups
            for name, (measure, _) in group.members.items()
            if measure in measures
        )
        return [
            *(measure for measure in self.measures if measure in measures),
            *derived,
        ]

    def actual(self, horizon: int) -> str:
        """Return the name of the label column for the observed AQI `horizon` steps ahead."""
        return f"aqi_t_plus_{horizon}{self.unit}"

    def delta(self, horizon: int) -> str:
        """Return the name of the label column for the AQI change over the next `horizon` steps."""
        return f"aqi_delta_{horizon}{self.unit}"


HOURLY = FeatureSet(
    measures=MODEL_MEASURES,
    calendar=CALENDAR,
    groups=(
        FeatureGroup("aqi", "lag", (1, 3, 6, 12, 24, 48, 72)),
        FeatureGroup("aqi", "rolling", (3, 6, 24, 48, 72)),
        FeatureGroup("aqi", "change", (1, 3)),
        FeatureGroup("pollutant", "lag", (1, 3, 6, 24)),
        FeatureGroup("weather", "lag", (1, 6, 12, 24)),
        FeatureGroup("weather", "change", (1, 6)),
    ),
    horizons=HORIZONS,
)

LIVE = FeatureSet(
    measures=MEASURES,
    calendar=CALENDAR,
    groups=(
        FeatureGroup("aqi", "lag", (1, 3, 6, 12, 24, 48, 72)),
        FeatureGroup("aqi", "rolling", (3, 6, 24, 48, 72)),
        FeatureGroup("aqi", "change", (1, 3)),
        FeatureGroup("pollutant", "lag", (1, 3)),
        FeatureGroup("pollutant", "rolling", (3, 24)),
        FeatureGroup("weather", "lag", (1, 3, 6, 12, 24)),
        FeatureGroup("weather", "rolling", (3, 6, 24)),
        FeatureGroup("weather", "change", (1,)),
    ),
    partial_windows=True,
)

DAILY = FeatureSet(
    measures=AQI_AND_POLLUTANTS,
    calendar=("day_of_week", "month", "is_weekend", "month_sin", "month_cos"),
    groups=(
        FeatureGroup("aqi", "lag", (1, 3, 7), "d"),
        FeatureGroup("aqi", "rolling", (3, 7), "d"),
        FeatureGroup("aqi", "change", (1,), "d"),
    ),
    horizons=(1, 2, 3),
    unit="d",
)

# The recursive model uses only AQI features, so its own forecasts can be fed back in place of future readings.
RECURSIVE_LAGS = tuple(f"aqi_lag_{lag}" for lag in range(1, 25))
RECURSIVE_WINDOW_SIZES = (3, 6, 12, 24)
RECURSIVE_FEATURES = (
    "aqi",
    *RECURSIVE_LAGS,
    *(
        f"aqi_roll_{statistic}_{size}"
        for statistic in ("mean", "std")
        for size in RECURSIVE_WINDOW_SIZES
    ),
)
