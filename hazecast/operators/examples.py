"""Build training examples from feature rows: chronological splits, folds, sample weights and sequence windows.

These are window functions over each city's gridded series, so they reuse the partitioning and sort order from
feature generation. `long_series` provides equivalents for series that are too long for one task.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, concat_ws, count_if, expr, stddev_samp
from pyspark.sql.types import NumericType

from hazecast.domain import GAP_FLAGS, SERIES_KEY
from hazecast.feature_sets import HOURLY, FeatureSet
from hazecast.functions.names import to_double_array
from hazecast.operators.repair import BY_TIME
from hazecast.operators.reshape import with_sql
from hazecast.runtime import materialized

FOLDS = 5
SEQUENCE_HOURS = 24
HALF_LIFE_SHARE = 0.4

_FULL_SERIES_WINDOW = (
    f"{BY_TIME} rows between unbounded preceding and unbounded following"
)
_LABEL_PREFIXES = ("aqi_t_plus_", "aqi_delta_")
_COUNT_COLUMNS = tuple(
    f"{count}_{horizon}h" for horizon in HOURLY.horizons for count in ("n", "seen")
)


def numeric_columns(table: DataFrame) -> list[str]:
    return [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]


def feature_columns(table: DataFrame) -> list[str]:
    """Return the model input columns in schema order: all numeric columns except gap flags and labels."""
    return [
        name
        for name in numeric_columns(table)
        if name not in GAP_FLAGS and not name.startswith(_LABEL_PREFIXES)
    ]


def vectorize(
    features: DataFrame, feature_set: FeatureSet = HOURLY, keep: Sequence[str] = ()
) -> DataFrame:
    """Assemble all features into the `inputs` array, keeping the series key, `keep` columns, `aqi` and labels.

    Windows, caches and Python workers then handle one array instead of a hundred columns. `is_complete` is true when
    no feature is null. After repair, a measure is present in either all or none of a city's rows, so the flag is
    derived from the measures alone and a query that selects only the flag computes no lags.
    """
    return features.select(
        *SERIES_KEY,
        *keep,
        "aqi",
        to_double_array(feature_set.features).alias("inputs"),
        expr(
            " and ".join(f"{measure} is not null" for measure in feature_set.measures)
        ).alias("is_complete"),
        *feature_set.labels,
    )


def unvectorize(
    rows: DataFrame, feature_set: FeatureSet = HOURLY, keep: Sequence[str] = ()
) -> DataFrame:
    """Expand the `inputs` array into one column per feature, keeping the series key and `keep` columns."""
    feature_exprs = (
        f"inputs[{index}] as {name}" for index, name in enumerate(feature_set.features)
    )
    return rows.selectExpr(*SERIES_KEY, *keep, *feature_exprs)


@contextmanager
def stored_by_feature(
    rows: DataFrame, features: Sequence[str] = HOURLY.features
) -> Iterator[DataFrame]:
    """Materialize vectorized rows in shared storage for the duration of the context, truncating their lineage.

    Each feature is stored as a separate column, where its repeated values compress far better than in an array.
    """
    cols = [f"_input_{index}" for index in range(len(features))]
    wide_df = rows.selectExpr(
        "* except (inputs)",
        *(f"inputs[{index}] as {name}" for index, name in enumerate(cols)),
    )
    with materialized(wide_df) as stored:
        yield stored.select(
            *(
                to_double_array(cols).alias(name) if name == "inputs" else name
                for name in rows.columns
            )
        )


def with_positions(rows: DataFrame) -> DataFrame:
    """Add each row's 0-based `position` within its city and the city's row count, `n_rows`."""
    return rows.selectExpr(
        "*",
        f"row_number() over ({BY_TIME}) - 1 as position",
        f"count(*) over ({_FULL_SERIES_WINDOW}) as n_rows",
    )


def split_sql(train_until: float = 0.8, val_until: float = 0.9) -> str:
    """Build the SQL expression that assigns a row to a split from its `position` and the city's `n_rows`."""
    return (
        f"case when position < floor(n_rows * {train_until}) then 'train' "
        f"when position < floor(n_rows * {val_until}) then 'val' else 'test' end"
    )


def chronological_split(
    rows: DataFrame, train_until: float = 0.8, val_until: float = 0.9
) -> DataFrame:
    """Add `data_split`, dividing each city's rows chronologically into train, validation and test sets.

    There is no embargo between splits, so the labels of the last training rows fall in the validation period.
    """
    split_expr = split_sql(train_until, val_until)
    return with_positions(rows).selectExpr(
        "* except (position, n_rows)", f"{split_expr} as data_split"
    )


def split_by_counts(counts_df: DataFrame, train_until: float) -> DataFrame:
    """Like `split_labelled`, given each city's total (`n_Hh`) and running (`seen_Hh`) counts of labelled rows."""
    split_exprs = (
        f"if({HOURLY.delta(h)} is not null and seen_{h}h <= floor(n_{h}h * {train_until}), 'train', 'test')"
        for h in HOURLY.horizons
    )
    return counts_df.withColumn("splits", concat_ws(" ", *map(expr, split_exprs))).drop(
        *_COUNT_COLUMNS
    )


def split_labelled(rows: DataFrame, train_until: float = 0.8) -> DataFrame:
    """Add `splits`, with one token per horizon: 'train' for each city's earliest labelled rows, otherwise 'test'."""
    count_exprs = {
        f"{prefix}_{horizon}h": f"count({HOURLY.delta(horizon)}) over ({frame})"
        for horizon in HOURLY.horizons
        for prefix, frame in (("n", _FULL_SERIES_WINDOW), ("seen", BY_TIME))
    }
    return split_by_counts(with_sql(rows, count_exprs), train_until)


def label_bitmask(labels: Sequence[str]) -> Column:
    """Build a bitmask with bit i set if the i-th label is non-null. Grouping by it covers all labels in one pass."""
    return expr(
        " + ".join(
            f"if({label} is null, 0, {1 << bit})" for bit, label in enumerate(labels)
        )
    )


def explode_by_horizon(
    rows: DataFrame, keep: Sequence[Column | str], **templates: str
) -> DataFrame:
    """Explode each row into one example per labelled horizon, with `keep`, `horizon_h`, `actual` and `delta`.

    Each keyword argument adds a column from a SQL template, where `{h}` is a placeholder for the horizon.
    """
    fields = {
        "horizon_h": "{h}",
        "actual": "aqi_t_plus_{h}h",
        "delta": "aqi_delta_{h}h",
        **templates,
    }
    struct_template = (
        f"struct({', '.join(f'{sql} as {name}' for name, sql in fields.items())})"
    )
    structs_sql = ", ".join(
        struct_template.format(h=horizon) for horizon in HOURLY.horizons
    )
    return rows.select(*keep, expr(f"inline(array({structs_sql}))")).filter(
        "delta is not null"
    )


def labelled_examples(split_df: DataFrame) -> DataFrame:
    """Return the labelled examples for every horizon from vectorized rows, with the current `aqi` and `is_complete`."""
    examples = explode_by_horizon(
        split_df, [*SERIES_KEY, "data_split", "aqi", "is_complete"]
    )
    return examples.select(
        *SERIES_KEY, "horizon_h", "data_split", "aqi", "actual", "delta", "is_complete"
    )


def summarize_splits(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute row counts, time range and label mean and standard deviation for each group of `labelled_examples`."""
    return examples.groupBy(*keys).agg(
        F.count("*").alias("n"),
        count_if("is_complete").alias("n_complete"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        avg("delta").alias("delta_mean"),
        stddev_samp("delta").alias("delta_std"),
    )


def train_example_sql(horizon: int) -> str:
    return f"data_split = 'train' and {HOURLY.delta(horizon)} is not null"


def recency_weights_from_counts(
    counts_df: DataFrame, half_life_fraction: float
) -> DataFrame:
    """Like `add_recency_weights`, given each city's total (`n_Hh`) and running (`seen_Hh`) training example counts."""
    age_exprs, weight_exprs = {}, {}
    for horizon in HOURLY.horizons:
        n, age = f"n_{horizon}h", f"age_{horizon}h"
        age_exprs[age] = (
            f"if({train_example_sql(horizon)}, {n} - seen_{horizon}h, null)"
        )
        decay = f"try_divide(-ln(2), {half_life_fraction!r}D * {n})"
        weight_exprs[f"weight_{horizon}h"] = (
            f"exp({decay} * {age}) * {n} * expm1({decay}) / expm1({decay} * {n})"
        )
    return with_sql(with_sql(counts_df, age_exprs), weight_exprs).drop(*_COUNT_COLUMNS)


def add_recency_weights(
    split_df: DataFrame, half_life_fraction: float = HALF_LIFE_SHARE
) -> DataFrame:
    """Add `age_Hh` and `weight_Hh` for each horizon H. Both are null except on that horizon's training examples.

    Weights decay with a half-life of `half_life_fraction` of a city's n examples and are normalized to mean 1 per
    city. The raw weights form a geometric series, so its closed-form sum avoids a second pass.
    """
    count_exprs = {
        f"{prefix}_{horizon}h": f"count_if({train_example_sql(horizon)}) over ({frame})"
        for horizon in HOURLY.horizons
        for prefix, frame in (("n", _FULL_SERIES_WINDOW), ("seen", BY_TIME))
    }
    return recency_weights_from_counts(
        with_sql(split_df, count_exprs), half_life_fraction
    )


def filter_fully_labelled(
    features: DataFrame, feature_set: FeatureSet = HOURLY
) -> DataFrame:
    """Keep only rows with a label at every horizon, as required by multi-output models."""
    return features.dropna(
        subset=[feature_set.delta(horizon) for horizon in feature_set.horizons]
    )


def walk_forward_sql(folds: int = FOLDS) -> tuple[str, str]:
    """Build the SQL expressions for `data_split` and `segment` from a row's `position` and the city's `n_rows`."""
    n_train_val = "(n_rows - n_rows div 10)"
    segment_size = f"({n_train_val} div {folds + 1})"
    return (
        f"case when position < {n_train_val} * 9 div 10 then 'train' when position < {n_train_val} then 'val' "
        "else 'test' end as data_split",
        f"int(if(position < {segment_size} * {folds + 1}, position div {segment_size}, null)) as segment",
    )


def walk_forward_split(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add `data_split` for the final fit and `segment` for cross-validation.

    The last 10% of each city's rows is the 'test' holdout; the remainder is split 90/10 into 'train' and 'val'.
    The same remainder is also divided into `folds + 1` equal segments, numbered from 0: fold k trains on the
    segments before k and validates on segment k. `segment` is null for rows outside every segment.
    """
    return with_positions(rows).selectExpr(
        "* except (position, n_rows)", *walk_forward_sql(folds)
    )


def summarize_folds(segmented_df: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Compute row count and time range per city, fold and split of `walk_forward_split`. Fold 0 is the final fit."""
    segment_stats = segmented_df.groupBy("city", "data_split", "segment").agg(
        F.count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    fold_split = expr(
        "case when fold = 0 then data_split when segment < fold then 'train' when segment = fold then 'val' end"
    )
    return (
        segment_stats.withColumn("fold", expr(f"explode(sequence(0, {folds}))"))
        .withColumn("data_split", fold_split)
        .filter("data_split is not null")
        .groupBy("city", "fold", "data_split")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def mark_windows(
    rows: DataFrame, length: int, split_col: str = "data_split"
) -> DataFrame:
    """Add validity flags for the window of `length` vectorized rows ending at each row.

    `ends_window` is true if all rows in the window exist and are complete. `within_stretch` is true if the window
    starts and ends on the same value of `split_col`.
    """
    return rows.selectExpr(
        "*",
        f"count_if(is_complete) over ({BY_TIME} rows {length - 1} preceding) = {length} as ends_window",
        f"lag({split_col}, {length - 1}) over ({BY_TIME}) <=> {split_col} as within_stretch",
    )


def sliding_windows(
    split_df: DataFrame, feature_set: FeatureSet = HOURLY, length: int = SEQUENCE_HOURS
) -> DataFrame:
    """Return every window of `length` complete vectorized rows within one city and split, labelled by its last row.

    `steps` holds the window's values as 32-bit floats, indexed by time step and then by feature. It is `length`
    times the size of the input and is computed only if selected.
    """
    n_features = len(feature_set.features)
    frame = f"over ({BY_TIME} rows {length - 1} preceding)"
    windows = mark_windows(split_df, length).selectExpr(
        "city",
        "ts as end_ts",
        "data_split",
        f"lag(ts, {length - 1}) over ({BY_TIME}) as start_ts",
        f"collect_list(cast(inputs as array<float>)) {frame} as steps",
        f"collect_list(float(aqi)) {frame} as aqi_steps",
        f"sum(aggregate(inputs, 0D, (total, value) -> total + value)) {frame} / {length * n_features} as window_mean",
        *(feature_set.delta(horizon) for horizon in feature_set.horizons),
        "ends_window and within_stretch as is_window",
    )
    return windows.filter("is_window").drop("is_window")
