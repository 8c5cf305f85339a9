"""Reshape DataFrames between wide, long and array-packed formats.

Projections with over a hundred columns are written as SQL strings: building them from Column objects takes
thousands of JVM calls, which is slower than executing them on a moderately sized table.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, inline, posexplode

from hazecast.feature_sets import FeatureSet
from hazecast.functions.names import (
    quoted,
    string_array_literal,
    text_literal,
    to_double_array,
)


def with_sql(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def melt(
    df: DataFrame, keys: Sequence[Column | str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot `columns` into rows containing the `keys`, the column index `slot` and its `value`.

    Grouping by index is faster than grouping by name; use `slot_name` to recover the name afterwards.
    """
    return df.select(*keys, posexplode(to_double_array(columns)).alias("slot", "value"))


def slot_name(columns: Sequence[str], slot_col: str = "slot") -> Column:
    return get(string_array_literal(columns), col(slot_col))


def aggregate_each(
    df: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
    name_col: str,
    build_aggregates: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Compute the SQL aggregates from `build_aggregates` for each of `names`, returning one row per group and name.

    The name is stored in `name_col`. Aggregation runs in wide format and only the result is unpivoted, so each
    input row needs just one group lookup.
    """

    def build_struct_sql(name: str) -> str:
        fields = {name_col: text_literal(name), **build_aggregates(name)}
        return (
            f"struct({', '.join(f'{sql} as {alias}' for alias, sql in fields.items())})"
        )

    entries = expr(f"array({', '.join(map(build_struct_sql, names))}) as entries")
    return df.groupBy(*keys).agg(entries).select(*keys, inline("entries"))


def pack(df: DataFrame, feature_set: FeatureSet) -> DataFrame:
    """Pack each group of history features and labels into an array column, placed after all other columns."""
    groups = (*feature_set.groups, *feature_set.label_groups)
    packed_columns = {name for group in groups for name in group.members}
    return df.selectExpr(
        *(quoted(name) for name in df.columns if name not in packed_columns),
        *(
            f"array({', '.join(group.members)}) as {group.packed_name}"
            for group in groups
        ),
    )
