"""Compare two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, least, struct, when

# Floating-point sums vary with summation order, but by far less than this relative tolerance.
_FLOAT_TOLERANCE = 1e-9


def diff_by_key(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the keys of changed rows with ``change_kind`` and comma-separated ``changed_columns``.

    ``change_kind`` is 'insert' for a key only in ``new_df``, 'delete' for one only in ``old_df``,
    and 'update' otherwise. Keys must be unique on each side. Comparisons are null-safe, including
    on keys, and a missing row is treated as all nulls.
    """
    dtypes = dict(new_df.dtypes)

    def pack_structs(df: DataFrame, alias: str) -> DataFrame:
        return df.select(struct(*keys).alias("key"), struct(*compare_cols).alias(alias))

    def is_unchanged(col_name: str) -> Column:
        old_value = col("old")[col_name]
        new_value = col("new")[col_name]
        if dtypes[col_name] != "double":
            return old_value.eqNullSafe(new_value)
        tolerance = _FLOAT_TOLERANCE * (1 + least(F.abs(old_value), F.abs(new_value)))
        return old_value.eqNullSafe(new_value) | (
            F.abs(old_value - new_value) < tolerance
        )

    changed_cols = (
        when(is_unchanged(name), None).otherwise(name) for name in compare_cols
    )
    change_kind = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return (
        pack_structs(old_df, "old")
        .join(pack_structs(new_df, "new"), "key", "full")
        .withColumns(
            {
                "change_kind": change_kind,
                "changed_columns": concat_ws(",", *changed_cols),
            }
        )
        .filter("change_kind != 'update' OR changed_columns != ''")
        .select("key.*", "change_kind", "changed_columns")
    )
