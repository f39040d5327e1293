"""Data quality metrics. Each aggregates before shuffling, so frequent values do not cause skew."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from refinery.functions.casts import convert
from refinery.functions.digests import row_digest, text_digest
from refinery.functions.logic import all_of, any_of, total
from refinery.functions.strings import LIST_SEPARATOR, alphanumeric, is_present
from refinery.operators.cleaning import strip_non_alphanumeric
from refinery.operators.combine import union_labelled, union_sparse

_DIGEST_BYTES = 32


def negative_null_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with each ``<column>_negative_count``, then each ``<column>_null_count``. No count is null."""
    checks = {f"{name}_negative_count": col(name) < 0 for name in columns}
    checks |= {f"{name}_null_count": col(name).isNull() for name in columns}
    # Spark pushes this filter down below any flattening or deduplication, so those steps process few rows.
    invalid_rows = df.filter(any_of(checks.values()))
    return invalid_rows.agg(
        *(count_if(condition).alias(name) for name, condition in checks.items())
    )


def get_rejected_rows(
    raw: DataFrame,
    numeric_columns: Sequence[str],
    target_types: Mapping[str, str],
    lists: Sequence[str] = (),
) -> DataFrame:
    """Return the raw rows dropped by casting, ``drop_negative`` on ``numeric_columns`` and exploding ``lists``.

    ``reasons`` lists each invalid column as ``column:reason``, where the reason is null, overflow or negative.
    """

    def get_rejection_reason(name: str) -> Column:
        converted = (
            convert(raw.schema[name], target_types[name])
            if name in target_types
            else col(name)
        )
        return (
            when(col(name).isNull(), f"{name}:null")
            .when(converted.isNull(), f"{name}:overflow")
            .when(converted < 0, f"{name}:negative")
        )

    null_list_reasons = (when(col(name).isNull(), f"{name}:null") for name in lists)
    reasons = concat_ws(
        LIST_SEPARATOR,
        *(get_rejection_reason(name) for name in numeric_columns),
        *null_list_reasons,
    )
    return raw.withColumn("reasons", reasons).filter(col("reasons") != "")


def build_inventory(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per dataset with its ``dataset_name``, ``num_rows`` and ``column_names``."""

    def describe_dataset(df: DataFrame) -> DataFrame:
        column_names = lit(LIST_SEPARATOR.join(df.columns))
        return df.agg(count("*").alias("num_rows"), column_names.alias("column_names"))

    return union_labelled(
        {name: describe_dataset(df) for name, df in datasets.items()}, "dataset_name"
    )


def count_cast_failures(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Count existing nulls, failed casts and successful casts for each column in ``target_types``."""

    def build_cast_metrics(name: str, type_name: str) -> Column:
        converted_count = count(convert(df.schema[name], type_name))
        return struct(
            lit(name).alias("column_name"),
            lit(type_name).alias("target_type"),
            (count("*") - count(name)).alias("null_before"),
            (count(name) - converted_count).alias("failed"),
            converted_count.alias("converted"),
        )

    metrics = array(
        *(
            build_cast_metrics(name, type_name)
            for name, type_name in target_types.items()
        )
    )
    return df.agg(metrics.alias("columns")).select(inline("columns"))


def profile_merge_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of null and uniqueness metrics for a candidate merge key."""
    rows_per_key = col("count")
    duplicate_key_count = count_if(rows_per_key > 1)
    key_counts = df.groupBy(*keys).count()
    return key_counts.agg(
        total(rows_per_key).alias("num_rows"),
        total(when(any_of(col(key).isNull() for key in keys), rows_per_key)).alias(
            "null_key_rows"
        ),
        count("*").alias("num_keys"),
        duplicate_key_count.alias("repeated_keys"),
        coalesce(F.max(rows_per_key), lit(0)).alias("max_rows_per_key"),
        (duplicate_key_count == 0).alias("is_unique"),
    )


def find_id_collisions(df: DataFrame, column: str) -> DataFrame:
    """Return one row per cleaned id that two or more distinct raw ids map to."""
    raw_id_counts = df.filter(col(column).isNotNull()).groupBy(column).count()
    clean_id_stats = raw_id_counts.groupBy(alphanumeric(column).alias("clean_id")).agg(
        count("*").alias("raw_ids"),
        F.sum("count").alias("num_rows"),
        F.min(column).alias("first_raw_id"),
        F.max(column).alias("last_raw_id"),
    )
    return clean_id_stats.filter(col("raw_ids") > 1)


def count_duplicates(
    df: DataFrame, id_columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return one row counting all rows, distinct rows before and after id cleaning, and keys with conflicting rows."""
    group_columns = list(dict.fromkeys([*id_columns, *keys]))
    payload_digest = row_digest(
        field for field in df.schema if field.name not in group_columns
    )
    raw_counts = df.groupBy(*group_columns, payload_digest.alias("_rest")).agg(
        count("*").alias("copies")
    )
    cleaned_counts = (
        strip_non_alphanumeric(raw_counts, id_columns)
        .groupBy(*group_columns, "_rest")
        .agg(F.sum("copies").alias("copies"), count("*").alias("spellings"))
    )
    key_counts = cleaned_counts.groupBy(*keys).agg(
        F.sum("copies").alias("copies"),
        F.sum("spellings").alias("spellings"),
        count("*").alias("records"),
    )
    has_conflict = all_of(col(key).isNotNull() for key in keys) & (col("records") > 1)
    return key_counts.agg(
        total("copies").alias("num_rows"),
        total("spellings").alias("distinct_rows"),
        total("records").alias("distinct_after_cleaning"),
        count_if(has_conflict).alias("conflicting_keys"),
    )


def count_orphans(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return one row counting ``child`` rows with a missing foreign key or a cleaned id not found in ``parent``."""
    tagged_ids = union_sparse(
        child.select(alphanumeric(column).alias("id"), lit(True).alias("refers")),
        parent.select(alphanumeric(column).alias("id"), lit(True).alias("defines")),
    )
    id_counts = tagged_ids.groupBy("id").agg(
        count("refers").alias("uses"), count("defines").alias("records")
    )
    is_orphan = is_present("id") & (col("records") == 0)
    return id_counts.agg(
        total("uses").alias("num_rows"),
        total(when(~is_present("id"), col("uses"))).alias("missing_rows"),
        total(when(is_orphan, col("uses"))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_ids"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null, exact distinct, empty-string and negative counts per column, including nested fields.

    All columns are profiled in a single scan, and long strings are hashed before the shuffle.
    """
    leaf_types = dict(_leaf_types(df.schema))
    unpivoted = df.select(
        inline(
            array(
                *(_normalize_value(name, dtype) for name, dtype in leaf_types.items())
            )
        )
    )
    column_names = df.sparkSession.range(1).select(
        explode(lit(list(leaf_types))).alias("column_name")
    )
    value_counts = union_sparse(
        unpivoted.groupBy(*unpivoted.columns).count(), column_names
    )

    def restrict_to_type(type_class: type[DataType], metric: Column) -> Column:
        matching_columns = [
            name for name, dtype in leaf_types.items() if isinstance(dtype, type_class)
        ]
        return when(col("column_name").isin(matching_columns), metric)

    def count_rows_where(condition: Column) -> Column:
        return total(when(condition, col("count")))

    return value_counts.groupBy("column_name").agg(
        count_rows_where(col("value").isNull()).alias("null_count"),
        count("value").alias("distinct_count"),
        restrict_to_type(StringType, count_rows_where(col("length") == 0)).alias(
            "empty_count"
        ),
        restrict_to_type(StringType, F.max("length").cast("bigint")).alias(
            "max_length"
        ),
        restrict_to_type(NumericType, count_rows_where(col("negative"))).alias(
            "negative_count"
        ),
        (count("value") == 0).alias("all_null"),
    )


def _leaf_types(schema: StructType, prefix: str = "") -> Iterator[tuple[str, DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaf_types(field.dataType, f"{prefix}{field.name}.")
        else:
            yield f"{prefix}{field.name}", field.dataType


def _normalize_value(name: str, dtype: DataType) -> Column:
    """Convert a value of any type to a common struct: column name, grouping key, length and negative flag."""
    is_numeric = isinstance(dtype, NumericType)
    # Adding zero normalizes -0.0 to 0.0.
    text = (col(name) + 0 if is_numeric else col(name)).cast("string")
    grouping_key = when(
        octet_length(text) < _DIGEST_BYTES, text.cast("binary")
    ).otherwise(text_digest(text))
    return struct(
        lit(name).alias("column_name"),
        grouping_key.alias("value"),
        length(text).alias("length"),
        (col(name) < 0 if is_numeric else lit(False)).alias("negative"),
    )
