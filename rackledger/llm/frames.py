"""DataFrame utilities shared by the operators."""

import json
import pickle
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, lit, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rackledger.sources.storage import store_table

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = 1 << 20


def quoted_column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sortable_columns(df: DataFrame) -> list[Column]:
    """Return the columns Spark can sort by. Using them as tie-breakers makes results independent of row order."""
    return [
        quoted_column(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]


def collection_literal(value: list | dict, dtype: str) -> Column:
    """Build an array or map literal, passing it to the JVM in a single call regardless of its size."""
    return from_json(lit(json.dumps(value)), dtype)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row. Inside a lambda, Spark would evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]


def checkpoint_to_table(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a table in the shared directory and let Spark clean up the upstream shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return store_table(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its code. Each worker deserialises it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickledFunction(value))


class _PickledFunction:
    def __init__(self, value: object):
        self.packed = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.packed,)


def map_rows(
    df: DataFrame,
    keep_cols: Sequence[Column | str],
    input_cols: Sequence[Column | str],
    func: Callable,
    schema: str,
) -> DataFrame:
    """Apply `func` to each row's `input_cols` and return `keep_cols` followed by the fields of the resulting tuple.

    Rows are converted to Python objects in chunks of about 1 MB, so memory use does not grow with Spark's batch size.
    """
    added_schema = StructType.fromDDL(schema)
    output_schema = StructType(
        df.select(*keep_cols).schema.fields + added_schema.fields
    )
    arrow_types = to_arrow_schema(added_schema).types
    names = output_schema.names
    num_keep_cols = len(keep_cols)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_rows = max(1, len(batch) * _BATCH_BYTES // max(batch.nbytes, 1))
            for start in range(0, len(batch), chunk_rows):
                columns = batch.slice(start, chunk_rows).columns
                outputs = zip(
                    *map(
                        func,
                        *(values.to_pylist() for values in columns[num_keep_cols:]),
                    )
                )
                yield pa.record_batch(
                    [*columns[:num_keep_cols], *map(pa.array, outputs, arrow_types)],
                    names,
                )

    selected = df.select(*keep_cols, *input_cols)
    return selected.toDF(*(f"c{i}" for i in range(len(selected.columns)))).mapInArrow(
        map_batches, output_schema
    )
