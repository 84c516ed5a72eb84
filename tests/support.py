"""Helpers for building test DataFrames and comparing results with their SQL definitions."""

import math
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources.raw import SCHEMAS


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def make_df(spark: SparkSession, schema: str, *rows: dict) -> DataFrame:
    """Build a DataFrame from rows, given a DDL schema or a raw table name. Omitted columns are null."""
    struct_type = StructType.fromDDL(SCHEMAS.get(schema, schema))
    assert all(
        set(row) <= set(struct_type.names) for row in rows
    ), "a row names an unknown column"
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values if exactly one column is named, otherwise sorted tuples. Nulls sort last."""
    rows = _table_to_tuples(df.select(*columns or ["*"]).toArrow())
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_matches_sql(
    result: DataFrame, data_dir: str, statement: str, ignore: Collection[str] = ()
) -> None:
    """Assert that column names, types and rows (in any order) match the SQL output, after dropping ``ignore`` columns."""
    actual = result.drop(*ignore).toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(_table_to_tuples(actual), key=_sort_key),
        sorted(_table_to_tuples(expected), key=_sort_key),
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _iter_plan_nodes(node) -> Iterator[str]:
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _iter_plan_nodes(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _iter_plan_nodes(node.plan())
    elif name != "ReusedExchange":
        yield node.simpleString(1000)
        for index in range(node.children().size()):
            yield from _iter_plan_nodes(node.children().apply(index))


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after AQE, one operator per line. Reused exchanges appear once."""
    df.collect()
    return "\n".join(_iter_plan_nodes(df._jdf.queryExecution().executedPlan()))


def evaluate_expression(
    spark: SparkSession, expression: Callable[..., Column], types: str, *cases: object
) -> list:
    """Evaluate the expression for each case, in order. A case is a value, or a tuple if ``types`` lists several types."""
    column_types = {f"v{n}": data_type for n, data_type in enumerate(types.split())}
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in {"place": "int", **column_types}.items()
    )
    rows = [
        dict(zip(column_types, case if len(column_types) > 1 else [case]), place=index)
        for index, case in enumerate(cases)
    ]
    table = (
        make_df(spark, schema, *rows)
        .select("place", expression(*map(col, column_types)).alias("result"))
        .toArrow()
    )
    return table.sort_by("place")["result"].to_pylist()


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


def capture_physical_plans(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Run ``action`` and return the physical plans of the queries it executes, including writes."""
    session = spark._jsparkSession

    def list_recent_executions() -> list:
        session.sparkContext().listenerBus().waitUntilEmpty()
        store = session.sharedState().statusStore()
        executions = store.executionsList(max(0, store.executionsCount() - 100), 100)
        return [executions.apply(index) for index in range(executions.size())]

    last_execution_id = max(
        (execution.executionId() for execution in list_recent_executions()), default=-1
    )
    action()
    return [
        execution.physicalPlanDescription()
        for execution in list_recent_executions()
        if execution.executionId() > last_execution_id
    ]


def list_data_files(directory: object) -> set[Path]:
    return {path for path in Path(str(directory)).rglob("part-*") if path.is_file()}


def is_close_count(estimate: int, exact_count: int) -> bool:
    return abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def is_close_quantile(
    estimate: float | None, probability: float, population: list[float]
) -> bool:
    """Return whether the estimate is within 0.5% rank error of the exact quantile."""
    if not population:
        return estimate is None
    sorted_values = sorted(population)
    size = len(population)
    min_rank = math.floor((probability - 0.005) * size)
    max_rank = math.ceil((probability + 0.005) * size) + 1
    return (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, size) - 1]
    )
