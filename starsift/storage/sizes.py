"""Estimate the size of a table, both on disk and decoded in memory.

Repetitive data can be thousands of times smaller on disk than in memory, so only the decoded size
shows whether a table is safe to broadcast.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

ROW_COUNT = "count(1)"

_FIELD_BYTES = 8
_SIZE_CACHE_MAX_ENTRIES = 1024
_MAX_CONCURRENT_BYTES = 64 * 1024 * 1024
_SIMPLE_COLUMN_PATTERN = re.compile(r"(\w+)(?: AS \w+)?")

_decoded_size_cache: dict[tuple, int] = {}


def estimate_size_in_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file size for a stored table."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def can_run_concurrently(table: DataFrame, num_jobs: int) -> bool:
    """Return whether a table is small enough for concurrent jobs, which multiply disk usage."""
    return estimate_size_in_bytes(table) * num_jobs <= _MAX_CONCURRENT_BYTES


def decoded_size(table: DataFrame) -> int:
    """Compute the decoded size in a single task. Intended for tables that are small on disk."""
    cache_key = (
        table.semanticHash(),
        estimate_size_in_bytes(table),
        hash(tuple(table.inputFiles())),
    )
    size = _decoded_size_cache.get(cache_key)
    if size is None:
        size_exprs = [
            _byte_size_sql(_quote_identifier(field.name), field.dataType)
            for field in table.schema
        ]
        size = (
            table.coalesce(1)
            .selectExpr(f"sum({' + '.join(size_exprs)})")
            .collect()[0][0]
            or 0
        )
        if len(_decoded_size_cache) >= _SIZE_CACHE_MAX_ENTRIES:
            _decoded_size_cache.clear()
        _decoded_size_cache[cache_key] = size
    return size


def build_size_aggregates(schema: StructType) -> list[str]:
    """Build the SQL aggregates for `estimate_size_from_metrics`. They are cheap to evaluate."""
    size_exprs = (
        _byte_size_sql(_quote_identifier(field.name), field.dataType)
        for field in schema
    )
    return [
        ROW_COUNT,
        *(
            f"sum({expr})"
            for expr in size_exprs
            if not expr.isdigit() and "->" not in expr
        ),
    ]


def estimate_size_from_metrics(
    df: DataFrame, metrics: Mapping[str, int | None]
) -> int | None:
    """Return an upper bound on the decoded size of a DataFrame derived from a stored table.

    `metrics` holds the results of `build_size_aggregates` for that table. `df` may filter the
    table, rename or drop columns, and add fixed-width columns. Returns None for any other plan.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    project_list = plan.projectList() if plan.nodeName() == "Project" else None
    for node_name in ("Project", "Filter"):
        plan = plan.child() if plan.nodeName() == node_name else plan
    if ROW_COUNT not in metrics or not plan.children().isEmpty():
        return None
    size = 0
    for index, field in enumerate(df.schema):
        if (size_expr := _byte_size_sql("", field.dataType)).isdigit():
            size += int(size_expr) * metrics[ROW_COUNT]
            continue
        source_match = _SIMPLE_COLUMN_PATTERN.fullmatch(
            project_list.apply(index).sql() if project_list else field.name
        )
        metric_key = (
            source_match
            and f"sum({_byte_size_sql(_quote_identifier(source_match[1]), field.dataType)})"
        )
        if metric_key not in metrics:
            return None
        size += metrics[metric_key] or 0
    return size


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression for the in-memory size of a value, in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_size = f"octet_length({expr})"
    elif isinstance(data_type, StructType):
        payload_size = " + ".join(
            _byte_size_sql(f"{expr}.{_quote_identifier(f.name)}", f.dataType)
            for f in data_type
        )
    elif not isinstance(data_type, ArrayType):
        return str(_FIELD_BYTES)
    elif (element_size := _byte_size_sql("item", data_type.elementType)).isdigit():
        payload_size = f"{element_size}L * array_size({expr})"
    else:
        payload_size = f"aggregate({expr}, 0L, (total, item) -> total + {element_size})"
    return f"{_FIELD_BYTES}L + coalesce({payload_size}, 0)"
