"""Run user-supplied SQL against the tables, including statements that modify them.

Parquet tables support neither UPDATE and DELETE nor key constraints. Each modification is therefore rewritten as a
query for the affected rows, which are validated against the constraints and then written in a single
:class:`~cobiota.store.Change`. A batch of parameter rows becomes a table that the statement is joined to; see
:mod:`cobiota.operators.bound_rows`.
"""

from __future__ import annotations

import warnings
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobiota.jobs import constraints
from cobiota.jobs.constraints import (
    StatementRejectedError,
    load_related_rows,
    raise_on_violations,
    validate_no_orphans,
)
from cobiota.jobs.deletions import get_cascade_keys
from cobiota.operators import bound_rows
from cobiota.operators.bound_rows import BOUND, TURN, Selection
from cobiota.operators.edges import recount_networks
from cobiota.operators.integrity import validate_rows
from cobiota.plans.combine import run_concurrently
from cobiota.plans.numbering import number_rows
from cobiota.plans.scratch import stage_with_metric, scratch_scope, stage
from cobiota.plans.syntax import Statement
from cobiota.schema import PARENT_TABLES, PRIMARY_KEYS, TABLE_SCHEMAS, Tables
from cobiota.store import Change, Store

Values = Mapping | Sequence | None

# Sentinel passed instead of one row of values: the statement reads its parameters from the parameter table's view.
_ALL_BOUND = object()


class _WritePlan(NamedTuple):
    """Affected row counts per table and the pending writes of a validated statement."""

    counts: dict[str, int]
    writes: list[Callable[[Change], None]]


def run_sql(
    spark: SparkSession, tables: Tables, statement: str, values: Values = None
) -> DataFrame:
    """Run Spark SQL with the seven tables registered as temp views of the same name.

    ``values`` are bound to ``:name`` or ``?`` parameter markers and never interpolated into the SQL. A query returns
    its rows. Other statements go through :func:`execute_modification` and return ``n_changed`` by ``table_name``.
    """
    if _parse_statement(spark, statement).parts()[0] == "query":
        _register_temp_views(tables)
        return spark.sql(statement, args=_to_sql_args(values))
    if not isinstance(tables, Store):
        raise StatementRejectedError("only the tables of a store can be changed")
    return change_counts_to_df(spark, execute_modification(tables, statement, [values]))


def change_counts_to_df(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """Convert the counts from :func:`execute_modification` to a DataFrame of ``table_name`` and ``n_changed``."""
    return spark.createDataFrame(
        list(counts.items()), "table_name string, n_changed bigint"
    )


def execute_modification(
    store: Store,
    statement: str,
    rows: Sequence[Values] | DataFrame = (None,),
    order_by: Sequence[str] = (),
) -> dict[str, int]:
    """Run an INSERT, UPDATE, DELETE or DROP TABLE for each parameter row and return affected row counts per table.

    ``rows`` is a list of any length, or a DataFrame processed in ``order_by`` order. A ``:name`` marker binds to the
    column of that name and the n-th ``?`` to the n-th column. Results and counts match sequential execution, where
    each row sees the changes made by earlier rows, but the batch is applied with joins and the table is rewritten
    once. Execution falls back to row by row, with a warning, only if Spark cannot join the statement to the batch
    or if an UPDATE or DELETE has a subquery on a table that it modifies.

    The batch is all-or-nothing: :class:`StatementRejectedError` is raised if any row would violate a primary key,
    foreign key or edge endpoint constraint. Existing violations fail an UPDATE only in the columns that it sets.
    Deleting a study or network cascades to its dependent rows, and networks whose edges change are recounted.
    """
    parsed = _parse_statement(store.spark, statement)
    operation, parts = parsed.parts()
    if operation in (None, "query"):
        raise StatementRejectedError(
            "expected a query, INSERT INTO, UPDATE, DELETE FROM or DROP TABLE"
        )
    if isinstance(rows, DataFrame) and not order_by:
        raise ValueError(
            "the rows of a DataFrame have no order of their own; name one in order_by"
        )
    name = parts["table"].lower()
    if name not in TABLE_SCHEMAS or not store.open(complete=False).table(name).exists():
        if parts.get("if_exists"):
            return {}
        raise StatementRejectedError(f"there is no table {name}")

    with scratch_scope():
        _register_temp_views(store)
        if not isinstance(rows, DataFrame) and len(rows) <= 1:
            return _execute_statement(store, parsed, rows[0]) if rows else {}
        if operation == "drop":
            raise StatementRejectedError("a table can be dropped only once")
        if (counts := _execute_batch(store, parsed, rows, order_by)) is not None:
            return counts
        warnings.warn(
            "this statement cannot be joined to its bound rows, so it runs once for each of them"
        )
        return _execute_row_by_row(
            store, parsed, _iter_parameter_rows(parsed, rows, order_by)
        )


def _execute_batch(
    store: Store,
    parsed: Statement,
    rows: Sequence[Values] | DataFrame,
    order_by: Sequence[str],
) -> dict[str, int] | None:
    """Execute the statement as a join against ``rows``. Return None without writing if that is not possible."""
    (operation, parts), (sql, markers) = parsed.parts(), parsed.with_markers(
        f"({BOUND}._value_{{}})"
    )
    affected = (
        set()
        if operation == "insert"
        else _get_affected_tables(operation, parts["table"].lower())
    )
    if parts["table"].lower() == "edges" and bound_rows.extract_sql_tokens(sql) & {
        "node_num",
        "edge_num",
    }:
        affected.add("networks")
    if (
        affected & parsed.tables_read()
        or (params := _build_parameter_table(store.spark, rows, markers, order_by))
        is None
    ):
        return None
    params.createOrReplaceTempView(BOUND)
    try:
        plan = _plan_statement(store, Statement(store.spark, sql), _ALL_BOUND)
    except AnalysisException:
        return None
    return _stored(store, plan)


def _build_parameter_table(
    spark: SparkSession,
    rows: Sequence[Values] | DataFrame,
    markers: list[str | int],
    order_by: Sequence[str],
) -> DataFrame | None:
    """Return each row's sequence number and one column per marker, or None if a marker's values have no common type."""
    value_cols = [f"_value_{i}" for i in range(len(markers))]
    if isinstance(rows, DataFrame):
        values = rows.select(
            F.struct(*order_by), *[rows[marker] for marker in markers]
        ).toDF("_order", *value_cols)
        return number_rows(values, values.columns, TURN).select(TURN, *value_cols)
    try:
        arrays = {
            name: pa.array([row[marker] for row in rows])
            for name, marker in zip(value_cols, markers)
        }
    except pa.ArrowException:
        return None
    except (LookupError, TypeError):
        raise StatementRejectedError(
            f"every bound row needs a value for each of the {len(markers)} markers"
        ) from None
    typed_arrays = {
        name: values for name, values in arrays.items() if values.null_count < len(rows)
    }
    params = stage(
        spark.createDataFrame(pa.table({TURN: range(len(rows)), **typed_arrays}))
    )
    return params.select(
        TURN,
        *[
            F.expr(name if name in typed_arrays else "NULL").alias(name)
            for name in value_cols
        ],
    )


def _iter_parameter_rows(
    parsed: Statement, rows: Sequence[Values] | DataFrame, order_by: Sequence[str]
) -> Iterable[Values]:
    if not isinstance(rows, DataFrame):
        return rows
    markers = parsed.with_markers("")[1]
    params = (
        _build_parameter_table(rows.sparkSession, rows, markers, order_by)
        .orderBy(TURN)
        .drop(TURN)
    )
    return (
        row if 0 in markers else dict(zip(markers, row))
        for row in params.toLocalIterator()
    )


def _execute_row_by_row(
    store: Store, parsed: Statement, rows: Iterable[Values]
) -> dict[str, int]:
    """Run the statement once per row on a copy of the relevant tables, and commit only if no row is rejected."""
    operation, parts = parsed.parts()
    name, totals = parts["table"].lower(), Counter()
    affected = _get_affected_tables(operation, name) | (
        {"networks"} if name == "edges" else set()
    )
    related = {
        other
        for other, parents in PARENT_TABLES.items()
        if name in parents or other in PARENT_TABLES[name]
    }
    existing = {table for table in TABLE_SCHEMAS if store.table(table).exists()}
    temp_store = Store.trial(store.spark).restore(
        store, existing & (affected | related | parsed.tables_read())
    )
    try:
        for values in rows:
            with scratch_scope():
                _register_temp_views(temp_store)
                totals.update(_execute_statement(temp_store, parsed, values))
    finally:
        _register_temp_views(store)
    with store.change() as change:
        for table in existing & affected:
            store.table(table).overwrite(temp_store[table], change)
    return {
        table: n_changed for table, n_changed in totals.items() if table in existing
    }


def _get_affected_tables(operation: str, name: str) -> set[str]:
    cascades = {"studies": set(TABLE_SCHEMAS), "networks": {"networks", "edges"}}
    return cascades.get(name, {name}) if operation == "delete" else {name}


def _execute_statement(
    store: Store, parsed: Statement, values: Values
) -> dict[str, int]:
    operation, parts = parsed.parts()
    if operation == "drop":
        return _drop_table(store, parts["table"].lower())
    return _stored(store, _plan_statement(store, parsed, values))


def _plan_statement(store: Store, parsed: Statement, values: Values) -> _WritePlan:
    operation, parts = parsed.parts()
    planner = {"insert": _plan_insert, "update": _plan_update, "delete": _plan_delete}[
        operation
    ]
    return planner(store, parts.pop("table").lower(), values, **parts)


def _stored(store: Store, plan: _WritePlan) -> dict[str, int]:
    with store.change() as change:
        run_concurrently(
            store.spark, *[partial(write, change) for write in plan.writes]
        )
    return plan.counts


def _plan_insert(
    store: Store, name: str, values: Values, columns: list[str], query: str
) -> _WritePlan:
    dtypes = dict(store[name].dtypes)
    schema_cols = [field.split()[0] for field in TABLE_SCHEMAS[name].split(",")]
    targets = _resolve_columns(store, name, columns) or schema_cols
    order_cols = [TURN] if values is _ALL_BOUND else []
    casts = [
        F.expr(col if col in targets else "NULL").cast(dtype).alias(col)
        for col, dtype in dtypes.items()
    ]

    def conform_to_schema(rows: DataFrame) -> DataFrame:
        return rows.toDF(*targets, *order_cols).select(*casts, *order_cols)

    if values is not _ALL_BOUND:
        incoming = conform_to_schema(store.spark.sql(query, args=_to_sql_args(values)))
    elif name in Statement(store.spark, query).tables_read():
        incoming = bound_rows.evaluate_insert_sequentially(
            store[name], name, query, conform_to_schema
        )
    else:
        incoming = bound_rows.evaluate_insert(store.spark, query, conform_to_schema)
    new_rows, n_inserted = stage_with_metric(stage, incoming.drop(TURN), F.count("*"))
    raise_on_violations(
        validate_rows(name, new_rows, load_related_rows(store, name, new_rows))
    )
    writes = [partial(store.table(name).append, new_rows)]
    if name == "edges":
        keys = stage(new_rows.select("network_id").distinct())
        writes.append(
            partial(
                _update_network_counts,
                store,
                keys,
                store.table(name).matching(keys).unionByName(new_rows),
            )
        )
    return _WritePlan({name: n_inserted}, writes)


def _plan_update(
    store: Store,
    name: str,
    values: Values,
    alias: str,
    assignments: list[tuple[str, str]],
    where: str,
) -> _WritePlan:
    table = store[name]
    targets = _resolve_columns(store, name, [target for target, _ in assignments])
    set_exprs = {target: expr for target, (_, expr) in zip(targets, assignments)}
    if values is _ALL_BOUND:
        constrained_cols = constraints.constrained_columns(name)
        cols_to_validate = (
            set() if constrained_cols.isdisjoint(targets) else constrained_cols
        )
        selection = Selection.of(
            table,
            alias or name,
            where,
            [*targets, *set_exprs.values(), *cols_to_validate],
        )
        flagged, steps = bound_rows.evaluate_update(
            selection, set_exprs, every_step=bool(cols_to_validate)
        )
        if cols_to_validate:
            constraints.validate_update_steps(store, name, steps, targets)
    else:
        flagged = _flag_matching_rows(table, alias or name, where, values, set_exprs)

    dtypes = dict(table.dtypes)
    is_matched = F.col("_hits") > 0
    new_values = {
        t: F.when(is_matched, F.col(f"_new_{t}").cast(dtypes[t])).otherwise(F.col(t))
        for t in targets
    }
    new_state = flagged.withColumns(new_values | {"_old": F.struct(*dtypes)}).select(
        *dtypes, "_old", "_hits"
    )
    updated, n_updated = stage_with_metric(
        stage, new_state.filter(is_matched), F.zeroifnull(F.sum("_hits"))
    )
    if not constraints.constrained_columns(name).isdisjoint(targets):
        existing = load_related_rows(store, name, updated) | {
            name: new_state.filter(~is_matched)
        }
        raise_on_violations(
            validate_rows(name, updated.select(*dtypes), existing, targets)
        )
    if set(targets) & set(PRIMARY_KEYS.get(name, [])):
        validate_no_orphans(store, name, updated.select("_old.*"), new_state)
    key_cols = store.table(name).key
    keys = updated.select(*key_cols).union(updated.select("_old.*").select(*key_cols))
    return _WritePlan({name: n_updated}, _plan_rewrites(store, name, keys, new_state))


def _plan_delete(
    store: Store, name: str, values: Values, alias: str, where: str
) -> _WritePlan:
    if values is _ALL_BOUND:
        flagged = bound_rows.evaluate_delete(
            Selection.of(store[name], alias or name, where)
        )
    else:
        flagged = _flag_matching_rows(store[name], alias or name, where, values, {})
    deleted, n_deleted = stage_with_metric(
        stage, flagged.filter("_hits > 0"), F.count("*")
    )
    keys, remaining, child_keys = (
        deleted.select(*store.table(name).key),
        flagged.filter("_hits = 0"),
        {},
    )
    if name in ("studies", "networks"):
        child_keys = get_cascade_keys(store, keys.dropna().distinct())
        del child_keys[name]
    else:
        validate_no_orphans(store, name, deleted, remaining)

    counts = run_concurrently(
        store.spark,
        *[store.table(table).matching(child_keys[table]).count for table in child_keys],
    )
    cascade = [
        partial(store.table(table).delete, child_keys[table]) for table in child_keys
    ]
    return _WritePlan(
        {name: n_deleted, **dict(zip(child_keys, counts))},
        _plan_rewrites(store, name, keys, remaining) + cascade,
    )


def _drop_table(store: Store, name: str) -> dict[str, int]:
    validate_no_orphans(store, name, store[name])
    n_rows = store[name].count()
    store.table(name).drop()
    store.spark.catalog.dropTempView(name)
    return {name: n_rows}


def _flag_matching_rows(
    table: DataFrame,
    alias: str,
    where: str,
    values: Values,
    set_exprs: Mapping[str, str],
) -> DataFrame:
    """Add ``_hits`` (1 if the row matches ``where``, else 0) and a ``_new_<column>`` for each SET expression."""
    table.createOrReplaceTempView("_changing")
    projections = "".join(
        f"({expr}\n) AS _new_{target}, " for target, expr in set_exprs.items()
    )
    query = f"SELECT *, {projections}int(({where or 'true'}\n) IS TRUE) AS _hits FROM _changing AS {alias}"
    return table.sparkSession.sql(query, args=_to_sql_args(values))


def _plan_rewrites(
    store: Store, name: str, keys: DataFrame, new_state: DataFrame
) -> list[Callable[[Change], None]]:
    """Return the writes that replace the rows of the studies or networks in ``keys`` with those in ``new_state``."""
    keys, (key_col,) = stage(keys.distinct()), keys.columns
    rows = new_state.join(
        keys.toDF("_key"), F.col(key_col).eqNullSafe(F.col("_key")), "left_semi"
    )
    count_updates = (
        [partial(_update_network_counts, store, keys, rows)] if name == "edges" else []
    )
    return [partial(store.table(name).replace, keys, rows), *count_updates]


def _update_network_counts(
    store: Store, keys: DataFrame, edges: DataFrame, change: Change
) -> None:
    networks = store.table("networks")
    if networks.exists():
        networks.replace(keys, recount_networks(networks.matching(keys), edges), change)


def _resolve_columns(store: Store, name: str, columns: list[str]) -> list[str]:
    columns = [column.lower() for column in columns]
    if len(set(columns) & set(store[name].columns)) != len(columns):
        raise StatementRejectedError(
            f"expected distinct columns of {name}, not {', '.join(columns)}"
        )
    return columns


def _register_temp_views(tables: Tables) -> None:
    for name in TABLE_SCHEMAS:
        if not isinstance(tables, Store) or tables.table(name).exists():
            tables[name].createOrReplaceTempView(name)
        else:
            tables.spark.catalog.dropTempView(name)


def _to_sql_args(values: Values) -> dict | list:
    return dict(values) if isinstance(values, Mapping) else list(values or [])


def _parse_statement(spark: SparkSession, statement: str) -> Statement:
    try:
        return Statement(spark, statement)
    except ParseException as error:
        raise StatementRejectedError(str(error).strip()) from error
