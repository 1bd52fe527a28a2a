"""Execute a statement for a table of bound parameters using joins, with the same result as row-by-row execution.

The bound rows are exposed as the view ``_bound``, with the sequence number ``_turn``, and the statement's clauses
reference their values as ``_bound.<column>``. As long as an UPDATE or DELETE does not read other rows of its table,
the result for a target row depends only on that row and the bound rows, so target rows can be processed in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobiota.plans.combine import union_all
from cobiota.plans.scratch import (
    AppendOnlyCheckpoint,
    RollingCheckpoint,
    stage_with_metric,
    stage,
)
from cobiota.plans.skew import lookup
from cobiota.plans.syntax import Statement

BOUND, TURN = "_bound", "_turn"
# Maximum number of bound rows folded into a single target row per iteration.
FOLD_ROWS = 100_000

_SUBQUERY_KEYWORDS = {"select", "table"}


def evaluate_insert(
    spark: SparkSession, query: str, conform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Evaluate ``query`` for each bound row, append the ``_turn`` column and apply ``conform`` to the result."""
    if rows := Statement(spark, query).single_rows():
        bound_queries = [
            f"{select}\n, {BOUND}.{TURN} FROM {BOUND} {where}" for select, where in rows
        ]
    else:
        bound_queries = [
            f"SELECT _new.*, {BOUND}.{TURN} FROM {BOUND}, LATERAL ({query}\n) AS _new"
        ]
    return union_all(conform(spark.sql(sql)) for sql in bound_queries)


def evaluate_insert_sequentially(
    existing: DataFrame,
    name: str,
    query: str,
    conform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run :func:`evaluate_insert` for a query that reads its own target table, such as an insert-if-not-exists.

    Each bound row sees the existing rows plus those inserted by earlier bound rows in the previous iteration. Every
    iteration finalizes at least one more bound row, and the loop ends at a fixed point. An insert-if-not-exists takes
    three iterations.
    """
    spark = existing.sparkSession
    checkpoint = RollingCheckpoint(keep=2)
    visible_rows_sql = f"SELECT {', '.join(existing.columns)} FROM _growing WHERE _since < {BOUND}.{TURN}"
    query = Statement(spark, query).with_table(name, visible_rows_sql)
    existing = existing.withColumn(TURN, F.lit(-1).cast("long"))
    inserted = existing.limit(0)
    while True:
        existing.union(inserted).withColumnRenamed(
            TURN, "_since"
        ).createOrReplaceTempView("_growing")
        previous = inserted
        inserted = checkpoint.stage(evaluate_insert(spark, query, conform))
        if inserted.exceptAll(previous).union(previous.exceptAll(inserted)).isEmpty():
            return inserted


@dataclass(frozen=True)
class Selection:
    """The rows of ``table``, aliased as ``alias``, that match one of the mutually exclusive ``conditions``.

    The statement depends only on the columns in ``read``. Rows are deduplicated on those columns into *versions*, keyed
    by the struct ``_version``, to avoid join fan-out between duplicate target rows and duplicate bound rows.
    """

    table: DataFrame
    alias: str
    conditions: list[str]
    read: list[str]

    @classmethod
    def of(
        cls,
        table: DataFrame,
        alias: str,
        where: str,
        extra_clauses: Collection[str] = (),
    ) -> Selection:
        """Build a selection whose versions include every column that ``where`` or ``extra_clauses`` may reference.

        Spark cannot extract join keys from an OR, such as one that matches two endpoints in either direction, so each
        branch gets a separate join.
        """
        read_columns = [
            name
            for name in table.columns
            if name in extract_sql_tokens(where, *extra_clauses)
        ]
        conditions = [where := f"({where or 'true'}\n)"]
        if branches := Statement(table.sparkSession, f"SELECT 1 WHERE {where}").cases(
            BOUND
        ):
            first, second = branches
            conditions = [
                f"{where} AND ({first})",
                f"{where} AND ({second}) AND ({first}) IS NOT TRUE",
            ]
        return cls(table, alias, conditions, read_columns or table.columns[:1])

    def versions(self) -> DataFrame:
        """Return the versions whose stored values match at least one bound row."""
        # A semi join stops at the first match, but does not support subqueries that reference both of its sides.
        join = (
            f", {BOUND} WHERE"
            if has_subquery(*self.conditions)
            else f"LEFT SEMI JOIN {BOUND} ON"
        )
        select = f"SELECT {', '.join(self.read)}"
        matched = union_all(
            self.query(self.table, select, f"{join} {condition}")
            for condition in self.conditions
        )
        return matched.distinct().withColumn("_version", F.struct(*self.read))

    def matches(self, versions: DataFrame) -> DataFrame:
        """Join ``versions`` to the matching bound rows with ``_turn > _after``, added as the struct ``_bound``."""
        select = f"SELECT {self.alias}.*, struct({BOUND}.*) AS {BOUND}"
        join = f", {BOUND} WHERE {TURN} > _after AND"
        return union_all(
            self.query(versions, select, f"{join} {condition}")
            for condition in self.conditions
        )

    def query(self, rows: DataFrame, select: str, suffix: str = "") -> DataFrame:
        rows.createOrReplaceTempView("_changing")
        return rows.sparkSession.sql(
            f"{select} FROM _changing AS {self.alias} {suffix}"
        )

    def with_outcomes(self, outcomes: DataFrame) -> DataFrame:
        """Left join the full table to the per-version ``outcomes``, setting ``_hits`` to 0 for unmatched rows."""
        join_keys = {f"_version_{name}": F.col("_version")[name] for name in self.read}
        outcomes = stage(outcomes.withColumns(join_keys).drop("_version"))
        join_condition = F.expr(
            " AND ".join(f"{name} <=> _version_{name}" for name in self.read)
        )
        # Stage the result: validation, the rewrite and the recount all read it, and would each repeat the shuffle.
        return stage(
            self.table.join(outcomes, join_condition, "left")
            .fillna(0, ["_hits"])
            .drop(*join_keys)
        )


def evaluate_delete(selection: Selection) -> DataFrame:
    """Return the table with ``_hits`` set to 1 for rows deleted by any bound row, regardless of order, else 0."""
    return selection.with_outcomes(
        selection.versions().select("_version", F.lit(1).alias("_hits"))
    )


def evaluate_update(
    selection: Selection, values: Mapping[str, str], every_step: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the table with ``_hits`` and a final ``_new_<column>`` for each of ``values``, plus the update history.

    If updates cannot change which bound rows match, a single join finds all matches. The last match is applied when
    the assignments read no assigned column; otherwise the matches are folded in order. If matches can change, or
    ``every_step`` is set, each iteration applies every row's next match. A history row holds a version's state after
    the sequence number ``_after``, with its previous state in the struct ``_from``.
    """
    stepwise = every_step or not extract_sql_tokens(*selection.conditions).isdisjoint(
        values
    )
    if extract_sql_tokens(*values.values()).isdisjoint(values) and not stepwise:
        apply_matches = _apply_last_match
    else:
        apply_matches = (
            _apply_next_match
            if stepwise or has_subquery(*values.values())
            else _fold_matches
        )

    initial_state = {
        "_after": F.lit(-1).cast("long"),
        "_hits": F.lit(0).cast("long"),
        "_open": F.lit(True),
    }
    versions, n_active = stage_with_metric(
        stage, selection.versions().withColumns(initial_state), F.count("*")
    )
    versions = versions.withColumn("_from", F.col("_version"))
    history = AppendOnlyCheckpoint(versions.limit(0))
    while n_active:
        updated = apply_matches(selection, selection.matches(versions), values).select(
            *versions.columns
        )
        updated, n_active = stage_with_metric(history.add, updated, F.count_if("_open"))
        versions = updated.filter("_open").withColumn(
            "_from", F.struct(*selection.read)
        )

    final_state = F.max_by(
        F.struct("_hits", *[F.col(name).alias(f"_new_{name}") for name in values]),
        "_after",
    )
    outcomes = (
        history.together()
        .groupBy("_version")
        .agg(final_state.alias("final"))
        .select("_version", "final.*")
    )
    return selection.with_outcomes(outcomes), history.together()


def extract_sql_tokens(*clauses: str) -> set[str]:
    """Return the lowercased word tokens in ``clauses``, a superset of the column names they reference."""
    return set(re.findall(r"\w+", " ".join(clauses).lower()))


def has_subquery(*clauses: str) -> bool:
    return not extract_sql_tokens(*clauses).isdisjoint(_SUBQUERY_KEYWORDS)


def _apply_last_match(
    selection: Selection, matches: DataFrame, values: Mapping[str, str]
) -> DataFrame:
    last_matches = _aggregate_by_version(
        matches,
        F.max_by(BOUND, f"{BOUND}.{TURN}").alias(BOUND),
        F.count("*").alias("_n"),
    )
    return _apply_assignments(selection, last_matches, values).withColumn(
        "_open", F.lit(False)
    )


def _apply_next_match(
    selection: Selection, matches: DataFrame, values: Mapping[str, str]
) -> DataFrame:
    next_matches = _aggregate_by_version(
        matches, F.min_by(BOUND, f"{BOUND}.{TURN}").alias(BOUND), F.lit(1).alias("_n")
    )
    return _apply_assignments(selection, next_matches, values)


def _apply_assignments(
    selection: Selection, matches: DataFrame, values: Mapping[str, str]
) -> DataFrame:
    rows = selection.query(
        matches, f"SELECT *, {_updated_row_sql(selection, values)} AS _new"
    )
    return _advance_row_state(rows, values, F.col(f"{BOUND}.{TURN}"))


def _fold_matches(
    selection: Selection, matches: DataFrame, values: Mapping[str, str]
) -> DataFrame:
    """Fold each version's matches in order, limited to the next ``FOLD_ROWS`` sequence numbers if it has too many."""
    sequence_number = F.col(f"{BOUND}.{TURN}")
    alias = selection.alias
    match_counts = matches.groupBy("_version").agg(
        F.count("*").alias("n"), (F.min(sequence_number) + FOLD_ROWS).alias("_until")
    )
    batch = lookup(
        matches,
        stage(match_counts.filter(F.col("n") > FOLD_ROWS).drop("n")),
        "_version",
        "left",
    )
    batch = batch.withColumn("_open", F.col("_until").isNotNull()).filter(
        ~F.col("_open") | (sequence_number < F.col("_until"))
    )
    grouped = _aggregate_by_version(
        batch,
        F.sort_array(F.collect_list(BOUND)).alias("_due"),
        F.count("*").alias("_n"),
    )

    # Inside the fold, the alias and each assigned column must resolve to the accumulated row. Lambda variables with
    # the same names shadow the stored columns.
    step_sql = _updated_row_sql(selection, values)
    for name in values:
        step_sql = f"transform(array({alias}.{name}), {name} -> {step_sql})[0]"
    fold_sql = f"aggregate(_due, struct({', '.join(selection.read)}), ({alias}, {BOUND}) -> {step_sql})"
    return _advance_row_state(
        selection.query(grouped, f"SELECT *, {fold_sql} AS _new"),
        values,
        F.element_at("_due", -1)[TURN],
    )


def _aggregate_by_version(matches: DataFrame, *aggregates: Column) -> DataFrame:
    return matches.groupBy(*matches.drop(BOUND).columns).agg(*aggregates)


def _updated_row_sql(selection: Selection, values: Mapping[str, str]) -> str:
    types = dict(selection.table.dtypes)
    fields = [
        f"CAST(({values.get(name, name)}\n) AS {types[name]}) AS {name}"
        for name in selection.read
    ]
    return f"struct({', '.join(fields)})"


def _advance_row_state(
    rows: DataFrame, assigned_columns: Collection[str], sequence_number: Column
) -> DataFrame:
    progress = {"_after": sequence_number, "_hits": F.col("_hits") + F.col("_n")}
    return rows.withColumns(
        {name: F.col("_new")[name] for name in assigned_columns} | progress
    )
