"""SQL statement parsing with Spark's own parser. Targets the Spark 4.1 grammar."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Statement:
    """A SQL parse tree. Unlike a logical plan, it preserves each expression's source text and parameter markers.

    Invalid syntax raises ``ParseException``.
    """

    def __init__(self, spark: SparkSession, text: str):
        jvm = spark._jvm
        identity_fn = getattr(spark._jvm.scala.Predef, "$conforms")()
        # Passing the identity function returns the session's parser, configured but not yet run.
        self._parser = (
            spark._jsparkSession.sessionState().sqlParser().parse(text, identity_fn)
        )
        self._parser.setErrorHandler(
            jvm.org.apache.spark.sql.catalyst.parser.SparkParserErrorStrategy()
        )
        self._parser.getInterpreter().setPredictionMode(
            jvm.org.antlr.v4.runtime.atn.PredictionMode.LL
        )
        self._root = self._parser.singleStatement().getChild(0)
        self._trees = jvm.org.antlr.v4.runtime.tree.Trees

    def parts(self) -> tuple[str | None, dict]:
        """Return the statement type (``query``, ``insert``, ``update``, ``delete``, ``drop`` or None) and its parts.

        Table and column names are unquoted; other SQL fragments are returned verbatim.
        """
        node = self._root
        if _rule_name(node) == "DmlStatement" and node.ctes() is None:
            node = node.dmlStatementNoWith()
        rule = _rule_name(node)
        if rule.startswith(("StatementDefault", "Explain", "Describe", "Show")):
            return "query", {}
        if (
            rule == "SingleInsertQuery"
            and _rule_name(into := node.insertInto()) == "InsertIntoTable"
        ):
            if not any(
                [into.optionsClause(), into.partitionSpec(), into.EXISTS(), into.NAME()]
            ):
                col_list = into.identifierList()
                names = (
                    [
                        col.getText()
                        for col in col_list.identifierSeq().errorCapturingIdentifier()
                    ]
                    if col_list
                    else []
                )
                return "insert", {
                    "table": _table(into),
                    "columns": names,
                    "query": _written(node.query()),
                }
        if rule in ("UpdateTable", "DeleteFromTable"):
            # A WHERE without a condition is parsed as a table alias, so the statement would affect every row.
            if (
                alias := node.tableAlias()
            ).identifierList() or alias.getText().lower() == "where":
                return None, {}
        if rule == "UpdateTable":
            assignments = [
                (
                    list(item.multipartIdentifier().errorCapturingIdentifier())[
                        -1
                    ].getText(),
                    _written(item.expression()),
                )
                for item in node.setClause().assignmentList().assignment()
            ]
            return "update", _parse_row_selection(node) | {"assignments": assignments}
        if rule == "DeleteFromTable":
            return "delete", _parse_row_selection(node)
        if rule == "DropTable":
            return "drop", {
                "table": _table(node),
                "if_exists": node.EXISTS() is not None,
            }
        return None, {}

    def tables_read(self) -> set[str]:
        """Return the lowercase names of the tables read by the statement's queries and subqueries."""
        return {
            _table(node).lower() for node in self._find("relationPrimary", "TableName")
        }

    def with_table(self, table_name: str, query: str) -> str:
        """Return the SQL with every read of ``table_name`` replaced by ``query`` as a subquery."""
        return self._replaced(
            (
                node.identifierReference(),
                f"({query}) "
                + ("" if node.tableAlias().getText() else f"AS {table_name} "),
            )
            for node in self._find("relationPrimary", "TableName")
            if _table(node).lower() == table_name
        )

    def with_markers(self, template: str) -> tuple[str, list[str | int]]:
        """Replace the i-th distinct parameter marker with ``template.format(i)``.

        Returns the rewritten SQL and the name or position of each distinct marker.
        """
        nodes = self._find("constant", "NamedParameterLiteral", "PosParameterLiteral")
        positions = count()
        markers = [
            next(positions) if node.getText() == "?" else node.getText()[1:]
            for node in nodes
        ]
        distinct = list(dict.fromkeys(markers))
        return (
            self._replaced(
                zip(
                    nodes,
                    (template.format(distinct.index(marker)) for marker in markers),
                )
            ),
            distinct,
        )

    def single_rows(self) -> list[tuple[str, str]] | None:
        """Return each row's SELECT and WHERE clauses for bare VALUES or a SELECT without FROM, otherwise None."""
        query = _innermost_rule(self._root)
        if _rule_name(query) == "InlineTable":
            rows = [_innermost_rule(row) for row in query.expression()]
            row_values = [
                (
                    _written(row)[1:-1]
                    if _rule_name(row) == "RowConstructor"
                    else _written(row)
                )
                for row in rows
            ]
            return [(f"SELECT {values}", "") for values in row_values]
        if _rule_name(query) == "RegularQuerySpecification" and not self._find(
            "windowSpec", "WindowDef"
        ):
            clauses = _written(query.selectClause()), _written(query.whereClause())
            return (
                [clauses] if query.getChildCount() == sum(map(bool, clauses)) else None
            )
        return None

    def cases(self, marker: str) -> list[str]:
        """Return the operands of the first WHERE conjunct that is an OR with ``marker`` on both sides, if any."""
        queue = [
            where.booleanExpression()
            for where in self._find("whereClause", "WhereClause")[:1]
        ]
        while queue:
            node = _innermost_rule(queue.pop(0))
            if _rule_name(node) == "ParenthesizedExpression":
                queue.append(node.expression())
            elif _rule_name(node) == "LogicalBinary":
                operands = list(node.booleanExpression())
                if node.AND():
                    queue += operands
                elif all(marker in operand.getText() for operand in operands):
                    return list(map(_written, operands))
        return []

    def _find(self, rule: str, *alternatives: str) -> list[JavaObject]:
        nodes = self._trees.findAllRuleNodes(
            self._root, self._parser.getRuleIndex(rule)
        )
        return [node for node in nodes if _rule_name(node) in alternatives]

    def _replaced(self, replacements: Iterable[tuple[JavaObject, str]]) -> str:
        text = _written(self._root)
        offset = self._root.getStart().getStartIndex()
        for node, replacement in reversed(list(replacements)):
            start = node.getStart().getStartIndex() - offset
            stop = node.getStop().getStopIndex() + 1 - offset
            text = text[:start] + replacement + text[stop:]
        return text


def _parse_row_selection(node: JavaObject) -> dict[str, str]:
    where = node.whereClause()
    return {
        "table": _table(node),
        "alias": _written(node.tableAlias().strictIdentifier()),
        "where": _written(where and where.booleanExpression()),
    }


def _innermost_rule(node: JavaObject) -> JavaObject:
    """Return the innermost rule node that spans the same text as ``node``."""
    while (
        _rule_name(child := node.getChild(0)) != "TerminalNodeImpl"
        and child.getText() == node.getText()
    ):
        node = child
    return node


def _rule_name(node: JavaObject) -> str:
    return node.getClass().getSimpleName().removesuffix("Context")


def _table(node: JavaObject) -> str:
    return node.identifierReference().getText()


def _written(node: JavaObject | None) -> str:
    if node is None:
        return ""
    start_token = node.getStart()
    stop_token = node.getStop()
    source = start_token.getInputStream()
    return source.getText(
        node.getSourceInterval().of(
            start_token.getStartIndex(), stop_token.getStopIndex()
        )
    )
