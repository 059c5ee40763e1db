"""Find the locations a SQL statement can modify from Spark's parsed plan, without executing it."""

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from barlake.storage import files
from barlake.storage.catalog import quote_identifier
from barlake.storage.catalog_entry import CatalogEntry
from barlake.storage.jvm import fields, items, get_java_class, to_string_list

Parameters = Mapping[str, Any] | Sequence[Any] | None

# Sentinel for an unknown write target: the statement may modify any location.
ANY_LOCATION = ""

_CATALYST_PACKAGE = "org.apache.spark.sql.catalyst"
# Plan node types that can have side effects.
_ACTION_CLASSES = (
    "plans.logical.Command",
    "plans.logical.ParsedStatement",
    "plans.logical.CompoundPlanStatement",
    "plans.logical.ExecutableDuringAnalysis",
    "analysis.UnresolvedExecuteImmediate",
)
# Actions that do not modify table files or definitions. All others are assumed to write.
_READ_ONLY_PATTERN = re.compile(
    "(Show|Describe|List|Refresh|Cache|Uncache|ClearCache|Reset).*"
    "|Set(Command|Variable|Catalog.*|NamespaceCommand)"
    "|(Create|Drop)(View|Variable|(SQL|UserDefined)?Function)(Command)?|CreateTempViewUsing"
    "|AlterViewAs|CreateNamespace"
)
# Actions that leave no session state, such as a setting, a variable or a temporary view.
_STATELESS_PATTERN = re.compile("(Show|Describe|InsertInto).*|CreateTableAsSelect")
_CREATE_TABLE_PATTERN = re.compile("CreateTable(AsSelect)?")
_NAME_FIELDS = ("multipartIdentifier", "nameParts")
_PLACEHOLDER_TABLE_NAME = ["?", "?", "?"]


def find_write_locations(
    spark: SparkSession, statement: str, parameters: Parameters, database: str
) -> set[str]:
    """Return the locations whose files or tables a statement can modify; empty if it is read-only.

    Tables are identified by location rather than name, and unqualified names resolve against
    ``database``. Scripts, dynamic identifiers and unknown commands yield ``ANY_LOCATION``.
    """
    nodes = _walk_plan(spark, _parse_plan(spark, statement, parameters))
    return {
        location
        for node in nodes
        for location in _iter_write_locations(spark, node, database)
    }


def can_change_session(
    spark: SparkSession, statement: str, parameters: Parameters
) -> bool:
    """Return whether a statement may change session state that later statements depend on."""
    nodes = _walk_plan(spark, _parse_plan(spark, statement, parameters))
    actions = (node.nodeName() for node in nodes if _is_action(spark, node))
    return not all(map(_STATELESS_PATTERN.fullmatch, actions))


def overlap(left: str, right: str) -> bool:
    """Return whether two locations are equal or one contains the other."""
    outer, inner = sorted((left, right), key=len)
    return outer == ANY_LOCATION or f"{inner}/".startswith(f"{outer.rstrip('/')}/")


def _parse_plan(
    spark: SparkSession, statement: str, parameters: Parameters
) -> JavaObject:
    session = spark._jsparkSession
    python_utils = get_java_class(spark, "PythonUtils")
    parser = session.sessionState().sqlParser()
    if not parameters:
        return parser.parsePlan(statement)

    def to_literal(value: Any) -> JavaObject:
        # Only a literal can supply an identifier or path, so other expressions get a placeholder.
        expression = session.expression(lit(value)._jc)
        return expression if expression.nodeName() == "Literal" else to_literal(None)

    if isinstance(parameters, Mapping):
        kind = "Named"
        values = python_utils.toScalaMap(
            {k: to_literal(v) for k, v in parameters.items()}
        )
    else:
        kind = "Positional"
        values = python_utils.toSeq([to_literal(value) for value in parameters])
    context = get_java_class(
        spark, f"{_CATALYST_PACKAGE}.parser.{kind}ParameterContext"
    )(values)
    return parser.parsePlanWithParameters(statement, context)


def _walk_plan(spark: SparkSession, node: JavaObject) -> Iterator[JavaObject]:
    while node.nodeName() == "PlanWithUnresolvedIdentifier":
        # A plan with a dynamic identifier cannot be built without a name, so use a placeholder.
        name = get_java_class(spark, "PythonUtils").toSeq(_PLACEHOLDER_TABLE_NAME)
        node = node.planBuilder().apply(name, node.children())
    yield node
    for child in items(node.children()):
        yield from _walk_plan(spark, child)


def _iter_write_locations(
    spark: SparkSession, node: JavaObject, database: str
) -> Iterator[str]:
    node_name = node.nodeName()
    if node_name == "ExplainCommand":
        # EXPLAIN executes nothing except the commands that Spark runs during planning.
        if node.logicalPlan().nodeName() in ("UnresolvedExecuteImmediate", "Call"):
            yield ANY_LOCATION
    elif node_name == "InsertIntoDir":
        yield files.qualify_path(
            spark, files.from_uri(spark, node.storage().locationUri().get())
        )
    elif _CREATE_TABLE_PATTERN.fullmatch(node_name):
        yield _resolve_new_table_location(spark, node, database)
    elif _is_action(spark, node) and not _READ_ONLY_PATTERN.fullmatch(node_name):
        target = _resolve_target_table(spark, node, database)
        yield from (target.folders() if target and target.exists() else None) or [
            ANY_LOCATION
        ]


def _is_action(spark: SparkSession, node: JavaObject) -> bool:
    gateway = spark.sparkContext._gateway
    return any(
        is_instance_of(gateway, node, f"{_CATALYST_PACKAGE}.{class_name}")
        for class_name in _ACTION_CLASSES
    )


def _resolve_new_table_location(
    spark: SparkSession, command: JavaObject, database: str
) -> str:
    explicit_location = command.tableSpec().location()
    if explicit_location.isDefined():
        # How a relative location resolves depends on the database.
        is_absolute = re.match(r"/|\w+:/", explicit_location.get())
        return (
            files.qualify_path(spark, explicit_location.get())
            if is_absolute
            else ANY_LOCATION
        )
    target = _resolve_target_table(spark, command, database)
    return target.default_folder() if target else ANY_LOCATION


def _resolve_target_table(
    spark: SparkSession, command: JavaObject, database: str
) -> CatalogEntry | None:
    """Return the session catalog table a command targets, or ``None`` if it cannot be determined."""
    is_insert = command.nodeName() == "InsertIntoStatement"
    targets = [command.table()] if is_insert else items(command.children())
    target_fields = (
        fields(targets[0])
        if targets and "Namespace" not in targets[0].nodeName()
        else {}
    )
    name_parts = [
        part
        for field in _NAME_FIELDS
        if field in target_fields
        for part in to_string_list(target_fields[field])
    ]
    if len(name_parts) == 3 and name_parts[0].lower() == "spark_catalog":
        del name_parts[0]
    catalog = spark._jsparkSession.sessionState().catalog()
    # A temporary view shadows a table of the same name, and writes can pass through it.
    if len(name_parts) not in (1, 2) or (
        len(name_parts) == 1 and catalog.getTempView(name_parts[0]).isDefined()
    ):
        return None
    database, table = [database, *name_parts][-2:]
    if not catalog.externalCatalog().databaseExists(database.lower()):
        return None
    return CatalogEntry(spark, quote_identifier(database, table))
