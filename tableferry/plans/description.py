"""Build jobs from declarative config, such as a TOML or JSON file. See the README for the format.

Each step names an ``action`` and supplies that library function's arguments as plain values. Any
string may contain ``${name}`` parameter placeholders; filters and SQL also accept ``:name`` bind
parameters, which are safely quoted.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, SparkSession

from tableferry.errors import OptionError
from tableferry.frames import column
from tableferry.functions.partitions import Partitioning
from tableferry.functions.schemas import declare
from tableferry.functions.sqltext import bind
from tableferry.operators.rejects import Rejects
from tableferry.operators.selection import RecentDays
from tableferry.plans import sql
from tableferry.plans.actions import ACTIONS
from tableferry.plans.job import Job, Parameters, Step, StepResult
from tableferry.plans.resume import Progress
from tableferry.sources import CatalogTable, Database, FileTable, Table, View
from tableferry.textfiles.formats import format_from_settings
from tableferry.textfiles.manifest import Export

Description = Mapping[str, Any]

SQL_ACTIONS = ("run_query", "run_script")

_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")
_SORT_KEY = re.compile(
    r"(.+?)(?:\s+(asc|desc))?(?:\s+nulls\s+(first|last))?", re.IGNORECASE
)


def job_from_description(spark: SparkSession, description: Description) -> Job:
    """Build a job and validate its structure. Tables are resolved only when their step runs."""
    settings = dict(description)
    databases = settings.pop("databases", {})
    _validate_arguments("the job", Job, settings)
    steps = []
    for step_config in settings.pop("steps"):
        options = dict(step_config)
        name = options.pop("name", None)
        action = options.pop("action", None)
        parameters = options.pop("parameters", {})
        valid_actions = [*ACTIONS, *SQL_ACTIONS]
        if name is None or action not in valid_actions:
            raise OptionError(
                f"step {len(steps) + 1} needs a name and one of the actions {valid_actions}"
            )
        if action in ACTIONS:
            _validate_arguments(
                f"step {name}", _resolve_action_function(spark, action), options
            )
        run = partial(_run_step, spark, databases, action, options)
        steps.append(Step(name, run, parameters, statement=options.get("sql", action)))
    return Job(steps=steps, **settings)


def _validate_arguments(context: str, function: Callable, given: Description) -> None:
    try:
        inspect.signature(function).bind(**given)
    except TypeError as error:
        raise OptionError(f"{context}: {error}") from None


def _resolve_action_function(spark: SparkSession, action: str) -> Callable:
    """Return an action's function, with the Spark session bound if it takes one."""
    function = ACTIONS[action].function
    takes_session = "spark" in inspect.signature(function).parameters
    return partial(function, spark) if takes_session else function


def _run_step(
    spark: SparkSession,
    databases: Description,
    action: str,
    options: Description,
    parameters: Parameters,
) -> StepResult:
    def open_database(name: str) -> Database:
        return Database(spark, **_substitute_parameters(databases[name], parameters))

    options = _substitute_parameters(options, parameters)
    if action in SQL_ACTIONS:
        engine = (
            open_database(options.pop("database")) if "database" in options else spark
        )
        if action == "run_query":
            return sql.run_query(engine, parameters=parameters, **options)
        sql.run_script(engine, parameters=parameters, **options)
        return StepResult()

    build_table = partial(_build_table, spark, open_database, parameters)
    converters = {
        "source": build_table,
        "target": build_table,
        "table": build_table,
        "staging": build_table,
        "from_database": open_database,
        "to_database": open_database,
        "partitioning": lambda given: Partitioning(**given),
        "where": lambda expr: bind(expr, parameters),
        "assignments": lambda exprs: {
            name: bind(exprs[name], parameters) for name in exprs
        },
        "recent": lambda given: RecentDays(
            date.fromisoformat(str(given["as_of"])), given["span"]
        ),
        "cutoff": lambda day: date.fromisoformat(str(day)),
        "rejects": lambda given: Rejects(**given),
        "progress": partial(Progress, spark),
        "record_format": format_from_settings,
        "schema": declare,
        "order_by": lambda keys: [_parse_sort_key(key) for key in keys],
    }
    arguments = {
        name: converters[name](value) if name in converters else value
        for name, value in options.items()
    }
    return StepResult(
        ACTIONS[action].count_rows(_resolve_action_function(spark, action)(**arguments))
    )


def _substitute_parameters(value: Any, parameters: Parameters) -> Any:
    """Substitute ``${name}`` recursively. A standalone placeholder keeps the parameter's type."""

    def resolve_placeholder(match: re.Match) -> Any:
        if match[1] not in parameters:
            raise OptionError(f"parameter {match[1]!r} has no value")
        return parameters[match[1]]

    if isinstance(value, Mapping):
        return {
            name: _substitute_parameters(item, parameters)
            for name, item in value.items()
        }
    if isinstance(value, list):
        return [_substitute_parameters(item, parameters) for item in value]
    if not isinstance(value, str):
        return value
    if full_match := _PLACEHOLDER.fullmatch(value):
        return resolve_placeholder(full_match)
    return _PLACEHOLDER.sub(lambda match: str(resolve_placeholder(match)), value)


def _build_table(
    spark: SparkSession,
    open_database: Callable[[str], Database],
    parameters: Parameters,
    given: str | Description,
) -> Table:
    if isinstance(given, str):
        return CatalogTable(spark, given)
    given = dict(given)
    if "partitioning" in given:
        given["partitioning"] = Partitioning(**given["partitioning"])
    if "database" in given:
        database = open_database(given.pop("database"))
        if "query" in given:
            return database.query(given["query"], parameters, given.get("split_on"))
        return database.table(given.pop("table"), **given)
    if "query" in given:
        return View.of_query(spark, given["query"], parameters)
    if "export" in given:
        return Export(spark, given["export"])
    return FileTable(spark, **given)


def _parse_sort_key(text: str) -> Column:
    """Parse ``name [asc|desc] [nulls first|last]``. By default, null sorts as the largest value."""
    name, direction, null_order = _SORT_KEY.fullmatch(text.strip()).groups()
    direction = (direction or "asc").lower()
    null_order = (null_order or ("last" if direction == "asc" else "first")).lower()
    return getattr(column(name), f"{direction}_nulls_{null_order}")()
