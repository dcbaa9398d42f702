"""SQL preprocessing for Spark and JDBC: statement splitting, literals and parameter binding."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping
from datetime import date, datetime
from decimal import Decimal

from tableferry.errors import OptionError

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""\b[rR]'[^']*'|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STANDARD_QUOTED = "'[^']*'|\"[^\"]*\""
# Qualified names, such as :new.amount in a trigger, are not bind parameters.
_BIND_MARKER = r"(?<![:\w]):(?P<name>[A-Za-z_]\w*+)(?!\.\w)"


def strip_trailing_semicolon(statement: str) -> str:
    """Remove a statement's trailing semicolon and surrounding whitespace."""
    return statement.strip().removesuffix(";").rstrip()


def split_statements(
    script: str, backslash_escapes: bool = True, terminator: str = ";"
) -> list[str]:
    """Split a SQL script into statements, ignoring terminators inside quotes and comments.

    Terminators other than ``;`` must be on their own line, so ``/`` can still be used for division.
    In Spark SQL a backslash can escape a quote; in standard SQL it is an ordinary character.
    """
    terminator_pattern = (
        ";" if terminator == ";" else rf"(?m:^[ \t]*{re.escape(terminator)}[ \t\r]*$)"
    )
    matches = _compile_unquoted_pattern(
        f"(?P<end>{terminator_pattern})", backslash_escapes
    ).finditer(script)
    offsets = [
        0,
        *(offset for match in matches if match["end"] for offset in match.span()),
        len(script),
    ]
    statements = (
        script[start:end].strip() for start, end in zip(offsets[::2], offsets[1::2])
    )
    return [
        sql for sql in statements if re.sub(_COMMENT, "", sql, flags=re.DOTALL).strip()
    ]


def literal(value: object) -> str:
    """Format a Python value as a Spark SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"{'TIMESTAMP' if value.tzinfo else 'TIMESTAMP_NTZ'} '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # Escape ${name} so that Spark's variable substitution does not expand it to a config value.
        escaped = value.replace("\\", "\\\\").replace("${", "$\\{")
        return "'" + escaped.replace("'", "''") + "'"
    return f"({value})"


def jdbc_literal(value: object) -> str:
    """Format a Python value as a SQL literal that is portable across JDBC databases."""
    if isinstance(value, datetime):
        return f"{{ts '{value.isoformat(' ')}'}}"
    if isinstance(value, date):
        return f"{{d '{value.isoformat()}'}}"
    if isinstance(value, (int, float, Decimal)) and math.isfinite(value):
        return f"({Decimal(str(value) if isinstance(value, float) else value):f})"
    if isinstance(value, str) and "\\" not in value:
        return "'" + value.replace("'", "''") + "'"
    raise OptionError(f"{value!r} cannot be written into SQL for a database")


def bind(condition: str, parameters: Mapping[str, object]) -> str:
    """Bind ``:name`` parameters in an expression, since Spark binds only full statements."""
    return substitute_bind_markers(
        condition, parameters, literal, backslash_escapes=True
    )


def substitute_bind_markers(
    sql: str,
    parameters: Mapping[str, object],
    format_value: Callable[[object], str],
    backslash_escapes: bool = False,
) -> str:
    """Replace each ``:name`` outside quotes and comments with its formatted parameter value."""

    def replace_marker(match: re.Match) -> str:
        if match["name"] is None:
            return match[0]
        if match["name"] not in parameters:
            raise OptionError(f"parameter {match['name']!r} has no value")
        return format_value(parameters[match["name"]])

    return _compile_unquoted_pattern(_BIND_MARKER, backslash_escapes).sub(
        replace_marker, sql
    )


def substitute_identifiers(sql: str, parameters: Mapping[str, object]) -> str:
    """Replace ``IDENTIFIER(:name)`` with a table name, since databases cannot bind identifiers."""

    def validate_table_name(name: object) -> str:
        if not re.fullmatch(r'(?:(?:[\w$#]+|"[^"]+")(?:\.(?!$)|$))+', str(name)):
            raise OptionError(f"{name!r} is no name of a table")
        return str(name)

    def replace_identifier(match: re.Match) -> str:
        return (
            substitute_bind_markers(match["marker"], parameters, validate_table_name)
            if match["marker"]
            else match[0]
        )

    return _compile_unquoted_pattern(
        r"\b(?i:IDENTIFIER)\((?P<marker>:\w+)\)", False
    ).sub(replace_identifier, sql)


def _compile_unquoted_pattern(pattern: str, backslash_escapes: bool) -> re.Pattern:
    """Compile a regex that consumes comments and quoted text so ``pattern`` cannot match inside."""
    quoted_pattern = _QUOTED if backslash_escapes else _STANDARD_QUOTED
    return re.compile(f"{_COMMENT}|{quoted_pattern}|{pattern}", re.DOTALL)
