"""Walking a nested schema into per-row value expressions.

Every node of a schema is reached from the row by a chain of steps: a struct
field step or an array step.  Above the first array a node holds one value
per row, so its expression is an ordinary column.  Below an array a row holds
any number of values for the node, so its expression is an *array of the
node's items at that level*, flattened across every enclosing array:

* a field step maps the items with ``transform(items, x -> x.field)``; a NULL
  item (a NULL struct element) yields a NULL field, so it counts as NULL in
  every field;
* an array step turns the arrays held at one level into the elements of the
  next with ``flatten(array_compact(items))``; a NULL array adds no element.

``depth`` counts the array steps taken, so ``depth == 0`` means "one value
per row".  Every profile, rule and catalog operator builds its aggregates
from these expressions, which keeps the whole walk inside one Spark stage:
arrays are never exploded, so sibling arrays never multiply rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Backtick-quote a column name for ``F.col``."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """A top-level column by its exact name, whatever characters it holds."""
    return F.col(quote(name))


def type_label(dt: T.DataType) -> str:
    """Report label of a type: String, Numeric, Struct, Array<...>, else the class name."""
    if isinstance(dt, (T.StringType, T.VarcharType, T.CharType)):
        return "String"
    if isinstance(dt, T.NumericType):
        return "Numeric"
    if isinstance(dt, T.StructType):
        return "Struct"
    if isinstance(dt, T.ArrayType):
        return f"Array<{type_label(dt.elementType)}>"
    return str(dt)


def is_string(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.VarcharType, T.CharType))


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def is_nested(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StructType, T.ArrayType))


def innermost(dt: T.DataType) -> T.DataType:
    while isinstance(dt, T.ArrayType):
        dt = dt.elementType
    return dt


@dataclass(frozen=True)
class Level:
    """Values of one schema node per row: a column (depth 0) or an item array.

    The expression is kept as Spark SQL text, so a profile of hundreds of
    leaves is planned from a few parsed expressions instead of thousands of
    small ``Column`` calls.
    """

    sql: str
    depth: int

    @property
    def expr(self) -> Column:
        return F.expr(self.sql)

    def field(self, name: str) -> "Level":
        if self.depth == 0:
            return Level(f"{self.sql}.{quote(name)}", 0)
        return Level(f"transform({self.sql}, x -> x.{quote(name)})", self.depth)

    def elements(self) -> "Level":
        """Elements of the arrays held at this level, one level down."""
        if self.depth == 0:
            return Level(self.sql, 1)
        return Level(f"flatten(array_compact({self.sql}))", self.depth + 1)

    # Per-row contributions, as SQL text.  Summed (or min/max-ed) over rows
    # they give the level's totals; all are plain expressions, so the same
    # contributions serve batch, grouped, incremental and streaming
    # aggregation.

    def item_count(self) -> str:
        if self.depth == 0:
            return "1L"
        return f"CAST(coalesce(array_size({self.sql}), 0) AS BIGINT)"

    def null_count(self) -> str:
        if self.depth == 0:
            return f"CASE WHEN {self.sql} IS NULL THEN 1L ELSE 0L END"
        return f"CAST(coalesce(array_size(filter({self.sql}, x -> x IS NULL)), 0) AS BIGINT)"

    def value_count(self) -> str:
        if self.depth == 0:
            return f"CASE WHEN {self.sql} IS NULL THEN 0L ELSE 1L END"
        return f"CAST(coalesce(array_size(array_compact({self.sql})), 0) AS BIGINT)"

    def max_length(self) -> str:
        if self.depth == 0:
            return f"CAST(length({self.sql}) AS BIGINT)"
        return f"CAST(array_max(transform({self.sql}, x -> length(x))) AS BIGINT)"

    def minimum(self) -> str:
        return self.sql if self.depth == 0 else f"array_min({self.sql})"

    def maximum(self) -> str:
        return self.sql if self.depth == 0 else f"array_max({self.sql})"

    def value_sum(self) -> str:
        if self.depth == 0:
            return f"CAST({self.sql} AS DOUBLE)"
        return f"aggregate({self.sql}, 0D, (acc, x) -> acc + coalesce(CAST(x AS DOUBLE), 0D))"


@dataclass
class Node:
    """One field node of a schema, as the walk reaches it."""

    path: str  # display path: names joined by '.', '[]' after each array step
    names: tuple[str, ...]  # original names from the root
    dtype: T.DataType
    nullable: bool
    level: Level  # the node's own values, at the level that holds them
    top_level: bool  # a top-level column
    struct_only: bool  # reached from the root through structs only
    ordinal: int = 0
    children: list["Node"] = field(default_factory=list)


@dataclass
class ArraySite:
    """An array-typed node (a column, a field, or the inner arrays of an array)."""

    path: str  # path of the array node itself, e.g. 'TAGS' or 'GRID[]'
    dtype: T.ArrayType
    holder: Level  # the arrays, at the enclosing level
    elements: Level  # their elements, one level down
    top_level: bool  # the outermost array of a top-level column
    inner: bool  # the array is an element of another array


def walk(schema: T.StructType, names: dict[str, str] | None = None):
    """Yield ``("field", Node)`` and ``("array", ArraySite)`` events depth-first.

    ``names`` optionally maps a top-level column to its display name (used to
    show normalized names without renaming data).
    """
    for f in schema.fields:
        display = (names or {}).get(f.name, f.name)
        lvl = Level(quote(f.name), 0)
        yield from _walk_field(f.dataType, f.nullable, display, (f.name,), lvl,
                               top_level=True, struct_only=True)


def _walk_field(dt, nullable, path, names, lvl, top_level, struct_only):
    yield "field", Node(path, names, dt, nullable, lvl, top_level, struct_only)
    yield from _walk_type(dt, path, names, lvl, top_level, struct_only)


def _walk_type(dt, path, names, lvl, top_level, struct_only):
    if isinstance(dt, T.StructType):
        for f in dt.fields:
            yield from _walk_field(f.dataType, f.nullable, f"{path}.{f.name}", names + (f.name,),
                                   lvl.field(f.name), False, struct_only)
    elif isinstance(dt, T.ArrayType):
        yield from _walk_array(dt, path, names, lvl, top_level, inner=False)


def _walk_array(dt: T.ArrayType, path, names, lvl, top_level, inner):
    elems = lvl.elements()
    yield "array", ArraySite(path, dt, lvl, elems, top_level, inner)
    et = dt.elementType
    if isinstance(et, T.StructType):
        for f in et.fields:
            yield from _walk_field(f.dataType, f.nullable, f"{path}[].{f.name}", names + ("[]", f.name),
                                   elems.field(f.name), False, False)
    elif isinstance(et, T.ArrayType):
        yield from _walk_array(et, f"{path}[]", names + ("[]",), elems, False, inner=True)
