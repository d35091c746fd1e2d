"""Flatten nested rows: arrays become rows, structs become columns.

What :func:`flatten` guarantees:

1. No input row is lost: a NULL or empty array, or a NULL element, gives one
   row holding NULL (``explode_outer``).
2. Sibling arrays multiply, they are never zipped. Rows per document: a leaf
   gives 1, a struct the product over its fields, an array max(1, sum over
   its elements).
3. Duplicates stay and positions are not kept; an array of arrays is exploded
   twice under one name.
4. Columns come out in breadth-first order: the leftmost nested column is
   expanded and its expansion goes to the end, one array level at a time.
5. Once the schema holds a struct, every name is cleaned: dots become ``_``,
   then everything except ASCII letters, digits, ``_`` and ``-`` is dropped.
   A struct field is named ``parent_child``.
6. Leaves keep their type and value, maps included.

Work happens in one projection per array level plus a final projection; there
is no shuffle and no Python on the executors. Columns are addressed by
position throughout, so names with dots, spaces, backticks or case twins
cannot break the plan; final names are applied once at the end, and names that
collide without regard to case get the first free suffix ``_2``, ``_3``, ....
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.sources.json_schema import positional, quote, sql_type

_NOT_ALLOWED = re.compile(r"[^a-zA-Z0-9_-]")


def clean_name(name: str) -> str:
    """Dots become underscores, then all but ASCII letters, digits, ``_`` and ``-`` go."""
    return _NOT_ALLOWED.sub("", name.replace(".", "_"))


def unique_names(names: list[str]) -> list[str]:
    """Resolve names equal without regard to case: later ones get ``_2``, ``_3``, ...

    An empty name becomes ``col``.
    """
    seen: set[str] = set()
    out = []
    for name in names:
        base = name or "col"
        candidate, k = base, 1
        while candidate.lower() in seen:
            k += 1
            candidate = f"{base}_{k}"
        seen.add(candidate.lower())
        out.append(candidate)
    return out


@dataclass
class _Col:
    work: str
    name: str
    dtype: T.DataType
    expr: str


def _is_nested(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StructType, T.ArrayType))


def flat_names(schema: T.StructType) -> list[tuple[str, T.DataType]]:
    """Names and types :func:`flatten` would produce for ``schema`` (no data touched)."""
    cols = [(f.name, f.dataType) for f in schema.fields]
    while True:
        idx = next((i for i, (_, dt) in enumerate(cols) if _is_nested(dt)), None)
        if idx is None:
            break
        name, dt = cols.pop(idx)
        if isinstance(dt, T.StructType):
            cols = [(clean_name(n), t) for n, t in cols]
            cols += [(clean_name(f"{name}.{f.name}"), f.dataType) for f in dt.fields]
        else:
            cols.append((name, dt.elementType))
    names = [n for n, _ in cols]
    return list(zip(unique_names(names), [t for _, t in cols]))


def flat_leaves(schema: T.StructType) -> list[tuple[tuple[str, ...], str, T.DataType]]:
    """Each flat column of ``schema`` as (path through the nesting, final name, type).

    A path lists field names and ``[]`` for each array level, so two schemas
    can be compared leaf by leaf.
    """
    cols = [((f.name,), f.name, f.dataType) for f in schema.fields]
    while True:
        idx = next((i for i, (_, _, dt) in enumerate(cols) if _is_nested(dt)), None)
        if idx is None:
            break
        path, name, dt = cols.pop(idx)
        if isinstance(dt, T.StructType):
            cols = [(p, clean_name(n), t) for p, n, t in cols]
            cols += [((*path, f.name), clean_name(f"{name}.{f.name}"), f.dataType) for f in dt.fields]
        else:
            cols.append(((*path, "[]"), name, dt.elementType))
    names = unique_names([n for _, n, _ in cols])
    return [(p, n, t) for (p, _, t), n in zip(cols, names)]


def flattens_alike(host: T.StructType, guest: T.StructType) -> bool:
    """True when documents that fit ``guest`` flatten under ``host`` to the same non-NULL values.

    Every leaf of ``guest`` must sit at the same path in ``host`` with the same
    type and flat name, and keep its order among the others. Leaves only
    ``host`` has are NULL for such documents and add no rows (an absent array
    gives one row), so the rows differ only by all-NULL columns.
    """
    return leaves_fit(placed_leaves(flat_leaves(host)), flat_leaves(guest))


def placed_leaves(leaves: list[tuple[tuple[str, ...], str, T.DataType]]) -> dict[tuple[str, ...], tuple[int, str, T.DataType]]:
    """Place, name and type of each leaf by its path."""
    return {p: (i, n, t) for i, (p, n, t) in enumerate(leaves)}


def leaves_fit(hosted: dict[tuple[str, ...], tuple[int, str, T.DataType]], guest: list[tuple[tuple[str, ...], str, T.DataType]]) -> bool:
    """:func:`flattens_alike` for leaves that are known, so that many schemas can be compared."""
    order = []
    for path, name, dtype in guest:
        found = hosted.get(path)
        if found is None or found[1] != name or found[2] != dtype:
            return False
        order.append(found[0])
    return order == sorted(order)


def flatten(df: DataFrame) -> DataFrame:
    """Flatten every struct and array column of ``df`` (see the module docstring).

    The plan is worked out from the schema on the driver and issued as one
    ``selectExpr`` per array level plus a final one, so the cost of planning
    does not grow with the number of columns.
    """
    fields = df.schema.fields
    counter = itertools.count()

    def fresh() -> str:
        return f"_w{next(counter)}"

    works = [fresh() for _ in fields]
    df = df.toDF(*works)
    cols = [_Col(w, f.name, f.dataType, quote(w)) for w, f in zip(works, fields)]
    while True:
        idx = next((i for i, c in enumerate(cols) if _is_nested(c.dtype)), None)
        if idx is None:
            break
        c = cols.pop(idx)
        if isinstance(c.dtype, T.StructType):
            for other in cols:
                other.name = clean_name(other.name)
            as_pos = f"CAST({c.expr} AS {sql_type(positional(c.dtype))})"
            for i, f in enumerate(c.dtype.fields):
                cols.append(_Col(fresh(), clean_name(f"{c.name}.{f.name}"), f.dataType, f"{as_pos}.f{i}"))
        else:
            w = fresh()
            df = df.selectExpr(*[f"{o.expr} AS {quote(o.work)}" for o in cols], f"explode_outer({c.expr}) AS {quote(w)}")
            for o in cols:
                o.expr = quote(o.work)
            cols.append(_Col(w, c.name, c.dtype.elementType, quote(w)))
    finals = unique_names([c.name for c in cols])
    return df.selectExpr(*[f"{c.expr} AS {quote(n)}" for c, n in zip(cols, finals)])


def fanout(col: Column, dtype: T.DataType) -> Column:
    """Rows :func:`flatten` makes from one value of type ``dtype`` (a bigint Column).

    A leaf or NULL gives 1, a struct the product over its fields and an array
    max(1, sum over its elements). Built from the schema as higher-order
    functions, so it runs inside the JVM with no explode and no shuffle.
    """
    if isinstance(dtype, T.StructType):
        as_pos = col.cast(positional(dtype))
        result = F.lit(1).cast("long")
        for i, f in enumerate(dtype.fields):
            if _is_nested(f.dataType):
                result = result * fanout(as_pos.getField(f"f{i}"), f.dataType)
        return result
    if isinstance(dtype, T.ArrayType):
        elem = dtype.elementType
        if _is_nested(elem):
            total = F.aggregate(col, F.lit(0).cast("long"), lambda acc, x: acc + fanout(x, elem))
        else:
            total = F.size(col).cast("long")
        return F.coalesce(F.greatest(F.lit(1).cast("long"), total), F.lit(1).cast("long"))
    return F.lit(1).cast("long")

