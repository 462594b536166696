"""Field presence through nested lists, compiled into SQL expressions.

A mapped path is walked from the document root.  A list of structs splits
the walk into one branch per element; a branch that meets a NULL struct, a
NULL or empty list or a NULL element ends there as one unfilled slot, and
a branch that reaches the leaf is one slot.  A scalar is filled when it is
not NULL; text needs a character outside Unicode White_Space and
``hasName`` must be true.  A list of scalars is one slot, filled when any
element is.

All paths of a rule are folded into one trie, so each nested list of a
document is traversed once per rule, whatever the number of paths below
it.  The traversal is one higher-order SQL expression per row (no explode,
no shuffle), generated as text so that building it costs one call.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

from fillgauge.functions.text import NON_BLANK_PATTERN

# Boolean leaves that only count as filled when true.
TRUE_REQUIRED_FLAGS = ("hasName",)

_names = itertools.count()


def fresh(prefix: str = "v") -> str:
    """A lambda variable name unique within the process."""
    return f"{prefix}{next(_names)}"


def sql_str(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def q(name: str) -> str:
    """A quoted identifier."""
    return "`" + name.replace("`", "``") + "`"


def struct_sql(fields: list[tuple[str, str]]) -> str:
    return "named_struct(" + ", ".join(f"{sql_str(n)}, {e}" for n, e in fields) + ")"


def let_sql(value: str, body) -> str:
    """Evaluate ``value`` once and use it in ``body`` through a lambda variable."""
    v = fresh("l")
    return f"element_at(transform(array({value}), {v} -> {body(v)}), 1)"


NON_BLANK_SQL = sql_str(NON_BLANK_PATTERN)


def has_text_sql(v: str) -> str:
    """Whether ``v`` has a character that isn't blank.

    Most texts begin with a visible ASCII character, which two comparisons
    tell at a fraction of the pattern's cost.
    """
    return f"({v} IS NOT NULL AND (({v} >= '!' AND {v} < '\\u007F') OR {v} RLIKE {NON_BLANK_SQL}))"


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    leaf: bool = False


def _trie(segment_lists: list[list[str]]) -> _Node:
    root = _Node()
    for segs in segment_lists:
        node = root
        for s in segs:
            node = node.children.setdefault(s, _Node())
        node.leaf = True
    return root


def _scalar_filled(v: str, dtype: DataType, name: str) -> str:
    if isinstance(dtype, StringType):
        return has_text_sql(v)
    if isinstance(dtype, BooleanType) and name in TRUE_REQUIRED_FLAGS:
        return f"coalesce({v}, false)"
    return f"({v} IS NOT NULL)"


def _leaf_filled(v: str, dtype: DataType, name: str) -> str:
    if isinstance(dtype, ArrayType):
        x = fresh("e")
        return f"coalesce(exists({v}, {x} -> {_scalar_filled(x, dtype.elementType, name)}), false)"
    return _scalar_filled(v, dtype, name)


def _counts(slots: str, filled: str) -> str:
    return struct_sql([("s", slots), ("f", filled)])


def _walk(v: str, dtype: DataType, node: _Node, name: str) -> str:
    """Counts of every leaf below ``node``; a field of a NULL struct is one unfilled slot."""
    if node.leaf:
        return _counts("1L", f"CASE WHEN {_leaf_filled(v, dtype, name)} THEN 1L ELSE 0L END")
    if isinstance(dtype, StructType):
        return struct_sql([(n, _walk(f"{v}.{q(n)}", dtype[n].dataType, c, n))
                           for n, c in node.children.items()])
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
        return let_sql(f"CAST(greatest(size({v}), 1) AS BIGINT)",
                       lambda slots: _walk_list(v, slots, dtype.elementType, node))
    raise TypeError(f"cannot descend into {dtype.simpleString()} at {name}")


def _walk_list(items: str, slots: str, dtype: StructType, node: _Node, at: str = "") -> str:
    """Counts of every leaf below ``node`` over a list of structs, or over what each has at ``at``.

    Leaves are counted over the whole list, so nothing is summed element by
    element.  ``slots`` counts the branches, with those that ended further up.
    """
    parts = []
    for name, child in node.children.items():
        x, inner = fresh("x"), dtype[name].dataType
        place = f"{at}.{q(name)}"
        if child.leaf:
            filled = f"filter({items}, {x} -> {_leaf_filled(x + place, inner, name)})"
            part = _counts(slots, f"CAST(greatest(size({filled}), 0) AS BIGINT)")
        elif isinstance(inner, StructType):
            part = _walk_list(items, slots, inner, child, place)
        elif isinstance(inner, ArrayType) and isinstance(inner.elementType, StructType):
            # Where an element has a list that isn't empty, its branch splits up.
            lists = f"filter({items}, {x} -> size({x}{place}) > 0){place}"
            part = let_sql(lists, lambda split, t=inner.elementType, c=child: let_sql(
                f"flatten({split})", lambda below: let_sql(
                    f"{slots} - greatest(size({split}), 0) + greatest(size({below}), 0)",
                    lambda n: _walk_list(below, n, t, c))))
        else:
            raise TypeError(f"cannot descend into {inner.simpleString()} at {name}")
        parts.append((name, part))
    return struct_sql(parts)


def _pick(result: str, segs: list[str]) -> str:
    return result + "".join(f".{q(s)}" for s in segs)


PATHS_TYPE = "array<struct<path:string,label:string,n_slots:bigint,n_filled:bigint>>"
LABELS_TYPE = "array<struct<label:string,n_slots:bigint,n_filled:bigint,filled:boolean>>"
GAPS_TYPE = "array<struct<path:string,label:string,n_null:bigint,n_empty:bigint>>"


def presence_sql(doc: str, doc_type: StructType, leaves: list,
                 want: tuple[str, ...] = ("paths", "labels")) -> str:
    """SQL of struct(paths, labels) for one document, or of the one that ``want`` names.

    ``leaves`` are mapped leaf paths (objects with path, label, segments).
    ``paths`` is an array of struct(path, label, n_slots, n_filled);
    ``labels`` sums them per label, with ``filled`` true when every slot of
    every path of the label is filled.
    """
    if not leaves:
        types = {"paths": PATHS_TYPE, "labels": LABELS_TYPE}
        return struct_sql([(f, f"CAST(array() AS {types[f]})") for f in want])
    trie = _trie([p.segments for p in leaves])
    label_order = sorted({p.label for p in leaves})

    def build(pres: str) -> str:
        paths = [struct_sql([("path", sql_str(p.path)), ("label", sql_str(p.label)),
                             ("n_slots", _pick(pres, p.segments) + ".s"),
                             ("n_filled", _pick(pres, p.segments) + ".f")]) for p in leaves]
        labels = []
        for lab in label_order:
            mine = [p for p in leaves if p.label == lab]
            slots = " + ".join(_pick(pres, p.segments) + ".s" for p in mine)
            filled = " + ".join(_pick(pres, p.segments) + ".f" for p in mine)
            labels.append(struct_sql([("label", sql_str(lab)), ("n_slots", f"({slots})"),
                                      ("n_filled", f"({filled})"),
                                      ("filled", f"(({slots}) = ({filled}))")]))
        found = {"paths": paths, "labels": labels}
        return struct_sql([(f, "array(" + ", ".join(found[f]) + ")") for f in want])

    return let_sql(_walk(doc, doc_type, trie, ""), build)


def _gap_walk(v: str, dtype: DataType, segs: list[str]) -> str:
    """(n_null, n_empty) occurrences of the container at the end of ``segs``."""
    zero = struct_sql([("n_null", "0L"), ("n_empty", "0L")])
    if not segs:
        empty = f"CASE WHEN size({v}) = 0 THEN 1L ELSE 0L END" \
            if isinstance(dtype, ArrayType) else "0L"
        return (f"CASE WHEN {v} IS NULL THEN {struct_sql([('n_null', '1L'), ('n_empty', '0L')])} "
                f"ELSE {struct_sql([('n_null', '0L'), ('n_empty', empty)])} END")
    if isinstance(dtype, StructType):
        head, rest = segs[0], segs[1:]
        return (f"CASE WHEN {v} IS NULL THEN {zero} "
                f"ELSE {_gap_walk(f'{v}.{q(head)}', dtype[head].dataType, rest)} END")
    if isinstance(dtype, ArrayType):
        x, a, b = fresh("x"), fresh("a"), fresh("b")
        per_element = f"transform({v}, {x} -> {_gap_walk(x, dtype.elementType, segs)})"
        add = struct_sql([("n_null", f"{a}.n_null + {b}.n_null"),
                          ("n_empty", f"{a}.n_empty + {b}.n_empty")])
        return (f"CASE WHEN {v} IS NULL OR size({v}) = 0 THEN {zero} "
                f"ELSE aggregate({per_element}, {zero}, ({a}, {b}) -> {add}) END")
    raise TypeError(f"cannot descend into {dtype.simpleString()}")


def container_gaps_sql(doc: str, doc_type: StructType, containers: list) -> str:
    """SQL of an array of struct(path, label, n_null, n_empty) for mapped containers."""
    if not containers:
        return f"CAST(array() AS {GAPS_TYPE})"
    items = []
    for p in containers:
        items.append(let_sql(_gap_walk(doc, doc_type, p.segments), lambda g, p=p: struct_sql([
            ("path", sql_str(p.path)), ("label", sql_str(p.label)),
            ("n_null", f"{g}.n_null"), ("n_empty", f"{g}.n_empty")])))
    return "array(" + ", ".join(items) + ")"
