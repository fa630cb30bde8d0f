"""Pairing of A and B columns and assignment of comparison methods.

A reconciliation compares column pairs. Pairs come from two aligned column
lists (zipped by position) or from an explicit A-to-B mapping; methods come
from one global method, from assignments addressed by pair label, or from an
ordered method list. Everything here runs on the driver over a handful of
names and never touches data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from tablerecon.functions.methods import DEFAULT_GLOBAL_METHOD, FALLBACK_METHOD, get_method

SOURCE_GLOBAL = "global"
SOURCE_USER = "user"
SOURCE_FALLBACK = "fallback_strict_equal"
SOURCE_LIST = "list"


@dataclass(frozen=True)
class Pair:
    """One A column compared with one B column; ``index`` counts from 1."""

    index: int
    column_a: str
    column_b: str

    @property
    def label(self) -> str:
        return pair_label(self.column_a, self.column_b)


@dataclass(frozen=True)
class Comparison:
    """A pair with its method, where the method came from, and its options."""

    pair: Pair
    method: str
    method_source: str = SOURCE_USER
    options: dict[str, Any] = field(default_factory=dict)


def pair_label(column_a: str, column_b: str) -> str:
    """The label used to address a pair: 'A / B', upper-cased."""
    return f"{column_a} / {column_b}".upper()


def _names(columns: Iterable[str]) -> list[str]:
    return [c.strip() for c in columns if c is not None and c.strip()]


def pair_by_position(columns_a: Sequence[str], columns_b: Sequence[str]) -> list[Pair]:
    """Zip two column lists, stopping at the shorter one."""
    a, b = _names(columns_a), _names(columns_b)
    if not a or not b:
        raise ValueError("pairing by position needs at least one column on each side")
    return [Pair(i + 1, x, y) for i, (x, y) in enumerate(zip(a, b))]


def pair_by_mapping(mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> list[Pair]:
    """Pairs from an explicit A-to-B mapping, in order; blank entries are skipped
    and the remaining pairs are numbered consecutively."""
    items = mapping.items() if isinstance(mapping, Mapping) else mapping
    pairs: list[Pair] = []
    seen_a: set[str] = set()
    for column_a, column_b in items:
        a = (column_a or "").strip()
        b = (column_b or "").strip()
        if not a or not b:
            continue
        if a in seen_a:
            raise ValueError(f"column {a!r} of side A is mapped twice")
        seen_a.add(a)
        pairs.append(Pair(len(pairs) + 1, a, b))
    if not pairs:
        raise ValueError("the mapping names no pair")
    return pairs


def assign_global(pairs: Sequence[Pair], method: str | None = None, options: Mapping[str, Any] | None = None) -> list[Comparison]:
    """One method for every pair; ``math_sub`` when none is given."""
    method = method or DEFAULT_GLOBAL_METHOD
    get_method(method)
    return [Comparison(p, method, SOURCE_GLOBAL, dict(options or {})) for p in pairs]


def assign_by_label(
    pairs: Sequence[Pair],
    assignments: Sequence[tuple[str, str]] | Mapping[str, str],
    options: Mapping[str, Mapping[str, Any]] | None = None,
) -> list[Comparison]:
    """Methods addressed by pair label, compared upper-cased.

    Assignments apply in order, so the last one for a label wins; labels that
    name no pair are ignored; pairs without one fall back to ``strict_equal``.
    """
    items = assignments.items() if isinstance(assignments, Mapping) else assignments
    chosen: dict[str, str] = {}
    labels = {p.label for p in pairs}
    for label, method in items:
        key = (label or "").strip().upper()
        if key in labels and method:
            get_method(method)
            chosen[key] = method
    opts = options or {}
    out = []
    for p in pairs:
        if p.label in chosen:
            m = chosen[p.label]
            out.append(Comparison(p, m, SOURCE_USER, dict(opts.get(m, {}))))
        else:
            out.append(Comparison(p, FALLBACK_METHOD, SOURCE_FALLBACK, {}))
    return out


def assign_by_list(
    pairs: Sequence[Pair],
    methods: Sequence[str | tuple[str, Mapping[str, Any]]],
) -> list[Comparison]:
    """Pair i takes method i and the last method repeats; no methods, no comparisons."""
    entries: list[tuple[str, dict[str, Any]]] = []
    for m in methods:
        if isinstance(m, str):
            entries.append((m, {}))
        else:
            entries.append((m[0], dict(m[1] or {})))
    for method_id, _ in entries:
        get_method(method_id)
    if not entries:
        return []
    out = []
    for i, p in enumerate(pairs):
        method_id, opts = entries[min(i, len(entries) - 1)]
        out.append(Comparison(p, method_id, SOURCE_LIST, opts))
    return out


def assign_strict(
    pairs: Sequence[Pair],
    methods: Sequence[str],
    options: Mapping[str, Mapping[str, Any]] | None = None,
) -> list[Comparison]:
    """One method per pair, in order, as a stored request gives them.

    The number of methods must equal the number of pairs.
    """
    if len(methods) != len(pairs) or not pairs:
        raise ValueError(f"{len(methods)} methods for {len(pairs)} pairs: need one method per pair")
    opts = options or {}
    for m in methods:
        get_method(m)
    return [Comparison(p, m, SOURCE_USER, dict(opts.get(m, {}))) for p, m in zip(pairs, methods)]


def batch_jobs(structures: Sequence[Any], method_sets: Sequence[Any]) -> list[tuple[Any, Any]]:
    """Pair request structures with method sets for a batch of reconciliations.

    The batch runs max(n, m) jobs for n structures and m method sets; past the
    end of the shorter list, its **first** item is used again.
    """
    if not structures or not method_sets:
        raise ValueError("a batch needs at least one structure and one method set")
    n = max(len(structures), len(method_sets))
    return [
        (structures[i] if i < len(structures) else structures[0],
         method_sets[i] if i < len(method_sets) else method_sets[0])
        for i in range(n)
    ]
