"""JSON documents as plain values: their fields, and one spelling for equal content.

Small helpers for user-defined functions, where Spark's JSON functions would need
to know the fields beforehand.  Numbers are read as decimals, so none loses digits.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import MAX_EMAX, MAX_PREC, MIN_EMIN, Context, Decimal

_EXACT = Context(prec=MAX_PREC, Emax=MAX_EMAX, Emin=MIN_EMIN)
_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", Decimal: "number", type(None): "null"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def parse(text: str):
    """The value that ``text`` spells; raises ``ValueError`` where it is not JSON."""
    return json.loads(text, parse_int=Decimal, parse_float=Decimal, parse_constant=_refuse)


def _storable(text: str) -> str:
    """``text`` with ``?`` for halves of characters, which JSON can spell and UTF-8 cannot."""
    return text.encode("utf-8", "replace").decode("utf-8")


def spelled(value) -> str:
    """JSON text that is the same for equal values: sorted keys, no spaces, shortest numbers."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(key)}:{spelled(value[key])}" for key in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(spelled, value)) + "]"
    if isinstance(value, Decimal):
        short = _EXACT.normalize(value) if value else Decimal(0)
        return format(short, "f") if abs(short.adjusted()) < 20 else str(short)
    return json.dumps(value)


def typed_paths(value, path: str = "") -> Iterator[tuple[str, str]]:
    """Every path of keys below ``value`` with the type found there; lists add ``[]``."""
    if isinstance(value, dict):
        for key, inner in value.items():
            below = _storable(f"{path}.{key}" if path else key)
            yield below, _TYPES[type(inner)]
            yield from typed_paths(inner, below)
    elif isinstance(value, list):
        for inner in value:
            yield from typed_paths(inner, f"{path}[]")


def leaves(value: dict, path: str = "") -> Iterator[tuple[str, str]]:
    """The dotted path and spelling of every value that is neither an object nor null."""
    for key, inner in value.items():
        below = _storable(f"{path}.{key}" if path else key)
        if isinstance(inner, dict):
            yield from leaves(inner, below)
        elif inner is not None:
            yield below, spelled(inner)
