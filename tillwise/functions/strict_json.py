"""Strict decoding of topic values, one value at a time.

Spark's JSON reader is lenient where the checkout topics must be strict: it
ignores unknown fields, accepts single quotes and rewrites numbers (``1.50``
becomes ``1.5``).  These helpers decide validity exactly and keep scalars as
the text that was sent.  They are small per-value functions; Spark calls them
from an Arrow-batched pandas UDF (see :mod:`tillwise.sources.decode`) and only
for values that the JVM-side fast path cannot settle.

Every function returns ``(status, payload)`` where ``status`` is ``"ok"``,
``"null"`` for a null record (the text ``null``), or a short reason naming why
the value is invalid.
"""

from __future__ import annotations

import json

# JSON white space: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"

OK = "ok"
NULL = "null"


class _Number(str):
    """A JSON number kept as the text it was written with."""


class _Object(list):
    """A JSON object kept as its list of (name, value) pairs, duplicates included."""


def _reject_constant(name: str):
    raise ValueError(f"non-JSON constant {name}")


_DECODER = json.JSONDecoder(
    object_pairs_hook=_Object,
    parse_float=_Number,
    parse_int=_Number,
    parse_constant=_reject_constant,
    strict=True,
)


def _has_lone_surrogate(text: str) -> bool:
    try:
        text.encode("utf-8")
    except UnicodeEncodeError:
        return True
    return False


def _prepare(raw: bytes, opener: str) -> tuple[str, str | None]:
    """Return (status, body): body is the text from its first non-blank char."""
    try:
        text = bytes(raw).decode("utf-8")
    except UnicodeDecodeError:
        return "invalid UTF-8", None
    body = text.lstrip(JSON_WHITESPACE)
    if not body:
        return "empty value", None
    if body.rstrip(JSON_WHITESPACE) == "null":
        return NULL, None
    if body[0] != opener:
        kind = "object" if opener == "{" else "array"
        return f"not a JSON {kind}", None
    return OK, body


def _parse(body: str):
    try:
        parsed, _end = _DECODER.raw_decode(body)
    except (ValueError, RecursionError) as exc:
        return f"bad JSON: {exc}", None
    return OK, parsed


_LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def decode_flat_object(raw: bytes, names: tuple[str, ...], lenient: bool = False) -> tuple[str, tuple | None]:
    """Decode one JSON object whose only members are ``names`` with scalar values.

    Numbers and booleans become their text as written, a missing name gives
    None and a repeated name keeps its last value.  Text after the object is
    ignored.  With ``lenient``, names match whatever the case of their ASCII
    letters, and other members are ignored.
    """
    status, body = _prepare(raw, "{")
    if status != OK:
        return status, None
    status, obj = _parse(body)
    if status != OK:
        return status, None
    values = dict.fromkeys(names)
    known = {name.translate(_LOWER): name for name in names} if lenient else {}
    for name, value in obj:
        if lenient:
            name = known.get(name.translate(_LOWER))
            if name is None:
                continue
        if name not in values:
            return f"unexpected field {name!r}", None
        if isinstance(value, list):
            return f"nested value in {name}", None
        if value is True:
            text = "true"
        elif value is False:
            text = "false"
        elif value is None:
            text = None
        else:
            text = str(value)
            if _has_lone_surrogate(text):
                return f"unpaired surrogate in {name}", None
        values[name] = text
    return OK, tuple(values[n] for n in names)


def _scalar_texts(value) -> tuple[str, str]:
    """A scalar as JSON text, and as text that is equal for equal kinds and values."""
    if value is None or value is True or value is False:
        text = json.dumps(value)
        return text, text
    if not isinstance(value, _Number):
        text = json.dumps(value, ensure_ascii=False)
        return text, text
    text = str(value)
    if any(c in text for c in ".eE"):
        # Adding zero turns -0.0 into 0.0.
        return text, f"float {float(text) + 0.0}"
    return text, "int 0" if text == "-0" else f"int {text}"


def _texts(value) -> tuple[str, str]:
    """Compact JSON text of a decoded value, and text that is equal for equal values.

    Numbers keep their written form in the first.  Integers compare as text,
    so they may have any length.  Nested values are taken innermost first
    instead of by recursion, so they may be as deep as the parser allows.
    """
    if not isinstance(value, list):
        return _scalar_texts(value)
    containers = [value]
    for container in containers:
        inner = [v for _, v in container] if isinstance(container, _Object) else container
        containers.extend(v for v in inner if isinstance(v, list))
    done = {}

    def texts(v):
        return done[id(v)] if isinstance(v, list) else _scalar_texts(v)

    for container in reversed(containers):
        if isinstance(container, _Object):
            members = [(json.dumps(k, ensure_ascii=False), *texts(v)) for k, v in container]
            last = {name: identity for name, _, identity in members}
            done[id(container)] = (
                "{" + ",".join(f"{name}:{text}" for name, text, _ in members) + "}",
                "{" + ",".join(f"{name}:{last[name]}" for name in sorted(last)) + "}",
            )
        else:
            pairs = [texts(v) for v in container]
            done[id(container)] = tuple("[" + ",".join(p[i] for p in pairs) + "]" for i in (0, 1))
    return done[id(value)]


def decode_ordered_set(raw: bytes) -> tuple[str, list | None]:
    """Decode one JSON array into the compact text of its distinct elements.

    The first occurrence of each element is kept, in array order; ``"4011"``
    and ``4011`` differ in kind and are both kept.
    """
    status, body = _prepare(raw, "[")
    if status != OK:
        return status, None
    status, arr = _parse(body)
    if status != OK:
        return status, None
    seen = set()
    out = []
    for element in arr:
        text, key = _texts(element)
        if key in seen:
            continue
        seen.add(key)
        if _has_lone_surrogate(text):
            return "unpaired surrogate in element", None
        out.append(text)
    return OK, out
