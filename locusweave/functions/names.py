"""Column-name rules. Each style yields different public names, so they are kept apart."""

from __future__ import annotations

import re
from collections.abc import Iterable

# collapse: every run of these characters becomes one "_" (edges are not trimmed).
_COLLAPSE_RUN = re.compile(r"[ ,;{}()\n\t=]+")
# each: every single one of these characters becomes "_".
_EACH_CHARS = re.compile(r"[ ,;=]")

STYLES = ("collapse", "each", "brackets", "brackets_trim", "brackets_dots_trim", "dots")


def _brackets(name: str) -> str:
    return name.replace("(", "[").replace(")", "]").replace(" ", "_")


def _trim_one(name: str) -> str:
    if name.startswith("_"):
        name = name[1:]
    if name.endswith("_"):
        name = name[:-1]
    return name


def sanitize_name(name: str, style: str) -> str:
    """Rewrite one column name.

    * ``collapse``: each run of space , ; { } ( ) line feed, tab or = becomes one ``_``
    * ``each``: each space , ; = becomes ``_``; parentheses stay
    * ``brackets``: ``(`` -> ``[``, ``)`` -> ``]``, space -> ``_``
    * ``brackets_trim``: ``brackets``, then at most one leading and one trailing ``_`` removed
    * ``brackets_dots_trim``: as ``brackets_trim`` with ``.`` -> ``_`` before the trim
    * ``dots``: ``.`` -> ``_``
    """
    if style == "collapse":
        return _COLLAPSE_RUN.sub("_", name)
    if style == "each":
        return _EACH_CHARS.sub("_", name)
    if style == "brackets":
        return _brackets(name)
    if style == "brackets_trim":
        return _trim_one(_brackets(name))
    if style == "brackets_dots_trim":
        return _trim_one(_brackets(name).replace(".", "_"))
    if style == "dots":
        return name.replace(".", "_")
    raise ValueError(f"unknown name style {style!r}; expected one of {STYLES}")


def check_unique(names: Iterable[str], what: str = "column names") -> list[str]:
    """Raise a clear error when two columns would get the same name."""
    names = list(names)
    seen: dict[str, int] = {}
    for n in names:
        seen[n] = seen.get(n, 0) + 1
    dupes = sorted(n for n, k in seen.items() if k > 1)
    if dupes:
        raise ValueError(f"name collision in {what}: {dupes}")
    return names


def sanitize_names(names: Iterable[str], style: str) -> list[str]:
    """Rewrite every name in one style and reject collisions."""
    return check_unique((sanitize_name(n, style) for n in names), f"{style} names")


def strip_version_prefix(names: Iterable[str], version: str) -> list[str]:
    """Names of a versioned release lose their ``<version>_`` prefix.

    For a name containing ``<version>_`` the first matching rule wins: containing ``END`` gives
    ``variant_end``, ``GENE`` gives ``symbol``, ``CLASS`` gives ``variant_class``; otherwise the prefix
    is removed and the rest lower-cased. Other names are unchanged. Collisions are an error.
    """
    prefix = f"{version}_"
    out = []
    for n in names:
        if prefix not in n:
            out.append(n)
        elif "END" in n:
            out.append("variant_end")
        elif "GENE" in n:
            out.append("symbol")
        elif "CLASS" in n:
            out.append("variant_class")
        else:
            out.append(n.replace(prefix, "", 1).lower())
    return check_unique(out, f"names after removing {prefix!r}")
