"""Packed and multi-valued field parsers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_multivalue(c: Column | str, sep: str) -> Column:
    """Split on a literal separator into an array; no trimming, empty items kept, NULL gives NULL."""
    return F.split(_col(c), re.escape(sep), -1)


def parse_gene_key(c: Column | str, sep: str = "_") -> dict[str, Column]:
    """``672_BRCA1`` -> entrez_gene_id ``672`` (text) and symbol ``BRCA1``.

    The symbol is the second ``_`` part, so ``9_A_B`` gives ``A`` and ``9`` gives a NULL symbol.
    """
    parts = F.split(_col(c), re.escape(sep), -1)
    return {"entrez_gene_id": F.get(parts, 0), "symbol": F.get(parts, 1)}


# Mutation-class tags of the curated sorted gene file, in slot order.
CLASS_TAGS = ("DM", "DM?", "DP", "DFP", "FP", "R")


def parse_tagged_lists(c: Column | str, tags: tuple[str, ...] = CLASS_TAGS) -> dict[str, Column]:
    """Parse ``DM[a,b]~DM?[]~DP[c]...`` by slot position into one array column per tag.

    Slot *i* must start with tag *i* followed by ``[``; the text up to ``]`` (or the end) is split on
    commas. A wrongly tagged or empty slot gives ``[""]``; a missing slot gives NULL.
    """
    slots = F.split(_col(c), "~", -1)
    out = {}
    for i, tag in enumerate(tags):
        pattern = "^" + re.escape(tag) + r"\[([^\]]*)"
        out[tag] = F.split(F.regexp_extract(F.get(slots, i), pattern, 1), ",", -1)
    return out


def key_from_file_name(path: Column | str, pattern: str) -> Column:
    """Derive a key from a file location: the first group of ``pattern`` matched against the
    percent-decoded file name; ``""`` when the pattern does not match.

    ``+`` is protected before decoding so that it survives (URL decoding would turn it into a space).
    """
    name = F.regexp_extract(_col(path), r"([^/]*)$", 1)
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(decoded, pattern, 1)


def decoded_file_name(path: Column | str) -> Column:
    """The last path element of a file URI, percent-decoded, with ``+`` kept."""
    name = F.regexp_extract(_col(path), r"([^/]*)$", 1)
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def flatten_newlines_expr(c: Column | str) -> Column:
    """Each line feed becomes one space; carriage returns, tabs and everything else are kept."""
    return F.translate(_col(c), "\n", " ")
