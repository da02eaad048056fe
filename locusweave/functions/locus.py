"""Locus clean-up: chromosome names and packed variant identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The primary assembly chromosomes kept by the clinical and cohort loads: autosomes 1-22, X and Y.
PRIMARY_CHROMOSOMES = tuple(str(i) for i in range(1, 23)) + ("X", "Y")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_chr_prefix(c: Column | str) -> Column:
    """Remove one leading ``chr`` (anchored, case-sensitive): ``chr7`` -> ``7``, ``chrchr7`` -> ``chr7``.

    ``chrM`` becomes ``M``; no mitochondrial aliasing is applied. NULL stays NULL.
    """
    return F.regexp_replace(_col(c).cast("string"), r"^chr", "")


def is_primary_chromosome(c: Column | str) -> Column:
    """True for 1-22, X, Y (exact text); NULL and every other contig give false."""
    return F.coalesce(_col(c).isin(*PRIMARY_CHROMOSOMES), F.lit(False))


def parse_variant_id(c: Column | str, sep: str = "-") -> dict[str, Column]:
    """Split ``Y-2787-A-G`` into chromosome, start (long), reference, alternate.

    Missing parts are NULL, extra parts are ignored, and a start that is not a whole number is NULL.
    The chromosome loses one leading ``chr``.
    """
    parts = F.split(_col(c), _regex_escape(sep), -1)
    return {
        "chromosome": strip_chr_prefix(F.get(parts, 0)),
        "start": F.get(parts, 1).try_cast("long"),
        "reference": F.get(parts, 2),
        "alternate": F.get(parts, 3),
    }


def _regex_escape(s: str) -> str:
    import re

    return re.escape(s)
