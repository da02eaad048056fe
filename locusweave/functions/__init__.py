"""Column expressions shared by the loads. Everything here returns a ``Column`` and stays JVM-side."""

from locusweave.functions.fields import (
    flatten_newlines_expr,
    key_from_file_name,
    parse_gene_key,
    parse_tagged_lists,
    split_multivalue,
)
from locusweave.functions.locus import PRIMARY_CHROMOSOMES, is_primary_chromosome, parse_variant_id, strip_chr_prefix
from locusweave.functions.names import sanitize_name, sanitize_names, strip_version_prefix

__all__ = [
    "PRIMARY_CHROMOSOMES",
    "flatten_newlines_expr",
    "is_primary_chromosome",
    "key_from_file_name",
    "parse_gene_key",
    "parse_tagged_lists",
    "parse_variant_id",
    "sanitize_name",
    "sanitize_names",
    "split_multivalue",
    "strip_chr_prefix",
    "strip_version_prefix",
]
