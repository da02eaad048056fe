"""Text dialects of annotation releases."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Separator names accepted by the generic conversion, matched in any case; other values are literal.
SEPARATOR_NAMES = {"comma": ",", "tab": "\t", "semicolon": ";", "pipe": "|"}


def separator(name: str) -> str:
    """Map ``comma``/``tab``/``semicolon``/``pipe`` (any case) to the character; else use it literally."""
    return SEPARATOR_NAMES.get(name.lower(), name)


@dataclass(frozen=True)
class Dialect:
    """How a delimited release is written.

    ``null`` is the whole-field null token (an unquoted empty field is always NULL). ``nan`` is a
    token that means NaN in floating-point columns and stays literal in text columns. ``comment``
    skips lines starting with it (and would also swallow a header starting with it). ``positional``
    stacks several files by column position under the first file's header; otherwise every file's
    header must match. ``names`` names the columns of a headerless release.
    """

    sep: str = "\t"
    header: bool = True
    null: str = ""
    nan: str | None = None
    comment: str | None = None
    quote: str = '"'
    escape: str = "\\"
    multiline: bool = False
    trim: bool = False
    positional: bool = False
    names: tuple[str, ...] | None = None
    options: dict = field(default_factory=dict)

    def but(self, **changes) -> Dialect:
        return replace(self, **changes)

    def reader_options(self) -> dict[str, str]:
        opts = {
            "sep": self.sep,
            "header": str(self.header).lower(),
            "nullValue": self.null,
            "quote": self.quote,
            "escape": self.escape,
            "multiLine": str(self.multiline).lower(),
            "ignoreLeadingWhiteSpace": str(self.trim).lower(),
            "ignoreTrailingWhiteSpace": str(self.trim).lower(),
            "mode": "PERMISSIVE",
        }
        if self.comment:
            opts["comment"] = self.comment
        opts.update(self.options)
        return opts


TSV = Dialect()
CSV = Dialect(sep=",")
