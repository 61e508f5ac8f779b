"""Full-width / half-width folding as built-in ``translate`` expressions.

Folding maps the 94 full-width forms U+FF01-U+FF5E to ASCII U+0021-U+007E
(an offset of 0xFEE0) and the ideographic space U+3000 to U+0020. Nothing else
changes, so this is narrower than NFKC: U+3002 (the ideographic full stop)
stays as it is. Both tables are generated from that rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OFFSET = 0xFEE0
_ASCII = "".join(chr(c) for c in range(0x21, 0x7F)) + " "
_FULL = "".join(chr(c + _OFFSET) for c in range(0x21, 0x7F)) + "　"


def to_halfwidth(col: Column | str) -> Column:
    """Fold full-width forms and U+3000 to ASCII; null stays null."""
    return F.translate(F.col(col) if isinstance(col, str) else col, _FULL, _ASCII)


def to_fullwidth(col: Column | str) -> Column:
    """Widen printable ASCII and the space; the inverse of to_halfwidth."""
    return F.translate(F.col(col) if isinstance(col, str) else col, _ASCII, _FULL)


def halfwidth_py(text: str | None) -> str | None:
    """The same folding for plain Python strings (used inside tasks)."""
    if text is None:
        return None
    return text.translate(_HALF_TABLE)


_HALF_TABLE = {ord(f): a for f, a in zip(_FULL, _ASCII)}
