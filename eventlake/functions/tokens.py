"""Card token: the join key that stands in for a card or entity identifier.

The token is a six-character prefix of the identifier followed by a SHA-256
digest of a self-salted form of it. It is built from built-in expressions only,
so it stays inside whole-stage code generation and needs no Python worker.

The token is not an anonymisation: the digest has no secret and the clear
identifier is usually stored next to it. Treat it as a join key only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set that Java's String.trim removes.
_CTRL = "[\\x{0}-\\x{20}]"
_LEADING = f"^{_CTRL}+"
_TRAILING = f"{_CTRL}+\\z"


def strip_control(col: Column) -> Column:
    """Remove characters U+0000..U+0020 from both ends (unlike ``trim``, which drops spaces only)."""
    return F.regexp_replace(F.regexp_replace(col, _LEADING, ""), _TRAILING, "")


def _rstrip_control(col: Column) -> Column:
    return F.regexp_replace(col, _TRAILING, "")


def card_token(card_id: Column) -> Column:
    """Token of an identifier column; NULL stays NULL.

    With ``c`` the identifier stripped of control characters and spaces at both ends:
    prefix = first six characters of ``c`` without trailing blanks;
    hash input = ``00000`` when ``c`` is shorter than two characters, else ``c`` followed
    by its characters 3..12, without trailing blanks;
    token = prefix + lower-case hex SHA-256 of the hash input with leading zeros removed.
    """
    c = strip_control(card_id)
    prefix = _rstrip_control(F.substring(c, 1, 6))
    salted = F.when(F.char_length(c) < 2, F.lit("00000")).otherwise(
        _rstrip_control(F.concat(c, F.substring(c, 3, 10)))
    )
    digest = F.regexp_replace(F.sha2(salted, 256), "^0+", "")
    return F.when(card_id.isNotNull(), F.concat(prefix, digest))


def sha256_upper_token(card_id: Column) -> Column:
    """Alternative token: upper-case hex SHA-256 of the identifier with blanks stripped."""
    return F.upper(F.sha2(strip_control(card_id), 256))
