"""Time text rules of the activity feed, as built-in column expressions.

Producers write payload times in many shapes: ISO with ``Z`` or an offset, SQL
style, epoch milliseconds as text or number. The lake keeps times as text in one
form, ``yyyy-MM-dd HH:mm:ss[.SSS]``, without applying zone offsets.

Every rule here is arithmetic and string work on the value itself: none of them
reads the session time zone, so results are the same on every cluster.
Inputs that cannot be read give NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch millisecond that still formats as a four-digit year
# (9999-12-31 23:59:59.999 UTC), as text of fifteen digits.
MAX_EPOCH_MS = 253402300799999
_MAX_EPOCH_TEXT = str(MAX_EPOCH_MS)
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# The expressions below are written so that each sub-expression appears once or
# twice: they are applied to several columns of a wide table, and repeated
# sub-trees would push the generated code past the JVM's method size limit.


def _epoch_digits(text: Column) -> Column:
    """Digits of an epoch-millisecond text (optional ``+``, leading zeros dropped), else empty."""
    return F.regexp_extract(text, "^\\+?0*([0-9]{1,15})\\z", 1)


def _in_range(digits: Column) -> Column:
    n = F.length(digits)
    return n.between(1, 14) | ((n == 15) & (digits <= F.lit(_MAX_EPOCH_TEXT)))


def format_epoch_ms(ms: Column) -> Column:
    """UTC ``yyyy-MM-dd HH:mm:ss`` of epoch milliseconds, plus ``.SSS`` when not a whole second.

    The milliseconds are added to the NTZ epoch (no zone involved) and cast to text,
    which prints the fraction without trailing zeros; three zeros are appended and the
    fraction is cut back to three digits, or dropped when there was none.
    """
    text = F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH_NTZ)).cast("string")
    return F.regexp_replace(
        F.concat(text, F.lit("000")), "^(.{19})(\\.[0-9]{3})?.*\\z", "$1$2"
    )


def epoch_ms_date(ms: Column) -> Column:
    """UTC date ``yyyy-MM-dd`` of epoch milliseconds."""
    return F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH_NTZ)).cast("date").cast("string")


def _epoch_text(text: Column, fmt) -> Column:
    digits = _epoch_digits(text)
    return F.when(_in_range(digits), fmt(digits.cast("bigint")))


def normalize_time(text: Column) -> Column:
    """Normalise one time text; the first rule that applies wins.

    * contains ``T``: date part, a space, then the time part up to its first ``Z``
      (offsets and fractions kept as written); NULL when nothing usable follows the ``T``;
    * contains ``-`` or ``:``: unchanged;
    * digits (optional ``+``) up to year 9999: epoch milliseconds formatted in UTC;
    * anything else (empty, ``abc``, padded digits): NULL.
    """
    iso = F.when(
        ~text.rlike("^[^T]*T+\\z") & ~text.rlike("^[^T]*TZ+(T.*)?\\z"),
        F.concat(
            F.split_part(text, F.lit("T"), F.lit(1)),
            F.lit(" "),
            F.split_part(F.split_part(text, F.lit("T"), F.lit(2)), F.lit("Z"), F.lit(1)),
        ),
    )
    return (
        F.when(text.contains("T"), iso)
        .when(text.contains("-") | text.contains(":"), text)
        .otherwise(_epoch_text(text, format_epoch_ms))
    )


def topic_date(text: Column) -> Column:
    """Partition date of one time text; NULL input gives a single space.

    * contains ``T``: the text before the first ``T`` (NULL when the text is only ``T``s);
    * contains ``-`` or ``:``: the first ten characters (NULL when shorter);
    * digits (optional ``+``) up to year 9999: the UTC date of those epoch milliseconds;
    * anything else: NULL.
    """
    return (
        F.when(text.isNull(), F.lit(" "))
        .when(
            text.contains("T"),
            F.when(~text.rlike("^T+\\z"), F.split_part(text, F.lit("T"), F.lit(1))),
        )
        .when(
            text.contains("-") | text.contains(":"),
            F.when(F.char_length(text) >= 10, F.substring(text, 1, 10)),
        )
        .otherwise(_epoch_text(text, epoch_ms_date))
    )


def event_date(text: Column) -> Column:
    """First ten characters of a time text, recognising no format; NULL input gives a space."""
    return F.when(text.isNull(), F.lit(" ")).when(
        F.char_length(text) >= 10, F.substring(text, 1, 10)
    )


def record_time_ms(ts: Column) -> Column:
    """Whole epoch milliseconds of a timestamp column, independent of the session zone."""
    return F.unix_millis(ts)
