"""Column expressions for the metric definitions.

All helpers return Catalyst expressions, so they stay inside whole-stage
codegen; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds of the staleness classes, in hours, with their labels.
STALENESS_CLASSES = (
    (24, "In Last Day"),
    (168, "In Last Week"),
    (720, "In Last Month"),
)
STALENESS_OVER = "Over Month"

# Size classes by total changed lines: small below 50, medium 50..200, large above 200.
SIZE_SMALL_BELOW = 50
SIZE_LARGE_ABOVE = 200


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(ts: str | Column) -> Column:
    """The Monday on or before a time, as a DATE (independent of session zone)."""
    return F.trunc(col(ts).cast("date"), "week")


def month_start(ts: str | Column) -> Column:
    """The first day of the time's month, as a DATE."""
    return F.trunc(col(ts).cast("date"), "month")


def hour_boundaries(start: str | Column, end: str | Column) -> Column:
    """Signed number of hour boundaries crossed from ``start`` to ``end``.

    Both times are truncated to the hour first, so 10:59 -> 11:01 is 1 and
    00:30 -> 00:10 on the next day is 24. NULL if either side is NULL.
    """
    a, b = col(start), col(end)
    days = F.datediff(b.cast("date"), a.cast("date")).cast("long")
    return days * 24 + F.hour(b).cast("long") - F.hour(a).cast("long")


def churn_total(additions: str | Column, deletions: str | Column) -> Column:
    return col(additions) + col(deletions)


def churn_net(additions: str | Column, deletions: str | Column) -> Column:
    return col(additions) - col(deletions)


def round2(x: Column) -> Column:
    """Round to two decimals as ``round(100 x) / 100``, halves away from zero.

    ``F.round(x, 2)`` rounds the decimal text of the double instead, which gives
    1.03 for 41/40 where the binary value rounds to 1.02.
    """
    return F.round(x * 100) / 100


def ratio(num: Column, den: Column) -> Column:
    """Floating division that yields NULL on a zero or NULL divisor."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def user_type_class(raw_type: str | Column) -> Column:
    """'user' for a raw type of exactly 'User', otherwise 'non-user' (NULL included)."""
    return F.when(col(raw_type) == F.lit("User"), F.lit("user")).otherwise(F.lit("non-user"))


def commit_type_class(author_id: str | Column, committer_id: str | Column) -> Column:
    """'local' when both account ids are present and equal, else 'web-based'."""
    return F.when(col(author_id) == col(committer_id), F.lit("local")).otherwise(
        F.lit("web-based")
    )


def staleness_class(hours: str | Column) -> Column:
    """Bucket an hour count; NULL falls into the last class, negatives into the first."""
    h = col(hours)
    expr = None
    for limit, label in STALENESS_CLASSES:
        expr = F.when(h < limit, F.lit(label)) if expr is None else expr.when(h < limit, F.lit(label))
    return expr.otherwise(F.lit(STALENESS_OVER))


def is_small(total: str | Column) -> Column:
    return col(total) < SIZE_SMALL_BELOW


def is_medium(total: str | Column) -> Column:
    return col(total).between(SIZE_SMALL_BELOW, SIZE_LARGE_ABOVE)


def is_large(total: str | Column) -> Column:
    return col(total) > SIZE_LARGE_ABOVE


def size_class(total: str | Column) -> Column:
    """'small', 'medium' or 'large'; NULL when the line count is NULL."""
    t = col(total)
    return (
        F.when(is_small(t), F.lit("small"))
        .when(is_medium(t), F.lit("medium"))
        .when(is_large(t), F.lit("large"))
    )


def count_where(cond: Column) -> Column:
    """Rows whose condition is true; a NULL condition counts as false."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def normal_email(email: str | Column) -> Column:
    """An email's normal form: surrounding white space trimmed, lower-cased."""
    return F.lower(F.regexp_replace(col(email), r"^\s+|\s+$", ""))


def strict_cast(text: str | Column, to: str) -> Column:
    """Cast JSON leaf text, failing the job on text that does not convert.

    A plain cast already fails under ANSI mode; the explicit guard keeps the
    behaviour when a session runs with ANSI mode switched off.
    """
    t = col(text)
    return F.when(t.isNull(), F.lit(None).cast(to)).otherwise(
        F.coalesce(
            t.try_cast(to),
            F.raise_error(F.concat(F.lit(f"cannot convert to {to}: "), t)).cast(to),
        )
    )
