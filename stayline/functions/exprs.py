"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Rounding helpers work on exact integers or decimals, never on doubles, so a
value such as 28.75 rounds the same way every time (half away from zero).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayline.config import (AGGREGATOR_DAY_PASS_MESSAGE, AGGREGATOR_KEYWORDS,
                             VISIT_ENTRY_TYPE)


def lit_date(d: dt.date | str) -> Column:
    return F.lit(str(d)).cast("date")


def names_aggregator(name: Column) -> Column:
    """Plan name marks an aggregator pass (NULL name treated as empty)."""
    return F.lower(F.coalesce(name, F.lit(""))).rlike("|".join(AGGREGATOR_KEYWORDS))


def is_aggregator_evidence(block_reason: Column) -> Column:
    """Turnstile message that proves an aggregator visit."""
    return (F.lower(block_reason).rlike("|".join(AGGREGATOR_KEYWORDS))
            | (block_reason == F.lit(AGGREGATOR_DAY_PASS_MESSAGE)))


def is_visit(entry_type: Column) -> Column:
    """Only turnstile access control counts as a visit (exact match)."""
    return entry_type == F.lit(VISIT_ENTRY_TYPE)


def exact_div(n: Column, d: Column) -> Column:
    """Floor division of non-negative longs, exact for any long range."""
    return F.call_function("div", n, d)


def trunc_div(n: Column, d: int) -> Column:
    """Integer division truncated toward zero."""
    q = exact_div(F.abs(n), F.lit(d).cast("long"))
    return F.when(n < 0, -q).otherwise(q)


def ratio_half_up(num: Column, den: Column, places: int, scale: int = 1,
                  precision: int = 18) -> Column:
    """round(scale * num / den, places) half away from zero, as decimal(precision, places).

    ``num`` and ``den`` are integers (counts, cents, days). Exact: uses
    round(n / d) = (2|n| + d) div 2d. NULL unless ``den`` is positive.
    """
    n = num.cast("long") * F.lit(scale * 10 ** places)
    d = den.cast("long")
    q = exact_div(F.abs(n) * 2 + d, d * 2)
    q = F.when(n < 0, -q).otherwise(q)
    out = q.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-places))
    return F.when(d > 0, out.cast(f"decimal({precision},{places})"))


def cents(amount: Column) -> Column:
    """decimal(18,2) money as a long number of cents."""
    return (amount * 100).cast("long")


def yyyymmdd(d: Column) -> Column:
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def age_years(birth: Column, at: Column) -> Column:
    """Completed years from ``birth`` to ``at``; leap-day births age on 28 Feb."""
    return trunc_div(yyyymmdd(at) - yyyymmdd(birth), 10000).cast("int")


def age_band(age: Column, unknown: str | None = None) -> Column:
    """Age band label; a NULL age falls in the last band unless ``unknown`` names its own."""
    bands = (F.when(age < 18, "<18").when(age <= 24, "18-24").when(age <= 34, "25-34")
             .when(age <= 44, "35-44").when(age <= 54, "45-54").when(age <= 64, "55-64")
             .otherwise("65+"))
    return bands if unknown is None else F.when(age.isNull(), F.lit(unknown)).otherwise(bands)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def month_starts_between(first: Column, last: Column) -> Column:
    """Array of month starts from ``first`` to ``last`` (both month starts), empty if first > last."""
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))) \
        .otherwise(F.array().cast("array<date>"))


def first_month_start_on_or_after(d: Column) -> Column:
    return F.when(F.dayofmonth(d) == 1, d).otherwise(F.add_months(F.trunc(d, "month"), 1))
