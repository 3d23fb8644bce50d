"""Source-constraint checks on the raw extracts, run before the layers are built.

Each rule is a count of breaking rows; all rules of a table are counted in a
single pass where possible, and key-repetition rules count per key first so a
repeated key is never collected in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.config import OPEN, PAID
from stayline.functions.exprs import lit_date

MEMBERSHIP_STATUSES = ("active", "expired", "canceled")


def repeated_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs more than once (all copies counted)."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")))


def extra_copies(df: DataFrame, key: str) -> DataFrame:
    """Rows beyond the first per key."""
    return df.agg((F.count(F.lit(1)) - F.count_distinct(key)).cast("long").alias("violations"))


def unknown_member_rows(df: DataFrame, members: DataFrame, null_counts: bool = False) -> DataFrame:
    """Rows whose member_id is absent from members (NULL counts when ``null_counts``).

    Rows are counted per member_id first, so a member holding a large share of
    the rows (a shared walk-in account) reaches the join as one row.
    """
    per_member = df.groupBy("member_id").agg(F.count(F.lit(1)).alias("_n"))
    ids = members.select("member_id").distinct()
    missing = per_member.join(ids, "member_id", "left_anti")
    if not null_counts:
        missing = missing.where(F.col("member_id").isNotNull())
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))


def constraint_violations(members: DataFrame, memberships: DataFrame, entries: DataFrame,
                          receivables: DataFrame, cutoff: dt.date) -> DataFrame:
    """One row per (tbl, rule) broken by at least one row, with the breaking-row count."""
    after = F.date_add(lit_date(cutoff), 1).cast("timestamp_ntz")
    ms_pass = memberships.agg(
        F.count_if(F.col("end_date") < F.col("start_date")).alias("memberships_end_before_start"),
        F.count_if(~F.coalesce(F.col("membership_status").isin(*MEMBERSHIP_STATUSES), F.lit(False)))
        .alias("memberships_bad_status"))
    rc_pass = receivables.agg(
        F.count_if(~F.coalesce(F.col("status_conciliado").isin(PAID, OPEN), F.lit(False)))
        .alias("receivables_bad_status"))
    en_pass = entries.agg(F.count_if(F.col("entry_date") >= after).alias("entries_after_cutoff"))

    parts = [
        ("members_key_repeated", repeated_key_rows(members, "member_id")),
        ("memberships_key_repeated", repeated_key_rows(memberships, "member_membership_id")),
        ("memberships_unknown_member", unknown_member_rows(memberships, members)),
        ("entries_repeated", extra_copies(entries, "entry_id")),
        ("entries_unknown_member", unknown_member_rows(entries, members)),
        ("receivables_unknown_member", unknown_member_rows(receivables, members, True)),
    ]
    frames = [df.select(F.lit(rule).alias("rule"), F.col("violations").cast("long"))
              for rule, df in parts]
    for one in (ms_pass, rc_pass, en_pass):
        cols = one.columns
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        frames.append(one.selectExpr(f"stack({len(cols)}, {stack}) AS (rule, violations)")
                      .select("rule", F.col("violations").cast("long")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return (out.where(F.col("violations") > 0)
            .select(F.substring_index("rule", "_", 1).alias("tbl"), "rule", "violations"))
