"""Version history of contracts, built from their change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayline.functions.exprs import lit_date
from stayline.session import checkpointed
from stayline.sources.keyed_table import KeyedTable
from stayline.sources.raw import SCHEMAS

CONTRACT = "member_membership_id"
STATE = ("member_id", "membership_name", "membership_status", "start_date", "end_date", "cancel_date")
VERSION = T.StructType([
    T.StructField(CONTRACT, T.LongType()), T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()), *[SCHEMAS["memberships"][c] for c in STATE]])

#: Changes that one task sorts.
CHANGES_PER_TASK = 250_000


def dealt_out(changes: DataFrame, number: int, key: str) -> DataFrame:
    """``changes`` in tasks of a bounded size.

    The rows compress so well that tasks sized by their shuffled bytes would need far more memory.
    """
    return changes.repartition(1 + number // CHANGES_PER_TASK, key)


def contract_versions(changes: DataFrame) -> DataFrame:
    """One row per contract version: its state from ``valid_from`` until ``valid_to`` (excluded; NULL while current).

    Changes count in order of ``changed_at``, then ``change_id``; of changes in
    one instant only the last counts.  Copies and arrival order don't matter.
    Equal neighbouring states are one version unless a deletion lies between.
    """
    state = F.when(F.col("operation") != "delete", F.struct(*STATE))
    instants = changes.groupBy(CONTRACT, "changed_at").agg(F.max_by(F.struct(state.alias("state")), "change_id")["state"].alias("state"))
    order = Window.partitionBy(CONTRACT).orderBy("changed_at")
    # Before its first change a contract doesn't exist, as after a deletion.
    turns = instants.withColumn("before", F.lag("state").over(order)).where(~F.col("state").eqNullSafe(F.col("before")))
    return (turns.withColumn("valid_to", F.lead("changed_at").over(order)).where(F.col("state").isNotNull())
            .select(CONTRACT, F.col("changed_at").alias("valid_from"), "valid_to", "state.*"))


def contracts_at(versions: DataFrame, day: dt.date) -> DataFrame:
    """The contracts as they stood at the end of ``day``, in the shape of the contract extract."""
    next_day = lit_date(day + dt.timedelta(1)).cast("timestamp_ntz")
    current = versions.where((F.col("valid_from") < next_day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= next_day)))
    return current.select(*[F.col(f.name) if f.name in current.columns else F.lit(None).cast(f.dataType).alias(f.name)
                            for f in SCHEMAS["memberships"]])


def feed_differences(versions: DataFrame, memberships: DataFrame) -> DataFrame:
    """Contracts whose current version is missing on one side, or differs from ``memberships``.

    ``difference`` is ``not in feed``, ``not in memberships`` or ``differs``; ``columns`` lists what differs.
    """
    current = versions.where("valid_to is null")
    number = max(current.count(), memberships.count())
    side = lambda df, name: dealt_out(df.select(CONTRACT, F.struct(*STATE).alias(name)), number, CONTRACT)
    both = side(current, "fed").join(side(memberships, "held"), CONTRACT, "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"fed.{c}").eqNullSafe(F.col(f"held.{c}")), F.lit(c)) for c in STATE]))
    difference = (F.when(F.col("fed").isNull(), "not in feed").when(F.col("held").isNull(), "not in memberships")
                  .when(F.size(differing) > 0, "differs"))
    return (both.select(CONTRACT, difference.alias("difference"),
                        F.when(F.col("fed").isNotNull() & F.col("held").isNotNull(), differing).alias("columns"))
            .where("difference is not null"))


class ContractHistory:
    """The stored version history, and the changes that it was built from.

    New changes rebuild the versions of the contracts that they touch, so a late
    one splits or joins stored versions as if it had arrived in time.
    """

    def __init__(self, spark, root: str, merge_after: int = 20):
        self.feed = KeyedTable(spark, f"{root}/feed", "change_id", SCHEMAS["membership_changes"], merge_after)
        self.versions = KeyedTable(spark, f"{root}/versions", CONTRACT, VERSION, merge_after)

    def add(self, changes: DataFrame) -> None:
        """Take in the changes that the history doesn't have yet.

        After a stop between both tables, the next call also finishes the last one.
        """
        given = changes.count()
        unknown = dealt_out(changes, given, "change_id").join(
            dealt_out(self.feed.read().select("change_id"), given, "change_id"), "change_id", "left_anti")
        new = checkpointed(unknown.dropDuplicates(["change_id"]))
        number = self.feed.last_update() + 1
        if not new.isEmpty():
            self.feed.replace(new, new, number)
        done, known = self.versions.last_update(), self.feed.read()
        if self.feed.last_update() > done:
            touched = known.join(self.feed.read(done + 1).select("change_id"), "change_id", "left_anti").select(CONTRACT).distinct()
            of_touched = known if done < 0 else known.join(touched, CONTRACT, "left_semi")
            versions = checkpointed(contract_versions(dealt_out(of_touched, known.count(), CONTRACT)))
            self.versions.replace(touched, versions, self.feed.last_update())
