"""The warehouse layers derived from one folder of raw extracts.

``Layers`` builds contracts, spells and spell outcomes lazily from the typed
sources (or from ``sources``, an object with the same tables); nothing runs until an action.  Jobs that need several layers share
one ``Layers`` so Spark sees one lineage and can reuse exchanges.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.config import DEFAULT, Settings
from stayline.functions.exprs import is_visit, lit_date
from stayline.operators import features as FT
from stayline.operators import kpis, lifecycle, samples
from stayline.session import checkpointed, stored
from stayline.sources.raw import Sources


class Layers:
    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                 cutoff=None, sources=None):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.cutoff = cutoff or settings.cutoff
        self.src = sources or Sources(spark, data_dir)

    @cached_property
    def members(self) -> DataFrame:
        return self.src.members

    @cached_property
    def scoped_members(self) -> DataFrame:
        return lifecycle.scoped_members(self.members, self.settings)

    @cached_property
    def entries(self) -> DataFrame:
        return self.src.entries

    @cached_property
    def visits(self) -> DataFrame:
        """Turnstile visits, one row per entry_id (repeated copies removed).

        De-duplicated by ``entry_id``, a hash that spreads evenly, so a shared
        account holding a large share of all entries does not land in one task.
        """
        return (self.entries.where(is_visit(F.col("entry_type")))
                .dropDuplicates(["entry_id"]))

    @cached_property
    def receivables(self) -> DataFrame:
        return self.src.receivables

    @cached_property
    def contracts(self) -> DataFrame:
        return lifecycle.classify_contracts(self.src.memberships, self.members,
                                            self.entries, self.settings)

    @cached_property
    def spells(self) -> DataFrame:
        return lifecycle.spells_from_contracts(self.contracts, self.settings)

    @cached_property
    def events(self) -> DataFrame:
        return lifecycle.spell_outcomes(self.spells, self.settings, cutoff=self.cutoff)

    @cached_property
    def kpis(self) -> DataFrame:
        return kpis.member_kpis(self.scoped_members, self.spells, self.events, self.visits,
                                self.receivables, self.settings)

    def at(self, cutoff: dt.date) -> "Layers":
        """These layers with another cutoff.  Contracts and visits don't depend on it, so
        they are shared; spell outcomes and all that follows from them are made anew."""
        if cutoff == self.cutoff == self.settings.cutoff:
            return self
        other = Layers(self.spark, self.data_dir, self.settings.with_(cutoff=cutoff), sources=self.src)
        other.stable_contracts, other.visit_days = self.stable_contracts, self.visit_days
        return other

    # --- point-in-time samples ------------------------------------------------

    @cached_property
    def stable_events(self) -> DataFrame:
        """Spell outcomes (which carry every spell column), checkpointed once for the
        jobs that read them several times; made from ``stable_contracts``, so the
        entries are searched for aggregator visits only once."""
        spells = lifecycle.spells_from_contracts(self.stable_contracts, self.settings)
        return checkpointed(lifecycle.spell_outcomes(spells, self.settings, cutoff=self.cutoff))

    @cached_property
    def stable_contracts(self) -> DataFrame:
        return checkpointed(self.contracts.select(
            "member_id", "member_membership_id", "membership_id", "membership_name", "segmento",
            "start_date", "end_date", "data_efetiva_fim", "membership_status", "branch_id",
            "branch_name"))

    @cached_property
    def spine(self) -> DataFrame:
        """Labelled training spine, one row per (member_id, reference_date)."""
        ev = self.stable_events
        return checkpointed(samples.sample_spine(ev, ev, self.members, self.settings))

    @cached_property
    def visit_days(self) -> DataFrame:
        return FT.visit_days(self.visits)

    def features_for(self, spine: DataFrame, first: dt.date | None = None) -> "FeatureGroups":
        """The five feature groups of ``spine``, each keyed by (member_id, reference_date),
        built only when first read.  ``first`` is a day on or before all its reference
        dates; visits too old for any of them are then left out of the joins."""
        return FeatureGroups(self, spine, first)

    def with_features(self, spine: DataFrame, first: dt.date | None = None) -> DataFrame:
        """``spine`` with all 29 model features joined on (member_id, reference_date)."""
        groups, out = self.features_for(spine, first), spine
        for group in (FT.visits_and_habits(spine, groups.stats), groups.tenure, groups.payment,
                      groups.context):
            out = out.join(group, FT.KEY, "left")
        return out

    @cached_property
    def sample_features(self) -> "FeatureGroups":
        return self.features_for(self.spine)

    @cached_property
    def samples(self) -> DataFrame:
        """The training samples: spine, labels and all model features."""
        return self.with_features(self.spine)

    @cached_property
    def stable_samples(self) -> DataFrame:
        """The training samples, stored once for all that read them."""
        return stored(self.samples, "samples")


class FeatureGroups:
    """Lazily built feature groups of one spine: ``groups["visit"]`` and so on.

    The visit window statistics are checkpointed once and shared by the visit,
    habit and context groups; a job reading only tenure or payment features
    never touches the turnstile entries.
    """

    NAMES = ("visit", "habits", "tenure", "payment", "context")

    def __init__(self, layers: "Layers", spine: DataFrame, first: dt.date | None = None):
        self.lay = layers
        self.spine = spine
        self.first = first

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.NAMES:
            raise KeyError(name)
        return getattr(self, name)

    def values(self):
        return [self[n] for n in self.NAMES]

    @cached_property
    def stats(self) -> DataFrame:
        days = self.lay.visit_days
        if self.first is not None:
            days = days.where(F.col("day") >= lit_date(self.first - dt.timedelta(FT.WINDOW_DAYS)))
        return checkpointed(FT.visit_window_stats(self.spine, days))

    @cached_property
    def visit(self) -> DataFrame:
        return FT.visit_features(self.spine, self.stats)

    @cached_property
    def habits(self) -> DataFrame:
        return FT.visit_habits(self.spine, self.stats)

    @cached_property
    def tenure(self) -> DataFrame:
        return FT.tenure_features(self.spine, self.lay.members, self.lay.stable_contracts,
                                  self.lay.stable_events)

    @cached_property
    def payment(self) -> DataFrame:
        return FT.payment_features(self.spine, self.lay.receivables)

    @cached_property
    def context(self) -> DataFrame:
        return FT.context_features(self.spine, self.lay.members, self.lay.stable_events,
                                   self.stats)
