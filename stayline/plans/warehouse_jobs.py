"""Warehouse build and member-KPI jobs, each a function of (spark, data_dir)."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.config import DEFAULT, Settings
from stayline.functions.exprs import is_visit
from stayline.operators import kpis as K
from stayline.operators import lifecycle
from stayline.operators import visit_reports as VR
from stayline.plans.layers import Layers
from stayline.session import state_root
from stayline.sources.layer_store import LayerStore
from stayline.sources.raw import content_tag

KPI_COLUMNS = ["member_id", "segmento_atual", "is_active", "total_spells", "total_churns",
               "total_migracoes", "total_checkins_2025", "avg_checkins_per_week",
               "dias_sem_checkin", "receita_total_paga"]
WAREHOUSE_LAYERS = ("contracts", "spells", "spell_events", "member_kpis")
WAREHOUSE_INPUTS = ("members", "memberships", "entries", "receivables")


def next_run(store: LayerStore, tag: str) -> str:
    """The newest run of the inputs named by ``tag`` if it is unfinished, else a new run."""
    runs = [v for v in store.versions(WAREHOUSE_LAYERS[0]) if v.endswith(f"-{tag}")]
    if runs and not store.is_complete(WAREHOUSE_LAYERS[-1], runs[-1]):
        return runs[-1]
    return f"{dt.datetime.now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}-{tag}"


def build_warehouse(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                    root: str | None = None, run_id: str | None = None) -> dict[str, DataFrame]:
    """Rebuild contracts, spells, spell outcomes and member KPIs, in that order.

    Each layer is written whole as version ``run_id`` and published atomically;
    each next layer is computed from the previous one read back from storage,
    which keeps every stage's lineage short.  A run that stopped before its last
    layer is continued by the next call on the same files and settings: layers
    already committed are reused and the build goes on from the first one that
    is not.  After a finished run, or once a file has changed, all is rebuilt.
    """
    root = root or state_root(spark, data_dir, "warehouse")
    store = LayerStore(spark, root)
    run_id = run_id or next_run(store, content_tag(spark, data_dir, WAREHOUSE_INPUTS, settings))
    lay = Layers(spark, data_dir, settings)
    contracts = store.write("contracts", lay.contracts, run_id)
    spells = store.write("spells", lifecycle.spells_from_contracts(contracts, settings), run_id)
    events = store.write("spell_events", lifecycle.spell_outcomes(spells, settings), run_id)
    kpis = store.write("member_kpis", K.member_kpis(lay.scoped_members, spells, events,
                                                    lay.visits, lay.receivables, settings),
                       run_id)
    return {"contracts": contracts, "spells": spells, "spell_events": events,
            "member_kpis": kpis}


def warehouse_build(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                    root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Daily warehouse rebuild; returns the member KPI layer as written."""
    return build_warehouse(spark, data_dir, settings, root, run_id)["member_kpis"] \
        .select(*KPI_COLUMNS)


def member_spell_metrics(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Per-member spell, day and contract totals by segment, first start and last end."""
    m = K.member_spell_metrics(Layers(spark, data_dir, settings).spells)
    return m.select("member_id", "total_spells", "total_days_active", "total_contracts",
                    "first_spell_start", "last_spell_end", "spells_regular", "spells_agregador",
                    "days_regular", "days_agregador")


def member_revenue_metrics(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Per-member paid revenue, instalments, open amount, last payment, ticket and LTV."""
    lay = Layers(spark, data_dir, settings)
    rev = K.member_revenue(lay.receivables, settings)
    days = K.member_spell_metrics(lay.spells).select("member_id", "total_days_active")
    j = (lay.scoped_members.select("member_id").join(rev, "member_id", "left")
         .join(days, "member_id", "left")
         .withColumns({
             "receita_total_paga": F.coalesce("receita_total_paga", F.lit(0)).cast("decimal(18,2)"),
             "parcelas_pagas": F.coalesce("parcelas_pagas", F.lit(0)).cast("long"),
             "receita_em_aberto": F.coalesce("receita_em_aberto", F.lit(0)).cast("decimal(18,2)"),
             "total_days_active": F.coalesce("total_days_active", F.lit(0))}))
    return j.select("member_id", "receita_total_paga", "parcelas_pagas", "receita_em_aberto",
                    "last_payment_date",
                    K.monthly_ticket("receita_total_paga", "total_days_active")
                    .alias("ticket_medio_mensal"),
                    F.col("receita_total_paga").alias("ltv"))


def member_age_bands(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Age at the cutoff and age band of every in-scope member."""
    lay = Layers(spark, data_dir, settings)
    return K.member_age_bands(lay.scoped_members, settings.cutoff)


def branch_kpi_summary(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Members, actives, weekly frequency, REGULAR revenue and churns per branch."""
    return VR.branch_kpi_summary(Layers(spark, data_dir, settings).kpis)


def inactivity_alerts(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """The 30 longest-absent active members, absent over 15 days."""
    return VR.inactivity_alerts(Layers(spark, data_dir, settings).kpis)


def status_crosscheck(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Derived activity against the source member status, with shares."""
    return VR.status_crosscheck(Layers(spark, data_dir, settings).kpis)


def active_members_by_branch(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Active REGULAR members per branch with mean absence and weekly frequency."""
    return VR.active_members_by_branch(Layers(spark, data_dir, settings).kpis)


def receivable_coverage(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Share of active REGULAR members with recent receivables, per branch."""
    lay = Layers(spark, data_dir, settings)
    return VR.receivable_coverage(lay.kpis, lay.receivables, settings)


def kpi_null_profile(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Missing and zero shares of key KPI columns for REGULAR members."""
    lay = Layers(spark, data_dir, settings)
    return VR.kpi_null_profile(lay.kpis)


def absence_buckets(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Active REGULAR members by days since last visit, in fixed buckets."""
    return VR.absence_buckets(Layers(spark, data_dir, settings).kpis)


def visit_coverage(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Recent visit volume and calendar coverage per branch."""
    return VR.visit_coverage(Layers(spark, data_dir, settings).visits, settings)


def entry_type_profile(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Recent entries per entry type, with members and date range."""
    return VR.entry_type_profile(Layers(spark, data_dir, settings).entries, settings)


def top_block_reasons(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """The 30 commonest recent turnstile block reasons."""
    return VR.top_block_reasons(Layers(spark, data_dir, settings).entries, settings)


def calendar_gaps(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Days with suspiciously few recent visits, flagged missing, empty Sunday or low."""
    return VR.calendar_gaps(Layers(spark, data_dir, settings).visits, settings)


def hourly_visits(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Recent visits per branch and hour of day."""
    return VR.hourly_visits(Layers(spark, data_dir, settings).visits, settings)


def approx_branch_visitors(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Approximate distinct visiting members per branch and month."""
    # a repeated entry does not change who visited, so none need removing
    entries = Layers(spark, data_dir, settings).entries
    return VR.approx_branch_visitors(entries.where(is_visit(F.col("entry_type"))))
