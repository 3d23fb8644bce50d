"""Per-member KPIs at the cutoff: spell totals, outcomes, visits, revenue and age.

Each source is aggregated to one row per member on its own (map-side partial
aggregation collapses hot members before the shuffle), and only then joined to
the member table, so no fact table is ever joined to another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.config import AGGREGATOR, DEFAULT, OPEN, PAID, REGULAR, Settings
from stayline.functions.exprs import age_band, age_years, cents, lit_date, ratio_half_up


def latest_segment_key():
    """Orders spells so the latest-ending comes first: an open end before any date,
    later dates before earlier ones, then segments alphabetically."""
    return F.struct(F.col("spell_end").isNotNull().alias("closed"),
                    F.datediff(F.lit("1970-01-01").cast("date"), F.col("spell_end")).alias("neg"),
                    F.col("segmento").alias("seg"))


def member_spell_metrics(spells: DataFrame) -> DataFrame:
    reg = F.col("segmento") == REGULAR
    agg = F.col("segmento") == AGGREGATOR
    return spells.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("total_spells"),
        F.coalesce(F.sum("duration_days"), F.lit(0)).cast("long").alias("total_days_active"),
        F.sum("contracts_in_spell").cast("long").alias("total_contracts"),
        F.min("spell_start").alias("first_spell_start"),
        F.max("spell_end").alias("last_spell_end"),
        F.count_if(reg).alias("spells_regular"),
        F.count_if(agg).alias("spells_agregador"),
        F.coalesce(F.sum(F.when(reg, F.col("duration_days"))), F.lit(0)).cast("long").alias("days_regular"),
        F.coalesce(F.sum(F.when(agg, F.col("duration_days"))), F.lit(0)).cast("long").alias("days_agregador"),
        F.bool_or(F.col("spell_status") == "active").alias("is_active"),
        F.min_by("segmento", latest_segment_key()).alias("segmento_atual"),
        F.sum(F.when(F.col("duration_months") > 0, F.col("duration_months"))).alias("total_months_active"),
    )


def member_churn_metrics(events: DataFrame) -> DataFrame:
    return events.groupBy("member_id").agg(
        F.count_if(F.col("evento") == "CHURN").alias("total_churns"),
        F.count_if(F.col("evento") == "MIGRACAO").alias("total_migracoes"),
        F.min_by("evento", latest_segment_key()).alias("ultimo_evento"),
        F.min_by("spell_end", latest_segment_key()).alias("ultimo_evento_date"),
    )


def recent_scoped_visits(visits: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Visits at in-scope branches on or after the analysis start."""
    return visits.where(F.col("branch_id").isin(list(settings.branches))
                        & (F.col("entry_date") >= F.lit(str(settings.analysis_start))
                           .cast("timestamp_ntz")))


def member_visit_metrics(visits: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Visit count, visit days, last visit and weekly rate since the analysis start.

    The weekly rate is n / max((last day - start) / 7, 1), computed exactly as
    7n / days when the span exceeds a week.
    """
    v = recent_scoped_visits(visits, settings).withColumn("day", F.to_date("entry_date"))
    g = v.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("total_checkins_2025"),
        F.count_distinct("day").alias("dias_com_checkin_2025"),
        F.max("entry_date").alias("last_checkin"),
        F.max("day").alias("_last_day"))
    span = F.datediff(F.col("_last_day"), lit_date(settings.analysis_start))
    n = F.col("total_checkins_2025")
    weekly = F.when(span > 7, ratio_half_up(n * 7, span, 2, precision=10)) \
        .otherwise(n.cast("decimal(10,2)"))
    return g.withColumn("avg_checkins_per_week", weekly) \
        .withColumn("dias_sem_checkin", F.datediff(lit_date(settings.cutoff), F.col("_last_day"))) \
        .drop("_last_day")


def member_revenue(receivables: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Paid and open receivables per member at in-scope branches, repeated rows as they are."""
    r = receivables.where(F.col("branch_id").isin(list(settings.branches)))
    paid = F.col("status_conciliado") == PAID
    opn = F.col("status_conciliado") == OPEN
    return r.groupBy("member_id").agg(
        F.coalesce(F.sum(F.when(paid, F.col("amount_paid"))), F.lit(0)).cast("decimal(18,2)")
        .alias("receita_total_paga"),
        F.count_if(paid).alias("parcelas_pagas"),
        F.coalesce(F.sum(F.when(opn, F.col("amount"))), F.lit(0)).cast("decimal(18,2)")
        .alias("receita_em_aberto"),
        F.max("receiving_date").alias("last_payment_date"))


def monthly_ticket(paid: str, days: str):
    """round(paid / (days / 30.44), 2), half away from zero; 0 unless both are positive."""
    value = ratio_half_up(cents(F.col(paid)) * 3044, F.col(days).cast("long") * 10000, 2)
    return F.when((F.col(paid) > 0) & (F.col(days) > 0), value) \
        .otherwise(F.lit(0)).cast("decimal(18,2)")


def member_age_bands(members: DataFrame, at) -> DataFrame:
    idade = age_years(F.col("birth_date"), lit_date(at))
    return members.select("member_id", idade.alias("idade"), age_band(idade).alias("faixa_etaria"))


KPI_ZERO_COUNTS = ("total_spells", "total_days_active", "total_contracts", "spells_regular",
                   "spells_agregador", "days_regular", "days_agregador", "total_churns",
                   "total_migracoes", "total_checkins_2025", "dias_com_checkin_2025",
                   "parcelas_pagas")


def member_kpis(scoped_members: DataFrame, spells: DataFrame, events: DataFrame,
                visits: DataFrame, receivables: DataFrame,
                settings: Settings = DEFAULT) -> DataFrame:
    """One row per in-scope member with lifecycle, visit and revenue KPIs."""
    m = scoped_members.select(
        "member_id", "branch_id", "branch_name", "full_name", "gender", "birth_date",
        "register_date", "last_access_date", F.col("status").alias("status_evo"))
    ages = member_age_bands(scoped_members, settings.cutoff)
    j = (m.join(ages, "member_id", "left")
         .join(member_spell_metrics(spells), "member_id", "left")
         .join(member_churn_metrics(events), "member_id", "left")
         .join(member_visit_metrics(visits, settings), "member_id", "left")
         .join(member_revenue(receivables, settings), "member_id", "left"))
    fills = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in KPI_ZERO_COUNTS}
    fills.update({
        "segmento_atual": F.coalesce("segmento_atual", F.lit("SEM_CONTRATO")),
        "is_active": F.coalesce("is_active", F.lit(False)),
        "avg_checkins_per_week": F.coalesce("avg_checkins_per_week", F.lit(0)).cast("decimal(10,2)"),
        "receita_total_paga": F.coalesce("receita_total_paga", F.lit(0)).cast("decimal(18,2)"),
        "receita_em_aberto": F.coalesce("receita_em_aberto", F.lit(0)).cast("decimal(18,2)"),
        "total_months_active": F.coalesce("total_months_active", F.lit(0)).cast("decimal(12,1)"),
    })
    j = j.withColumns(fills)
    return j.withColumn("ticket_medio_mensal", monthly_ticket("receita_total_paga", "total_days_active")) \
        .withColumn("ltv", F.col("receita_total_paga"))
