"""Visits and key figures of every member, worked out one member at a time, as tables for the reference SQL of the reports."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from lifecycle_scan import FAR, lifecycle_tables
from stayline.config import DEFAULT

CENT = Decimal("0.01")
FIGURES = pa.schema([
    ("member_id", pa.int64()), ("branch_id", pa.int64()), ("status", pa.string()), ("birth_date", pa.date32()), ("gender", pa.string()),
    ("segmento_atual", pa.string()), ("is_active", pa.bool_()), ("total_spells", pa.int64()), ("total_days_active", pa.int64()),
    ("total_churns", pa.int64()), ("total_migracoes", pa.int64()), ("total_checkins_2025", pa.int64()),
    ("avg_checkins_per_week", pa.decimal128(10, 2)), ("dias_sem_checkin", pa.int32()), ("receita_total_paga", pa.decimal128(18, 2)),
    ("parcelas_pagas", pa.int64()), ("open_amount", pa.decimal128(18, 2)), ("last_payment_date", pa.date32())])


def by_member(rows):
    found = defaultdict(list)
    for row in rows:
        found[row["member_id"]].append(row)
    return found


def figures(member, spells, outcomes, days, payments):
    """One member's row; ``days`` has the day of each recent visit."""
    events = [o["evento"] for o in outcomes]
    last, weekly = max(days, default=None), Decimal(len(days))
    if last and (span := (last - DEFAULT.analysis_start).days) > 7:
        weekly = (Decimal(7 * len(days)) / span).quantize(CENT, ROUND_HALF_UP)
    paid = [p["amount_paid"] or 0 for p in payments if p["status_conciliado"] == "RECEBIDO"]
    newest = sorted(sorted(spells, key=lambda s: s["segmento"]), key=lambda s: s["spell_end"] or FAR, reverse=True)
    return {name: member[name] for name in ("member_id", "branch_id", "status", "birth_date", "gender")} | {
        "segmento_atual": newest[0]["segmento"] if newest else "SEM_CONTRATO", "is_active": any(s["spell_status"] == "active" for s in spells),
        "total_spells": len(spells), "total_days_active": sum(s["duration_days"] or 0 for s in spells),
        "total_churns": events.count("CHURN"), "total_migracoes": events.count("MIGRACAO"), "total_checkins_2025": len(days),
        "avg_checkins_per_week": weekly, "dias_sem_checkin": last and (DEFAULT.cutoff - last).days,
        "receita_total_paga": Decimal(sum(paid)), "parcelas_pagas": len(paid),
        "open_amount": Decimal(sum(p["amount"] for p in payments if p["status_conciliado"] == "EM ABERTO")),
        "last_payment_date": max((p["receiving_date"] for p in payments if p["receiving_date"]), default=None)}


def member_tables(data_dir):
    """The lifecycle tables with ``visits``, ``recent_visits`` (in-scope branches since the analysis start) and ``kpis``."""
    tables = lifecycle_tables(data_dir)
    entries = pq.read_table(f"{data_dir}/entries.parquet")
    seen, kept = set(), []
    for row in entries.to_pylist():
        if row["entry_type"] == "Controle de acesso" and row["entry_id"] not in seen:
            seen.add(row["entry_id"])
            kept.append(row)
    start = dt.datetime.combine(DEFAULT.analysis_start, dt.time())
    recent = [v for v in kept if v["branch_id"] in DEFAULT.branches and v["entry_date"] >= start]
    days = defaultdict(list)
    for visit in recent:
        days[visit["member_id"]].append(visit["entry_date"].date())
    spells, outcomes = (by_member(tables[name].to_pylist()) for name in ("spells", "outcomes"))
    payments = by_member(r for r in pq.read_table(f"{data_dir}/receivables.parquet").to_pylist() if r["branch_id"] in DEFAULT.branches)
    rows = [figures(m, spells[m["member_id"]], outcomes[m["member_id"]], days[m["member_id"]], payments[m["member_id"]])
            for m in tables["scoped"].to_pylist()]
    return tables | {"visits": pa.Table.from_pylist(kept, entries.schema), "recent_visits": pa.Table.from_pylist(recent, entries.schema),
                     "kpis": pa.Table.from_pylist(rows, FIGURES)}
