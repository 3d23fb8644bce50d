"""Contracts, spells and outcomes of every member, worked out one member at a time.

A plain walk through each member's contracts, as a check on the jobs that do
the same with joins and windows.  The results serve as tables for the
reference SQL of the reports built on them.
"""

import datetime as dt
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from stayline.config import DEFAULT

PARTNER = re.compile("gympass|totalpass|wellhub", re.IGNORECASE)
GRACE = dt.timedelta(days=30)
FAR = dt.date.max


def partner_visits(data_dir, members):
    """Days on which a partner's pass let a member in."""
    days = defaultdict(set)
    rows = pq.read_table(f"{data_dir}/entries.parquet", columns=["member_id", "entry_date", "block_reason"]).to_pylist()
    for row in rows:
        said = row["block_reason"] or ""
        if row["member_id"] in members and (PARTNER.search(said) or said == "Diária validada com sucesso"):
            days[row["member_id"]].add(row["entry_date"].date())
    return days


def contract(row, member, visits):
    """A contract with its real end and kind."""
    end, cancelled = row["end_date"], row["cancel_date"] and row["cancel_date"].date()
    passes = member["gympass_id"] is not None or member["code_totalpass"] is not None
    named = bool(PARTNER.search(row["membership_name"] or ""))
    seen = passes and end is not None and any(row["start_date"] <= day <= end for day in visits)
    return row | {name: member[name] for name in ("branch_id", "gympass_id", "code_totalpass", "register_date")} | {
        "data_efetiva_fim": cancelled if cancelled and end and cancelled < end else end, "by_name": named,
        "segmento": "AGREGADOR" if named or seen else "REGULAR"}


def spells_of(contracts):
    """Contracts of one kind joined while the next starts at most 30 days after the latest end so far."""
    spells = []
    for kind in ("AGREGADOR", "REGULAR"):
        last, number = None, 0
        for c in sorted((c for c in contracts if c["segmento"] == kind),
                        key=lambda c: (c["start_date"], c["data_efetiva_fim"] or FAR, c["member_membership_id"])):
            end = c["data_efetiva_fim"]
            if last is None or last["spell_end"] is None or c["start_date"] - last["spell_end"] > GRACE:
                number += 1
                last = {"member_id": c["member_id"], "segmento": kind, "spell_num": number, "branch_id": c["branch_id"],
                        "spell_start": c["start_date"], "spell_end": end, "contracts_in_spell": 0, "spell_status": "ended"}
                spells.append(last)
            last["contracts_in_spell"] += 1
            last["spell_end"] = max((x for x in (last["spell_end"], end) if x), default=None)
            if c["membership_status"] == "active":
                last["spell_status"] = "active"
    for s in spells:
        s["duration_days"] = (s["spell_end"] - s["spell_start"]).days if s["spell_end"] else None
    return sorted(spells, key=lambda s: (s["spell_start"], s["segmento"], s["spell_num"]))


def outcome(spell, following, cutoff):
    """What became of a spell, judged by the spell that starts next."""
    end = spell["spell_end"]
    gap = (following["spell_start"] - end).days if following and end else None
    if spell["spell_status"] == "active":
        event = "ATIVO"
    elif following is None:
        event = "RENOVACAO" if end is None else "INDETERMINADO" if cutoff - end < GRACE else "CHURN" if cutoff - end > GRACE else "RENOVACAO"
    elif gap is not None and gap > GRACE.days:
        event = "CHURN"
    else:
        event = "MIGRACAO" if gap is not None and following["segmento"] != spell["segmento"] else "RENOVACAO"
    return spell | {"next_start": following and following["spell_start"], "next_spell_segmento": following and following["segmento"],
                    "gap_any_days": gap, "evento": event, "evento_mes": end and end.replace(day=1),
                    "churn_confirmed_date": end + GRACE if event == "CHURN" else None}


def lifecycle_tables(data_dir):
    """Arrow tables ``scoped``, ``contracts``, ``spells`` and ``outcomes``."""
    people = pq.read_table(f"{data_dir}/members.parquet")
    members = {m["member_id"]: m for m in people.to_pylist() if m["branch_id"] in DEFAULT.branches}
    visits, signed = partner_visits(data_dir, members), defaultdict(list)
    plans = pq.read_table(f"{data_dir}/memberships.parquet")
    for row in plans.to_pylist():
        if row["member_id"] in members:
            signed[row["member_id"]].append(contract(row, members[row["member_id"]], visits[row["member_id"]]))
    spells, outcomes = [], []
    for contracts in signed.values():
        own = spells_of(contracts)
        spells += own
        outcomes += [outcome(s, after, DEFAULT.cutoff) for s, after in zip(own, [*own[1:], None], strict=True)]
    added = [people.schema.field(n) for n in ("branch_id", "gympass_id", "code_totalpass", "register_date")]
    kinds = pa.schema([*plans.schema, *added, ("data_efetiva_fim", pa.date32()), ("by_name", pa.bool_()), ("segmento", pa.string())])
    return {"scoped": pa.Table.from_pylist(list(members.values()), people.schema),
            "contracts": pa.Table.from_pylist([c for all_of in signed.values() for c in all_of], kinds),
            "spells": pa.Table.from_pylist(spells), "outcomes": pa.Table.from_pylist(outcomes)}
