"""Checks that find nothing on sound data report the faults planted here."""

import datetime as dt

from stayline.operators import audits
from stayline.operators.sample_reports import future_sample_count

D = dt.date


def test_wrong_effective_ends_are_reported(spark):
    rows = [(1, D(2025, 5, 1), dt.datetime(2025, 3, 1, 9), D(2025, 3, 1)), (2, D(2025, 5, 1), dt.datetime(2025, 3, 1, 9), D(2025, 5, 1)),
            (3, D(2025, 5, 1), None, None), (4, None, dt.datetime(2025, 3, 1), None)]
    contracts = spark.createDataFrame(rows, "member_membership_id long, end_date date, cancel_date timestamp_ntz, data_efetiva_fim date")
    found = sorted(map(tuple, audits.effective_end_violations(contracts).collect()))
    assert found == [(2, D(2025, 5, 1), D(2025, 3, 1)), (3, None, D(2025, 5, 1))]


def test_overlaps_and_missing_rows_are_reported(spark):
    rows = [(1, "REGULAR", 1, D(2025, 1, 1), D(2025, 6, 1), 2), (1, "REGULAR", 2, D(2025, 2, 1), D(2025, 3, 1), 1),
            (1, "REGULAR", 3, D(2025, 5, 1), D(2025, 9, 1), 1), (1, "AGREGADOR", 1, D(2025, 1, 1), D(2025, 6, 1), 1),
            (2, "REGULAR", 1, D(2025, 1, 1), D(2025, 2, 1), 1), (2, "REGULAR", 2, D(2025, 4, 1), None, 1)]
    spells = spark.createDataFrame(rows, "member_id long, segmento string, spell_num long, spell_start date, spell_end date, contracts_in_spell long")
    pairs = audits.overlapping_spells(spells).select("member_id", "segmento", "spell_num_a", "spell_num_b").collect()
    assert sorted(map(tuple, pairs)) == [(1, "REGULAR", 1, 2), (1, "REGULAR", 1, 3)]
    assert tuple(audits.spell_event_integrity(spells, spells.limit(5)).first()) == (6, 5, False)
    assert tuple(audits.contract_spell_integrity(spark.range(8), spells).first()) == (8, 7, False)


def test_samples_after_the_cutoff_are_counted(spark):
    samples = spark.createDataFrame([(D(2026, 2, 10),), (D(2026, 2, 11),), (D(2026, 3, 1),)], "reference_date date")
    assert future_sample_count(samples, D(2026, 2, 10)).first()[0] == 2
