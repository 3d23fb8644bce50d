"""Business parameters of the retention pipeline, gathered in one frozen object.

Every job takes a ``Settings`` (defaulting to ``DEFAULT``) instead of reading the
clock, so a past day can be replayed by passing its dates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Branches whose members and visits are analysed; others are out of scope.
IN_SCOPE_BRANCHES = (345, 181, 59, 233, 401, 166, 33, 6, 149)

# Plan-name and turnstile-message keywords that mark aggregator passes.
AGGREGATOR_KEYWORDS = ("gympass", "totalpass", "wellhub")
# Turnstile message of a validated aggregator day pass, matched exactly.
AGGREGATOR_DAY_PASS_MESSAGE = "Diária validada com sucesso"
# The only entry type that counts as a visit, matched exactly.
VISIT_ENTRY_TYPE = "Controle de acesso"

PAID = "RECEBIDO"
OPEN = "EM ABERTO"

REGULAR = "REGULAR"
AGGREGATOR = "AGREGADOR"


def _d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@dataclass(frozen=True)
class Settings:
    branches: tuple[int, ...] = IN_SCOPE_BRANCHES
    cutoff: dt.date = _d("2026-02-10")
    analysis_start: dt.date = _d("2025-01-01")
    spell_gap_days: int = 30
    churn_grace_days: int = 30
    # sample spine and model splits
    train_start: dt.date = _d("2024-03-01")
    test_start: dt.date = _d("2025-07-01")
    test_end: dt.date = _d("2026-01-01")
    horizons: tuple[tuple[str, int], ...] = (
        ("at_spell_end", 0), ("15d_before", 15), ("30d_before", 30))
    # scoring rules
    high_risk: float = 0.70
    medium_risk: float = 0.40
    absence_days: int = 10
    # monitoring
    psi_alert: float = 0.20
    psi_warning: float = 0.10
    min_hit_rate: float = 0.50
    null_limit: float = 0.05
    relaxed_null_limit: float = 0.45
    relaxed_null_features: tuple[str, ...] = (
        "checkins_last_7d", "checkins_last_14d", "checkins_last_30d",
        "checkins_last_90d", "days_since_last_checkin", "checkin_trend",
        "avg_weekly_checkins_90d", "checkin_consistency")
    # largest share of missing values with which a day may still be scored: visit
    # features are missing for members who never came, the others by their own rules
    scoring_null_limits: tuple[tuple[str, float], ...] = (
        ("checkins_last_7d", 0.80), ("checkins_last_14d", 0.80), ("checkins_last_30d", 0.80),
        ("checkins_last_90d", 0.80), ("days_since_last_checkin", 0.80), ("checkin_trend", 0.80),
        ("avg_weekly_checkins_90d", 0.80), ("checkin_consistency", 0.80),
        ("weekend_ratio", 0.80), ("peak_hour_ratio", 0.80), ("payment_regularity", 0.50),
        ("days_until_contract_end", 0.25), ("days_since_last_payment", 0.25),
        ("tenure_days", 0.05))
    drift_baseline: tuple[dt.date, dt.date] = (_d("2025-06-01"), _d("2025-12-01"))
    outcome_window_days: int = 60
    # age in days at which issued scores are verified
    verification_age: tuple[int, int] = (30, 35)
    # scores: the shadow version scored beside production, the version it is
    # compared with, and the scoring day summarised by default
    shadow_version: str = "v20260104_120301"
    compare_version: str = "v20251102_230947"
    summary_day: dt.date = _d("2026-02-09")

    def with_(self, **kw) -> "Settings":
        return replace(self, **kw)

    @property
    def last_verified_day(self) -> dt.date:
        """Latest score day whose 30-day outcome can be seen at the cutoff."""
        return self.cutoff - dt.timedelta(days=self.churn_grace_days)


DEFAULT = Settings()

# Model feature vector, in order, grouped as the four specialists use them.
TENURE_FEATURES = ("tenure_days", "current_spell_duration_days",
                   "contracts_in_current_spell", "total_previous_spells",
                   "total_previous_churns")
FREQUENCY_FEATURES = ("checkins_last_7d", "checkins_last_14d", "checkins_last_30d",
                      "checkins_last_90d", "days_since_last_checkin", "checkin_trend",
                      "avg_weekly_checkins_90d", "checkin_consistency", "weekend_ratio",
                      "has_ever_checked_in")
ENGAGEMENT_FEATURES = ("peak_hour_ratio", "visited_other_branch")
RECENCY_FEATURES = ("days_until_contract_end", "contract_expiring_30d",
                    "days_since_last_payment")
FINANCIAL_FEATURES = ("avg_monthly_payment_90d", "payment_regularity",
                      "has_open_receivable", "is_defaulter")
SEASONALITY_FEATURES = ("month_of_year", "is_resolution_signup")
DEMOGRAPHIC_FEATURES = ("idade", "gender_code")
SEGMENT_FEATURES = ("had_segment_migration",)

MODEL_FEATURES = (TENURE_FEATURES + FREQUENCY_FEATURES + ENGAGEMENT_FEATURES
                  + RECENCY_FEATURES + FINANCIAL_FEATURES + SEASONALITY_FEATURES
                  + DEMOGRAPHIC_FEATURES + SEGMENT_FEATURES)

SPECIALISTS = {
    "frequency": FREQUENCY_FEATURES + ENGAGEMENT_FEATURES,
    "financial": FINANCIAL_FEATURES,
    "tenure": TENURE_FEATURES + RECENCY_FEATURES,
    "context": SEASONALITY_FEATURES + DEMOGRAPHIC_FEATURES + SEGMENT_FEATURES,
}
# Features passed straight to the meta-learner beside the specialist scores.
PASSTHROUGH_FEATURES = ("days_since_last_checkin", "days_until_contract_end",
                        "checkin_trend")
