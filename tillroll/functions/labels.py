"""Business labels for scores and probabilities."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

ACTIVE, CHURNED = "Active", "Churned"

# Inclusive probability thresholds for the churn prediction and the risk bands.
CHURN_THRESHOLD = 0.5
MEDIUM_RISK, HIGH_RISK = 0.4, 0.6

# Recommended marketing action for each churn status.
CHURN_STATUS_ACTIONS = {
    CHURNED: "Send a win-back campaign with a discount offer.",
    ACTIVE: "Upsell with a loyalty reward or premium product.",
}

# Minimum RFM score (sum of the three quintile scores) for each rule-based segment, best first.
RULE_SEGMENTS = {"Champion": 13, "Loyal": 10, "At Risk": 7, "Hibernating": 4, "Lost": 3}

# Cluster-based tiers, best first, with the action stored on each customer record.
TIER_ACTIONS = {
    "Champions": "Reward with loyalty perks, ask for reviews",
    "Loyal Customers": "Upsell premium products, increase frequency",
    "At Risk": "Send win-back campaigns, offer discounts",
    "Lost": "Minimal spend — low re-engagement ROI",
}
TIERS = tuple(TIER_ACTIONS)

# The tier actions, worded for the marketing scorecard.
SCORECARD_ACTIONS = {
    "Champions": "Reward loyalty, request reviews, offer early access",
    "Loyal Customers": "Upsell premium, increase frequency with bundles",
    "At Risk": "Win-back campaign — personalised discount within 2 weeks",
    "Lost": "Low re-engagement ROI — minimal spend, survey only",
}


def lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small mapping of literals, returning null if there is no match."""
    return coalesce(
        *[when(key == map_key, value) for map_key, value in mapping.items()], lit(None)
    )


def status(has_churned: Column) -> Column:
    """Map a churn flag to Churned or Active, preserving nulls."""
    return when(has_churned, CHURNED).when(~has_churned, ACTIVE)


def is_probability(value: Column) -> Column:
    """Check whether `value` is in [0, 1]. False for NaN, which Spark orders above every number."""
    return value.between(0.0, 1.0)


def classify_churn(probability: Column) -> Column:
    return status(probability >= CHURN_THRESHOLD)


def risk_band(probability: Column) -> Column:
    return (
        when(probability < MEDIUM_RISK, "low")
        .when(probability < HIGH_RISK, "medium")
        .when(probability >= HIGH_RISK, "high")
    )


def rule_segment(rfm_score: Column) -> Column:
    return coalesce(
        *[
            when(rfm_score >= min_score, name)
            for name, min_score in RULE_SEGMENTS.items()
        ]
    )
