"""Physician targeting: prescribing propensity, marketing tiers and the ranked call plan."""
