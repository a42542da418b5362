"""Numeric expressions shared by summaries and models."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import exp, expr

from quadrel.functions.sql_text import literal, quoted

DECISION_THRESHOLD = 0.5


def finite_or_null(column: str) -> Column:
    """The value, or null for NaN and infinities, so that aggregates skip them."""
    value = quoted(column)
    return expr(f"CASE WHEN abs(double({value})) < double('inf') THEN {value} END")


def linear_score(
    intercept: float, weighted_terms: Iterable[tuple[str, float]]
) -> Column:
    """The intercept plus each SQL term times its weight."""
    terms = [literal(float(intercept))]
    terms += [f"{literal(float(weight))} * {term}" for term, weight in weighted_terms]
    return expr(_balanced_sum(terms))


def logistic(score: Column) -> Column:
    """Turn log odds into a probability."""
    return 1 / (1 + exp(-score))


def predicted_class(probability: str, threshold: float = DECISION_THRESHOLD) -> Column:
    """1 strictly above the threshold, else 0; null for a null probability."""
    return expr(f"int({quoted(probability)} > {literal(threshold)})")


def _balanced_sum(terms: list[str]) -> str:
    # A chain of several hundred additions would nest too deeply for the analyser.
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"
