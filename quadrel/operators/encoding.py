"""Scaling and one-hot encoding, fitted in one scan and applied as plain expressions.

MLlib's transformers are not used because their conventions differ: they scale by the sample standard
deviation, map a constant to 0.5 under min-max scaling, and need a scan each.

Expressions over many features deliberately use a higher-order function. This excludes them from
whole-stage codegen, which would generate a method too large for the JVM to compile.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array_join, expr, inline, transform

from quadrel.functions.sql_text import format_per_column, literal, literals, quoted
from quadrel.functions.vectors import sparse_vector, vector_entries

# Default feature limit for fits that build a feature-by-feature matrix. The feature count is otherwise unbounded.
MAX_MATRIX_FEATURES = 4_096

_MAX_COMPILED_TERMS = 48


class Scaling(Enum):
    """Scaling method for a numeric column. A constant column scales to 0."""

    NONE = auto()
    MIN_MAX = auto()
    STANDARD = auto()


@dataclass(frozen=True)
class Feature:
    """A model input: its name, the SQL ``term`` that computes it, and its mean over the training rows.

    A one-hot indicator also records its ``category`` column and the ``level`` it encodes. A numeric
    feature is ``(column - offset) / spread``, or 0 if ``spread`` is 0.
    """

    name: str
    term: str
    mean: float = 0.0
    category: str | None = None
    level: str | None = None
    offset: float = 0.0
    spread: float = 1.0

    @property
    def is_indicator(self) -> bool:
        """Whether this is a one-hot indicator rather than a numeric feature."""
        return self.category is not None


def fit_features(
    train: DataFrame,
    numeric: Mapping[str, Scaling],
    categorical: Sequence[str] = (),
    drop_first: bool = False,
) -> list[Feature]:
    """Return scaled ``numeric`` features, then a ``<column>_<value>`` indicator per categorical level in ``train``.

    Levels are sorted by code point, and ``drop_first`` drops each column's first level. A null or
    unseen value encodes as all zeros.
    """
    columns = [*numeric, *categorical]
    numeric_expr = f"CAST(array({format_per_column('double({column})', numeric)}) AS array<double>) AS numbers"
    level_exprs = ["string(NULL)"] * len(numeric) + [
        f"string({quoted(name)})" for name in categorical
    ]
    summary_df = (
        train.selectExpr(numeric_expr, f"array({', '.join(level_exprs)}) AS levels")
        .selectExpr("numbers", "posexplode(levels) AS (pos, level)")
        .selectExpr("pos", "level", "get(numbers, pos) AS number")
        .groupBy("pos", "level")
        .agg(
            expr("count(*) AS n_rows"),
            expr("avg(number) AS mean"),
            expr("stddev_pop(number) AS deviation"),
            expr("min(number) AS low"),
            expr("max(number) AS high"),
        )
    )
    stats_by_column = defaultdict(list)
    for row in summary_df.collect():
        stats_by_column[columns[row.pos]].append(row)
    features = [
        _scaled(name, scaling, next(iter(stats_by_column[name]), None))
        for name, scaling in numeric.items()
    ]
    for name in categorical:
        features += _build_indicator_features(name, stats_by_column[name])[
            1 if drop_first else 0 :
        ]
    return features


def plain_features(columns: Sequence[str]) -> list[Feature]:
    """Create unscaled features from numeric columns."""
    return [Feature(name, f"double({quoted(name)})") for name in columns]


def scaled_feature(
    column: str, offset: float, spread: float, mean: float = 0.0
) -> Feature:
    """Create a numeric feature from known scaling parameters."""
    term = (
        f"((double({quoted(column)}) - {literal(offset)}) / {literal(spread)})"
        if spread
        else "0D"
    )
    return Feature(column, term, mean, offset=offset, spread=spread)


def indicator_feature(column: str, level: str, mean: float = 0.0) -> Feature:
    """Create an indicator that is 1 where ``column`` equals ``level`` and 0 otherwise."""
    return Feature(
        f"{column}_{level}",
        f"double(string({quoted(column)}) <=> {literal(level)})",
        mean,
        column,
        level,
    )


def feature_vector(features: Sequence[Feature]) -> Column:
    """Return the features as one ``array<double>`` column."""
    terms = expr(
        f"CAST(array({', '.join(feature.term for feature in features)}) AS array<double>)"
    )
    return (
        terms
        if len(features) <= _MAX_COMPILED_TERMS
        else transform(terms, lambda term: term)
    )


def feature_entries(features: Sequence[Feature], precision: str = "double") -> Column:
    """Return sparse ``(axis, value)`` entries for a row's numeric features and active indicators.

    Each categorical column needs only one lookup and one entry.
    """
    entries = []
    for category, group in groupby(
        enumerate(features), key=lambda item: item[1].category
    ):
        axes, members = zip(*group)
        if category is None:
            entries += [
                f"struct({axis}, {precision}({feature.term}))"
                for axis, feature in zip(axes, members)
            ]
        else:
            position = f"array_position(array({literals(feature.level for feature in members)}), string({quoted(category)}))"
            entries.append(
                f"struct(int(nullif({position}, 0)) + {axes[0] - 1}, {precision}(1))"
            )
    entries_expr = (
        f"CAST(array({', '.join(entries)}) AS array<struct<axis: int, value: double>>)"
    )
    return expr(f"filter({entries_expr}, entry -> entry.axis IS NOT NULL)")


def validate_feature_count(features: Sequence[Feature], max_features: int) -> None:
    """Raise ``ValueError`` if the feature count exceeds ``max_features``, to bound the feature-by-feature matrix."""
    if len(features) > max_features:
        raise ValueError(
            f"this fit holds a matrix of {len(features)} by {len(features)} features; raise max_features"
        )


def level_codes(levels: Mapping[str, Sequence[str]]) -> Column:
    """Encode each categorical column as the 1-based index of its value in ``levels``, or 0 if null or unseen."""
    positions = [
        f"array_position(array({literals(values)}), string({quoted(name)}))"
        for name, values in levels.items()
    ]
    return expr(
        f"transform(array({', '.join(positions)}), place -> smallint(coalesce(place, 0)))"
    )


def assemble_features(
    df: DataFrame, features: Sequence[Feature], output_col: str = "features"
) -> DataFrame:
    """Add the feature vector, storing the ordered feature names in the column's ``names`` metadata."""
    names = [feature.name for feature in features]
    return df.select(
        "*", feature_vector(features).alias(output_col, metadata={"names": names})
    )


def assemble_sparse(
    df: DataFrame,
    features: Sequence[Feature],
    output_col: str = "features",
    precision: str = "double",
) -> DataFrame:
    """Like :func:`assemble_features`, but add a sparse MLlib vector whose storage does not grow with cardinality."""
    vector = sparse_vector(feature_entries(features, precision), len(features))
    return df.select(
        "*",
        vector.alias(
            output_col, metadata={"names": [feature.name for feature in features]}
        ),
    )


def weighted_sum(weights: Iterable[tuple[Feature, float]]) -> Column:
    """Return the weighted sum of the features, using one lookup per categorical column regardless of cardinality."""
    terms, level_weights = [], defaultdict(list)
    for feature, weight in weights:
        if feature.is_indicator:
            level_weights[feature.category] += [feature.level, weight]
        else:
            terms.append(f"{literal(weight)} * {feature.term}")
    for category, entries in level_weights.items():
        terms.append(
            f"coalesce(try_element_at(map({literals(entries)}), string({quoted(category)})), 0)"
        )
    return expr(
        f"aggregate(array({', '.join(terms)}), 0D, (total, term) -> total + term)"
    )


def active_indicators(features: Sequence[Feature], separator: str = "|") -> Column:
    """Return the sorted names of a row's active indicators, joined by ``separator``."""
    indicators = sorted(
        (feature for feature in features if feature.is_indicator),
        key=attrgetter("name"),
    )
    names = []
    for category, group in groupby(indicators, key=attrgetter("category")):
        value = f"string({quoted(category)})"
        levels = literals(feature.level for feature in group)
        names.append(
            f"if(array_contains(array({levels}), {value}), {literal(f'{category}_')} || {value}, NULL)"
        )
    return array_join(
        expr(f"filter(array({', '.join(names)}), name -> name IS NOT NULL)"), separator
    )


def explode_features(
    assembled_df: DataFrame, features: Sequence[Feature], keep: Sequence[str]
) -> DataFrame:
    """Explode sparse vectors into one ``(feature, amount)`` row per numeric feature and active indicator."""
    names = f"CAST(array({literals(feature.name for feature in features)}) AS array<string>)"
    entries_df = assembled_df.select(*keep, inline(vector_entries("features")))
    return entries_df.selectExpr(*keep, f"{names}[axis] AS feature", "value AS amount")


def _scaled(name: str, scaling: Scaling, stats: Row | None) -> Feature:
    value = f"double({quoted(name)})"
    if scaling is Scaling.NONE:
        return Feature(name, value, (stats and stats.mean) or 0.0)
    if stats is None or stats.low == stats.high:
        return scaled_feature(name, 0.0, 0.0)
    offset, spread = (
        (stats.low, stats.high - stats.low)
        if scaling is Scaling.MIN_MAX
        else (stats.mean, stats.deviation)
    )
    return scaled_feature(name, offset, spread, (stats.mean - offset) / spread)


def _build_indicator_features(name: str, level_stats: list[Row]) -> list[Feature]:
    n_rows = sum(row.n_rows for row in level_stats)
    level_counts = sorted(
        (row.level, row.n_rows) for row in level_stats if row.level is not None
    )
    return [
        indicator_feature(name, level, count / n_rows) for level, count in level_counts
    ]
