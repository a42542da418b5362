"""Queries over the prescriptions table and doctor register in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from quadrel.frames import get_columns_by_type
from quadrel.functions.codes import YES_NO
from quadrel.operators import distributions, evaluation, profiling
from quadrel.operators.correlation import correlation_matrix
from quadrel.operators.encoding import explode_features
from quadrel.plans.targeting.call_plan import fit_call_plan
from quadrel.plans.targeting.doctor_features import (
    LABEL,
    build_doctor_features,
    find_unregistered_doctors,
    was_prescribed,
)
from quadrel.plans.targeting.offers import get_labelled_offers, fit_prescribing_curve
from quadrel.plans.targeting.propensity import METADATA_COLUMNS, Propensity
from quadrel.plans.targeting.register import reconcile_profiles, get_top_prescribers
from quadrel.plans.targeting.segments import Segmentation, tier_profiles
from quadrel.plans.targeting.tier_model import TierModel
from quadrel.sources.tables import DRUG_MEASURES, read_table
from quadrel.workspace import new_scratch_path

OFFER_CATEGORIES = ("specialty", "received_sample", "marketing_push")
TRUST_GRID = tuple(step / 10 for step in range(61))
SMALLEST_DENSITY = 1e-12

_IDS = ("row_id", "doctor_id")


def prescription_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and exact distinct counts for each prescription column."""
    return profiling.profile_columns(_read_prescriptions(spark, data_dir))


def doctor_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and exact distinct counts for each register column. Doctors with any null are not assigned a tier."""
    return profiling.profile_columns(_read_doctors(spark, data_dir))


def prescription_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proportion of each raw ``prescribed`` value, to reveal class imbalance and invalid labels."""
    return profiling.value_counts(
        _read_prescriptions(spark, data_dir), ["prescribed"]
    ).drop("column_name")


def prescription_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each numeric prescription column."""
    return _summarise_numeric_columns(_read_prescriptions(spark, data_dir))


def doctor_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each numeric register column."""
    return _summarise_numeric_columns(_read_doctors(spark, data_dir))


def approx_prescription_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and upper outlier fences for each drug's cost, efficacy and side effects."""
    return distributions.approx_quartile_fences(
        _read_prescriptions(spark, data_dir), "drug_name", DRUG_MEASURES
    )


def prescription_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the doctors' integer attributes and the ``prescribed`` flag."""
    recoded_df = _read_prescriptions(spark, data_dir).withColumn(
        "prescribed", was_prescribed()
    )
    return correlation_matrix(
        recoded_df, get_columns_by_type(recoded_df, ["int", "bigint"], exclude=_IDS)
    )


def prescription_rate_by_group(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = OFFER_CATEGORIES
) -> DataFrame:
    """Compute the prescription rate and its 95% confidence interval by specialty, sample receipt and marketing push."""
    rates = profiling.rate_by_group(_read_offers(spark, data_dir), columns, "outcome")
    return rates.withColumnsRenamed(
        {"n_positive": "n_prescribed", "rate": "prescription_rate"}
    )


def prescription_class_counts(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("marketing_push",)
) -> DataFrame:
    """Count prescribed and declined offers at each level of marketing push."""
    return profiling.class_counts(_read_offers(spark, data_dir), columns, "prescribed")


def prescription_price_sensitivity_boxes(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute box plot statistics of price sensitivity for prescribed and declined offers."""
    return distributions.box_stats(
        _read_offers(spark, data_dir),
        ["drug_price_sensitivity"],
        "prescribed",
        list(YES_NO),
    )


def prescription_trust_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of trust in pharma for prescribed and declined offers."""
    densities = distributions.density_by_class(
        _read_offers(spark, data_dir), "trust_in_pharma", "prescribed", TRUST_GRID
    )
    return densities.withColumn(
        "density", expr(f"if(density < {SMALLEST_DENSITY}, 0, density)")
    )


def prescription_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic curve of prescription probability against doctor age."""
    return fit_prescribing_curve(_read_prescriptions(spark, data_dir), "age")


def doctor_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one feature row per doctor, labelled by whether their prescription rate exceeds the median."""
    return build_doctor_features(_read_prescriptions(spark, data_dir))


def doctor_feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each doctor's standardised and one-hot encoded features in long format."""
    propensity = _build_propensity(spark, data_dir)
    return explode_features(
        propensity.vectors(), propensity.features, keep=METADATA_COLUMNS
    )


def doctor_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's ANOVA F-score against the high-prescriber label and flag the top 15."""
    return _build_propensity(spark, data_dir).selection()


def propensity_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each doctor's probability of being a high prescriber with class-balanced logistic regression."""
    return _build_propensity(spark, data_dir).logistic_scores()


def propensity_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each doctor's probability of being a high prescriber with gradient-boosted trees."""
    return _build_propensity(spark, data_dir).boosted_scores()


def propensity_tree_sweep(
    spark: SparkSession, data_dir: str, tree_counts: Sequence[int] = range(20, 31)
) -> DataFrame:
    """Compute the boosted model's test accuracy for each tree count."""
    return _build_propensity(spark, data_dir).tree_sweep(tree_counts)


def propensity_feature_importance(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the boosted model's top ``count`` features by importance."""
    return _build_propensity(spark, data_dir).importances(count)


def propensity_model_comparison(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rank the logistic model and both boosted models by test AUC for model selection.

    Per-class metrics are published as ``class_reports`` under ``root``, by default in the shared scratch directory.
    """
    return _build_propensity(spark, data_dir).compare_models(
        root or new_scratch_path(spark, "propensity")
    )


def propensity_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tuned boosted model's per-class precision, recall and F1 on the training and test sets."""
    counts = evaluation.confusion_counts(
        propensity_boosted_trees(spark, data_dir), ["is_test"], LABEL, "probability"
    )
    return evaluation.classification_report(counts, ["is_test"])


def doctor_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each doctor's marketing tier and distance to its centroid."""
    return (
        Segmentation(_read_doctors(spark, data_dir))
        .tiers()
        .select("doctor_id", "tier", "centre_distance")
    )


def doctor_tier_assignment(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Fit and save the tier model, then assign tiers to unregistered doctors without changing existing assignments."""
    register = _read_doctors(spark, data_dir)
    model_folder = model_folder or new_scratch_path(spark, "tier-model")
    registered_tiers, model = Segmentation(register).fit_tiers()
    model.save(spark, model_folder)
    unregistered_tiers = TierModel.load(spark, model_folder).assign(
        find_unregistered_doctors(_read_prescriptions(spark, data_dir), register)
    )
    doctors = registered_tiers.withColumn("is_new", lit(False)).unionByName(
        unregistered_tiers.withColumn("is_new", lit(True))
    )
    return doctors.select("doctor_id", "is_new", "tier", "centre_distance")


def doctor_tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each tier's size, attribute means, engagement rates and most common specialty."""
    return tier_profiles(Segmentation(_read_doctors(spark, data_dir)).tiers())


def doctor_choose_tier_count(
    spark: SparkSession, data_dir: str, tier_counts: Sequence[int] = range(2, 6)
) -> DataFrame:
    """Cluster doctors for each tier count (two to five by default) and flag the highest silhouette score."""
    return Segmentation(_read_doctors(spark, data_dir)).compare_tier_counts(tier_counts)


def doctor_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each doctor onto the first two principal components of the clustering features."""
    return Segmentation(_read_doctors(spark, data_dir)).projection()


def doctor_tier_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each doctor's tier and first two principal component scores, for plotting tier separation."""
    return Segmentation(_read_doctors(spark, data_dir)).tier_map()


def doctor_silhouette(
    spark: SparkSession, data_dir: str, category: str = "specialty"
) -> DataFrame:
    """Compute mean silhouette scores for doctors grouped by ``category``."""
    return Segmentation(_read_doctors(spark, data_dir)).silhouette_by(category)


def top_doctors_per_tier(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` doctors in each tier by prescription probability."""
    return fit_call_plan(
        _read_prescriptions(spark, data_dir), _read_doctors(spark, data_dir)
    ).best_per_tier(count)


def top_prescribers_by_specialty(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` registered doctors in each specialty by number of prescriptions."""
    return get_top_prescribers(
        _read_prescriptions(spark, data_dir), _read_doctors(spark, data_dir), count
    )


def doctor_register_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the doctor IDs and denormalised profiles in the prescriptions against the register."""
    return reconcile_profiles(
        _read_prescriptions(spark, data_dir), _read_doctors(spark, data_dir)
    )


def _read_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prescriptions")


def _read_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_offers(_read_prescriptions(spark, data_dir))


def _read_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "doctors")


def _build_propensity(spark: SparkSession, data_dir: str) -> Propensity:
    return Propensity(doctor_feature_table(spark, data_dir))


def _summarise_numeric_columns(df: DataFrame) -> DataFrame:
    return distributions.describe_numeric(
        df, get_columns_by_type(df, ["int", "bigint", "double"], exclude=_IDS)
    )
