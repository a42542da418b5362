"""The input tables and their declared schemas.

A data folder stores each table as ``<name>.parquet``, either one file or a folder of files.
Declaring the schemas avoids a footer-reading job per scan and lets a table be read as a stream.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from quadrel.functions.sql_text import quoted


def _typed(data_type: str, column_names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(column_names, data_type)


TITLE_ATTRIBUTES = {
    **_typed("string", ["show_type", "title", "director", "cast_members", "country"]),
    "date_added": "timestamp_ntz",
    **_typed("int", ["release_year", "duration_min", "duration_season"]),
    **_typed("string", ["rating", "categories", "description"]),
}
FACT_ATTRIBUTES = {
    "num_seasons" if name == "duration_season" else name: data_type
    for name, data_type in TITLE_ATTRIBUTES.items()
}

ENCOUNTER_COUNT_COLUMNS = (
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "number_diagnoses",
)
DIAGNOSIS_COLUMNS = ("diag_1", "diag_2", "diag_3")
# The medication columns of the hospital export, in table order.
MEDICATION_COLUMNS = (
    "metformin",
    "repaglinide",
    "nateglinide",
    "chlorpropamide",
    "glimepiride",
    "acetohexamide",
    "glipizide",
    "glyburide",
    "tolbutamide",
    "pioglitazone",
    "rosiglitazone",
    "acarbose",
    "miglitol",
    "troglitazone",
    "tolazamide",
    "examide",
    "citoglipton",
    "insulin",
    "glyburide_metformin",
    "glipizide_metformin",
    "glimepiride_pioglitazone",
    "metformin_pioglitazone",
)

DOCTOR_PROFILE = {
    "age": "int",
    "gender": "string",
    "specialty": "string",
    "years_experience": "int",
    "practice_location": "string",
    "hospital_affiliation": "string",
    "num_patients_per_day": "int",
    "prescription_volume": "int",
    "attended_drug_seminar": "string",
    "received_sample": "string",
    "drug_price_sensitivity": "int",
    "trust_in_pharma": "int",
}
DRUG_MEASURES = ("average_cost_eur", "efficacy_rating", "side_effect_score")

SCHEMAS = {
    "catalog_rows": {
        **_typed("string", ["show_id", *TITLE_ATTRIBUTES, "platform"]),
        "delivered_at": "timestamp_ntz",
    },
    "catalog_docs": {
        "platform": "string",
        "delivered_at": "timestamp_ntz",
        "doc": "string",
    },
    "stage_titles": {
        **_typed("string", ["platform", "show_id", "stage_sk"]),
        **TITLE_ATTRIBUTES,
        "load_timestamp": "timestamp_ntz",
    },
    "title_history": {
        **_typed("string", ["fact_sk", "stage_sk", "platform"]),
        **FACT_ATTRIBUTES,
        **_typed(
            "timestamp_ntz", ["update_timestamp", "effective_from", "effective_to"]
        ),
    },
    "encounters": {
        **_typed("bigint", ["encounter_id", "patient_nbr"]),
        **_typed("string", ["race", "gender", "age", "weight"]),
        **_typed(
            "string",
            ["discharge_disposition_id", "admission_source_id", "medical_specialty"],
        ),
        **_typed("int", ENCOUNTER_COUNT_COLUMNS),
        **_typed(
            "string",
            [*DIAGNOSIS_COLUMNS, "max_glu_serum", "a1cresult", *MEDICATION_COLUMNS],
        ),
        **_typed("string", ["med_change", "diabetes_med", "readmitted"]),
    },
    "risk_scores": {
        "encounter_id": "bigint",
        "model_name": "string",
        "scored_at": "timestamp_ntz",
        "score": "double",
        "outcome": "int",
    },
    "doctors": {"doctor_id": "bigint", **DOCTOR_PROFILE},
    "prescriptions": {
        **_typed("bigint", ["row_id", "doctor_id"]),
        **_typed("string", ["drug_name", "drug_type", "manufacturer"]),
        **_typed("double", DRUG_MEASURES),
        **_typed("string", ["marketing_push", "prescribed"]),
        **DOCTOR_PROFILE,
    },
    "recordings": {"patient_id": "string", "audio": "binary"},
    "transcripts": {"patient_id": "string", "transcript": "string"},
    "questions": {
        "request_id": "bigint",
        "patient_id": "string",
        "asked_at": "timestamp_ntz",
        "question": "string",
        "embedding": "array<float>",
    },
    "stored_chunks": {
        "chunk_id": "bigint",
        "patient_id": "string",
        "chunk_text": "string",
        "embedding": "array<float>",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to Spark types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table within a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a whole input table."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read an input table as a file stream, in micro-batches of bounded size."""
    # A streaming source path must be a folder or a glob; the braces form a glob that also matches a single file.
    pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(to_ddl(SCHEMAS[name]))
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(pattern)
    )
