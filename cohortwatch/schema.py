"""Input table schemas and column names shared by all jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RECORD_ID = "record_id"
DATE = "treatment_date"
STATUS = "resistance_status"
OUTCOME = "treatment_outcome"
LABEL = "label"
RATE_HISTORY = "rolling_region_res_rate_30d"
USAGE_HISTORY = "rolling_hosp_abx_usage_30d"

RATE_KEYS = ("region",)
USAGE_KEYS = ("hospital_id", "antibiotic")
CATEGORIES = (
    "gender",
    "region",
    "hospital_id",
    "infection_type",
    "bacterial_strain",
    "antibiotic",
)

# Model input columns, in feature vector order.
FEATURES = (
    "age",
    *CATEGORIES,
    "dosage_mg",
    "duration_days",
    "month",
    "dayofweek",
    "year",
    RATE_HISTORY,
    USAGE_HISTORY,
)

# Treatment CSV header names and their data types, in file order.
CSV_COLUMNS = {
    "Patient_ID": StringType(),
    "Age": DoubleType(),
    "Gender": StringType(),
    "Region": StringType(),
    "Hospital_ID": StringType(),
    "Infection_Type": StringType(),
    "Bacterial_Strain": StringType(),
    "Antibiotic": StringType(),
    "Dosage_mg": DoubleType(),
    "Duration_days": DoubleType(),
    "Treatment_Date": DateType(),
    "Resistance_Status": StringType(),
    "Treatment_Outcome": StringType(),
}

TREATMENT_COLUMNS = {name.lower(): data_type for name, data_type in CSV_COLUMNS.items()}


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TREE_NODE = struct_of(
    feature_name=StringType(),
    threshold=DoubleType(),
    if_below=IntegerType(),
    if_not_below=IntegerType(),
    if_missing=IntegerType(),
    leaf_value=DoubleType(),
)

TABLES = {
    "treatments": struct_of(record_id=LongType(), **TREATMENT_COLUMNS),
    "treatment_lines": struct_of(
        line_id=LongType(),
        file_name=StringType(),
        line_no=LongType(),
        line_text=StringType(),
    ),
    "treatment_feed": struct_of(
        delivery_id=LongType(),
        updated_at=TimestampNTZType(),
        record_id=LongType(),
        **TREATMENT_COLUMNS
    ),
    "scoring_requests": struct_of(
        request_id=LongType(), received_at=TimestampNTZType(), request_body=StringType()
    ),
    "scored_cases": struct_of(
        case_id=LongType(),
        run_name=StringType(),
        model=StringType(),
        label=DoubleType(),
        prediction=DoubleType(),
        probability=DoubleType(),
    ),
    "served_features": struct_of(
        feature_name=StringType(),
        slot=IntegerType(),
        center=DoubleType(),
        spread=DoubleType(),
        categories=ArrayType(StringType()),
    ),
    "served_trees": struct_of(tree_id=LongType(), nodes=ArrayType(TREE_NODE)),
}
