"""Schemas of the loan tables, and column groups shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def _fields(types: dict[str, DataType]) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# The columns of a loan record, in source file order.
LOAN_TYPES: dict[str, DataType] = {
    "loan_id": BIGINT,
    "user_id": BIGINT,
    "total_loan": DOUBLE,
    "year_of_loan": INT,
    "interest": DOUBLE,
    "monthly_payment": DOUBLE,
    "class": STRING,
    "sub_class": STRING,
    "work_type": STRING,
    "employer_type": STRING,
    "industry": STRING,
    "work_year": STRING,
    "house_exist": INT,
    "house_loan_status": INT,
    "censor_status": INT,
    "marriage": INT,
    "offsprings": INT,
    "issue_date": STRING,
    "use": INT,
    "post_code": DOUBLE,
    "region": INT,
    "debt_loan_ratio": DOUBLE,
    "del_in_18month": DOUBLE,
    "scoring_low": DOUBLE,
    "scoring_high": DOUBLE,
    "pub_dero_bankrup": DOUBLE,
    "early_return": DOUBLE,
    "early_return_amount": DOUBLE,
    "early_return_amount_3mon": DOUBLE,
    "recircle_b": DOUBLE,
    "recircle_u": DOUBLE,
    "initial_list_status": INT,
    "earlies_credit_mon": STRING,
    "title": DOUBLE,
    "policy_code": DOUBLE,
    "f0": DOUBLE,
    "f1": DOUBLE,
    "f2": DOUBLE,
    "f3": DOUBLE,
    "f4": DOUBLE,
    "f5": DOUBLE,
    "is_default": INT,
}
LOAN_COLUMNS = tuple(LOAN_TYPES)

LABEL = "is_default"
GRADES = ("A", "B", "C", "D", "E", "F", "G")
CATEGORY_COLUMNS = ("class", "sub_class", "work_type", "employer_type", "industry")
ONE_HOT_COLUMNS = ("work_type", "employer_type", "industry")
BEHAVIOUR_COLUMNS = ("f0", "f1", "f2", "f3", "f4", "f5")

# The model inputs in feature vector order, which differs slightly from the table's column order.
INPUT_COLUMNS = tuple(
    """total_loan year_of_loan interest monthly_payment class sub_class work_type work_year
    employer_type industry issue_date house_exist house_loan_status censor_status marriage
    offsprings use post_code region debt_loan_ratio del_in_18month scoring_low scoring_high
    pub_dero_bankrup early_return early_return_amount early_return_amount_3mon recircle_b
    recircle_u initial_list_status title policy_code f0 f1 f2 f3 f4 f5""".split()
)
NUMERIC_INPUTS = tuple(
    name
    for name, data_type in LOAN_TYPES.items()
    if name in INPUT_COLUMNS and data_type != STRING
)

# Sentinel values used to fill missing numbers and strings.
MISSING_NUMBER = -1
MISSING_TEXT = "-1"

LOAN_SCHEMA = StructType(_fields(LOAN_TYPES))
NEW_LOAN_SCHEMA = StructType([field for field in LOAN_SCHEMA if field.name != LABEL])
LINE_SCHEMA = StructType(
    _fields({"line_id": BIGINT, "file_name": STRING, "line_no": BIGINT, "line": STRING})
)
CHANGE_SCHEMA = StructType(
    _fields(
        {
            "change_id": BIGINT,
            "change_type": STRING,
            "changed_at": TIMESTAMP,
            "received_at": TIMESTAMP,
            **LOAN_TYPES,
        }
    )
)
SCORE_SCHEMA = StructType(
    _fields(
        {
            "score_id": BIGINT,
            "loan_id": BIGINT,
            "scorecard": STRING,
            "scored_at": TIMESTAMP,
            "score": DOUBLE,
            LABEL: INT,
        }
    )
)
PROFILE_SCHEMA = StructType(
    _fields({"profile_id": BIGINT, "profile_name": STRING, "traits": ArrayType(DOUBLE)})
)

TABLE_SCHEMAS = {
    "loans": LOAN_SCHEMA,
    "new_loans": NEW_LOAN_SCHEMA,
    "loan_lines": LINE_SCHEMA,
    "loan_csv_lines": LINE_SCHEMA,
    "branch_csv_lines": LINE_SCHEMA,
    "loan_changes": CHANGE_SCHEMA,
    "risk_scores": SCORE_SCHEMA,
    "loan_profiles": PROFILE_SCHEMA,
}
