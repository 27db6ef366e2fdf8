"""Column names, category levels and declared schemas of the subscriber data."""

from pyspark.sql import types as T

KEY = "customerID"
TARGET = "Churn"
POSITIVE = "Yes"

# Columns of the customer part of the export, in table order.
CUSTOMER_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "Contract", "PaperlessBilling", "PaymentMethod", "Churn",
]
# Columns of the service part of the export, key first.
SERVICE_COLUMNS = [
    "customerID", "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
]
BILLING_COLUMNS = ["customerID", "MonthlyCharges", "TotalCharges"]

# The six add-on services counted by the service-count feature.
ADDON_COLUMNS = [
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies",
]

# The flat export's 21 columns in file order.
RAW_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
    "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
    "PaperlessBilling", "PaymentMethod", "MonthlyCharges", "TotalCharges", "Churn",
]
FEED_DELIVERY_COLUMNS = ["as_of", "received_at", "source_file", "record_id"]
FEED_COLUMNS = RAW_COLUMNS + FEED_DELIVERY_COLUMNS

# Joined record: customer columns, then service columns without the key, then billing.
DENORMALIZED_COLUMNS = CUSTOMER_COLUMNS + SERVICE_COLUMNS[1:] + BILLING_COLUMNS[1:]

DERIVED_FEATURES = [
    "tenure_bucket", "num_services", "avg_charge_per_service", "charge_to_tenure_ratio",
    "is_month_to_month", "has_internet", "senior_and_alone",
]
FEATURE_TABLE_COLUMNS = DENORMALIZED_COLUMNS + DERIVED_FEATURES

# Attributes tested against churn with the chi-square test.
CATEGORICAL_TESTED = [
    "gender", "SeniorCitizen", "Partner", "Dependents", "PhoneService", "MultipleLines",
    "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
    "StreamingTV", "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
]
# Attributes tested against churn with Welch's t-test.
NUMERIC_TESTED = ["tenure", "MonthlyCharges", "TotalCharges"]

# Numeric model inputs, in design order.
MODEL_NUMERICS = [
    "SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges", "num_services",
    "avg_charge_per_service", "charge_to_tenure_ratio", "is_month_to_month", "has_internet",
    "senior_and_alone",
]
# Text model inputs, one-hot encoded in this order.
MODEL_CATEGORICALS = [
    "gender", "Partner", "Dependents", "Contract", "PaperlessBilling", "PaymentMethod",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
    "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "tenure_bucket",
]

# Valid levels of each text attribute of the export, exactly as spelled there.
_YES_NO = ["No", "Yes"]
_ADDON = ["No", "No internet service", "Yes"]
CATEGORY_LEVELS = {
    "gender": ["Female", "Male"],
    "Partner": _YES_NO,
    "Dependents": _YES_NO,
    "PhoneService": _YES_NO,
    "MultipleLines": ["No", "No phone service", "Yes"],
    "InternetService": ["DSL", "Fiber optic", "No"],
    "OnlineSecurity": _ADDON,
    "OnlineBackup": _ADDON,
    "DeviceProtection": _ADDON,
    "TechSupport": _ADDON,
    "StreamingTV": _ADDON,
    "StreamingMovies": _ADDON,
    "Contract": ["Month-to-month", "One year", "Two year"],
    "PaperlessBilling": _YES_NO,
    "PaymentMethod": [
        "Bank transfer (automatic)", "Credit card (automatic)", "Electronic check",
        "Mailed check",
    ],
    "Churn": _YES_NO,
}

_TYPES = {
    "SeniorCitizen": T.IntegerType(),
    "tenure": T.IntegerType(),
    "MonthlyCharges": T.DoubleType(),
    "as_of": T.TimestampType(),
    "received_at": T.TimestampType(),
    "record_id": T.LongType(),
}


def _struct(columns, overrides=None):
    types = dict(_TYPES, **(overrides or {}))
    return T.StructType([T.StructField(c, types.get(c, T.StringType()), True) for c in columns])


FEED_SCHEMA = _struct(FEED_COLUMNS)
RAW_SCHEMA = _struct(RAW_COLUMNS)
SUBSCRIBERS_SCHEMA = _struct(CUSTOMER_COLUMNS)
SERVICE_LINES_SCHEMA = _struct(SERVICE_COLUMNS)
BILLING_SCHEMA = _struct(BILLING_COLUMNS, {"TotalCharges": T.DoubleType()})
RISK_SCORES_SCHEMA = T.StructType([
    T.StructField("customerID", T.StringType(), True),
    T.StructField("model", T.StringType(), True),
    T.StructField("run_id", T.LongType(), True),
    T.StructField("scored_at", T.TimestampType(), True),
    T.StructField("churn_probability", T.DoubleType(), True),
])

TABLE_SCHEMAS = {
    "subscriber_feed": FEED_SCHEMA,
    "subscribers": SUBSCRIBERS_SCHEMA,
    "service_lines": SERVICE_LINES_SCHEMA,
    "billing_accounts": BILLING_SCHEMA,
    "risk_scores": RISK_SCORES_SCHEMA,
}
