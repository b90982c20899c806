"""Declared schemas of the raw tables and a loader that applies them.

Declaring the schema keeps reads free of inference passes, makes a drifted
source fail loudly instead of silently changing types, and lets Catalyst prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STORE_LINES = _schema(
    ("row_id", L), ("order_id", S), ("order_date", S), ("ship_date", S), ("ship_mode", S),
    ("customer_id", S), ("customer_name", S), ("segment", S), ("city", S), ("state", S),
    ("country", S), ("postal_code", L), ("market", S), ("region", S), ("product_id", S),
    ("category", S), ("sub_category", S), ("product_name", S), ("sales", D), ("quantity", I),
    ("discount", D), ("profit", D), ("shipping_cost", D), ("order_priority", S),
)

MARKET_FACT = _schema(
    ("ord_id", S), ("prod_id", S), ("ship_id", S), ("cust_id", S), ("sales", D), ("discount", D),
    ("order_quantity", I), ("profit", D), ("shipping_cost", D), ("product_base_margin", D),
)

CUST_DIMEN = _schema(
    ("cust_id", S), ("customer_name", S), ("province", S), ("region", S), ("customer_segment", S),
)

PROD_DIMEN = _schema(("product_category", S), ("product_sub_category", S), ("prod_id", S))

COMPANIES = _schema(
    ("permalink", S), ("name", S), ("homepage_url", S), ("category_list", S), ("status", S),
    ("country_code", S), ("state_code", S), ("region", S), ("city", S), ("founded_at", S),
)

FUNDING_ROUNDS = _schema(
    ("company_permalink", S), ("funding_round_permalink", S), ("funding_round_type", S),
    ("funding_round_code", S), ("funded_at", S), ("raised_amount_usd", D),
)

# The nine main sectors, in the column order of the sector map.
SECTOR_COLUMNS = [
    "automotive_sports", "blanks", "cleantech_semiconductors", "entertainment", "health",
    "manufacturing", "news_search_messaging", "others", "social_finance_analytics_advertising",
]

SECTOR_MAP = _schema(("category_list", S), *[(c, I) for c in SECTOR_COLUMNS])

RIDE_REQUESTS = _schema(
    ("request_id", L), ("pickup_point", S), ("driver_id", L), ("status", S),
    ("request_timestamp", S), ("drop_timestamp", S),
)

LOANS = _schema(
    ("id", L), ("member_id", L), ("loan_amnt", D), ("funded_amnt", D), ("funded_amnt_inv", D),
    ("term", S), ("int_rate", S), ("installment", D), ("grade", S), ("sub_grade", S),
    ("emp_title", S), ("emp_length", S), ("home_ownership", S), ("annual_inc", D),
    ("verification_status", S), ("issue_d", S), ("loan_status", S), ("pymnt_plan", S),
    ("desc", S), ("purpose", S), ("zip_code", S), ("addr_state", S), ("dti", D),
    ("delinq_2yrs", I), ("earliest_cr_line", S), ("inq_last_6mths", I),
    ("mths_since_last_record", L), ("open_acc", I), ("pub_rec", I), ("revol_bal", L),
    ("revol_util", S), ("total_acc", I), ("initial_list_status", S), ("policy_code", I),
    ("application_type", S), ("annual_inc_joint", D), ("mths_since_last_major_derog", L),
    ("collections_12_mths_ex_med", L), ("tax_liens", L),
)

STAFF = _schema(
    ("employee_id", L), ("age", I), ("attrition", S), ("business_travel", S), ("department", S),
    ("distance_from_home", I), ("education", I), ("education_field", S), ("employee_count", I),
    ("gender", S), ("job_level", I), ("job_role", S), ("marital_status", S),
    ("monthly_income", L), ("num_companies_worked", L), ("over18", S),
    ("percent_salary_hike", I), ("standard_hours", I), ("stock_option_level", I),
    ("total_working_years", L), ("training_times_last_year", I), ("years_at_company", I),
    ("years_since_last_promotion", I), ("years_with_curr_manager", I),
)

STAFF_SURVEYS = _schema(
    ("employee_id", L), ("environment_satisfaction", L), ("job_satisfaction", L),
    ("work_life_balance", L), ("job_involvement", L), ("performance_rating", L),
)

ATTENDANCE = _schema(("employee_id", L), ("work_date", S), ("clock_in", S), ("clock_out", S))

EMBEDDINGS = _schema(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I))

SCHEMAS: dict[str, T.StructType] = {
    "store_lines": STORE_LINES,
    "market_fact": MARKET_FACT,
    "cust_dimen": CUST_DIMEN,
    "prod_dimen": PROD_DIMEN,
    "companies": COMPANIES,
    "funding_rounds": FUNDING_ROUNDS,
    "sector_map": SECTOR_MAP,
    "ride_requests": RIDE_REQUESTS,
    "loans": LOANS,
    "staff": STAFF,
    "staff_surveys": STAFF_SURVEYS,
    "attendance": ATTENDANCE,
    "embeddings": EMBEDDINGS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def register_views(spark: SparkSession, base_dir: str, names: list[str]) -> None:
    """Register tables as temporary views for Spark SQL jobs."""
    for n in names:
        load_table(spark, base_dir, n).createOrReplaceTempView(n)
