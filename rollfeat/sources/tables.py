"""The credit tables: names, declared schemas, keys and loaders.

Every job takes the folder that holds the tables as an argument and reads ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column names and types of the eight exports, in file order.
SCHEMA_DDL: dict[str, str] = {
    "application_train": (
        "SK_ID_CURR bigint, TARGET int, NAME_CONTRACT_TYPE string, CODE_GENDER string, "
        "FLAG_OWN_CAR string, FLAG_OWN_REALTY string, CNT_CHILDREN int, AMT_INCOME_TOTAL double, "
        "AMT_CREDIT double, AMT_ANNUITY double, AMT_GOODS_PRICE double, NAME_TYPE_SUITE string, "
        "NAME_INCOME_TYPE string, NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string, "
        "NAME_HOUSING_TYPE string, REGION_POPULATION_RELATIVE double, DAYS_BIRTH int, "
        "DAYS_EMPLOYED int, DAYS_REGISTRATION double, DAYS_ID_PUBLISH int, OWN_CAR_AGE double, "
        "FLAG_EMP_PHONE int, FLAG_WORK_PHONE int, FLAG_PHONE int, FLAG_EMAIL int, "
        "OCCUPATION_TYPE string, CNT_FAM_MEMBERS double, REGION_RATING_CLIENT int, "
        "WEEKDAY_APPR_PROCESS_START string, HOUR_APPR_PROCESS_START int, ORGANIZATION_TYPE string, "
        "EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double, APARTMENTS_AVG double, "
        "APARTMENTS_MODE double, APARTMENTS_MEDI double, BASEMENTAREA_AVG double, "
        "BASEMENTAREA_MODE double, BASEMENTAREA_MEDI double, YEARS_BUILD_AVG double, "
        "YEARS_BUILD_MODE double, YEARS_BUILD_MEDI double, FLOORSMAX_AVG double, "
        "FLOORSMAX_MODE double, FLOORSMAX_MEDI double, LIVINGAREA_AVG double, LIVINGAREA_MODE double, "
        "LIVINGAREA_MEDI double, FONDKAPREMONT_MODE string, HOUSETYPE_MODE string, "
        "TOTALAREA_MODE double, WALLSMATERIAL_MODE string, EMERGENCYSTATE_MODE string, "
        "OBS_30_CNT_SOCIAL_CIRCLE double, DEF_30_CNT_SOCIAL_CIRCLE double, "
        "DAYS_LAST_PHONE_CHANGE double, AMT_REQ_CREDIT_BUREAU_YEAR double"
    ),
    "bureau": (
        "SK_ID_CURR bigint, SK_ID_BUREAU bigint, CREDIT_ACTIVE string, CREDIT_CURRENCY string, "
        "DAYS_CREDIT int, CREDIT_DAY_OVERDUE int, DAYS_CREDIT_ENDDATE double, "
        "DAYS_ENDDATE_FACT double, AMT_CREDIT_MAX_OVERDUE double, CNT_CREDIT_PROLONG int, "
        "AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_LIMIT double, "
        "AMT_CREDIT_SUM_OVERDUE double, CREDIT_TYPE string, DAYS_CREDIT_UPDATE int, AMT_ANNUITY double"
    ),
    "bureau_balance": "SK_ID_BUREAU bigint, MONTHS_BALANCE int, STATUS string",
    "previous_application": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, AMT_ANNUITY double, "
        "AMT_APPLICATION double, AMT_CREDIT double, AMT_DOWN_PAYMENT double, AMT_GOODS_PRICE double, "
        "WEEKDAY_APPR_PROCESS_START string, HOUR_APPR_PROCESS_START int, "
        "FLAG_LAST_APPL_PER_CONTRACT string, NFLAG_LAST_APPL_IN_DAY int, RATE_DOWN_PAYMENT double, "
        "NAME_CASH_LOAN_PURPOSE string, NAME_CONTRACT_STATUS string, DAYS_DECISION int, "
        "NAME_PAYMENT_TYPE string, CODE_REJECT_REASON string, NAME_CLIENT_TYPE string, "
        "NAME_GOODS_CATEGORY string, NAME_PORTFOLIO string, CHANNEL_TYPE string, "
        "SELLERPLACE_AREA int, NAME_SELLER_INDUSTRY string, CNT_PAYMENT double, "
        "NAME_YIELD_GROUP string, DAYS_FIRST_DUE double, DAYS_LAST_DUE double, "
        "DAYS_TERMINATION double, NFLAG_INSURED_ON_APPROVAL double"
    ),
    "pos_cash_balance": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE int, CNT_INSTALMENT double, "
        "CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD int, SK_DPD_DEF int"
    ),
    "installments_payments": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double, "
        "NUM_INSTALMENT_NUMBER int, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, "
        "AMT_INSTALMENT double, AMT_PAYMENT double"
    ),
    "credit_card_balance": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE int, AMT_BALANCE double, "
        "AMT_CREDIT_LIMIT_ACTUAL int, AMT_DRAWINGS_ATM_CURRENT double, AMT_DRAWINGS_CURRENT double, "
        "AMT_DRAWINGS_POS_CURRENT double, AMT_INST_MIN_REGULARITY double, "
        "AMT_PAYMENT_CURRENT double, AMT_PAYMENT_TOTAL_CURRENT double, AMT_TOTAL_RECEIVABLE double, "
        "CNT_DRAWINGS_ATM_CURRENT double, CNT_DRAWINGS_CURRENT int, "
        "CNT_INSTALMENT_MATURE_CUM double, NAME_CONTRACT_STATUS string, SK_DPD int, SK_DPD_DEF int"
    ),
}
# The unlabelled applications are the labelled ones without the label.
SCHEMA_DDL["application_test"] = SCHEMA_DDL["application_train"].replace(" TARGET int,", "")

# The eight tables in the order the cleaning and profiling jobs visit them.
CREDIT_TABLES: tuple[str, ...] = (
    "application_train",
    "application_test",
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)

HISTORY_TABLES: tuple[str, ...] = CREDIT_TABLES[2:]

# Key columns a row must carry to be loadable, per table.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "application_train": ("SK_ID_CURR",),
    "application_test": ("SK_ID_CURR",),
    "bureau": ("SK_ID_CURR", "SK_ID_BUREAU"),
    "bureau_balance": ("SK_ID_BUREAU",),
    "previous_application": ("SK_ID_CURR", "SK_ID_PREV"),
    "pos_cash_balance": ("SK_ID_CURR", "SK_ID_PREV"),
    "installments_payments": ("SK_ID_CURR", "SK_ID_PREV"),
    "credit_card_balance": ("SK_ID_CURR", "SK_ID_PREV"),
}

ENTITY_KEY = "SK_ID_CURR"
BUREAU_KEY = "SK_ID_BUREAU"
LABEL = "TARGET"


_DDL_TYPES: dict[str, T.DataType] = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
}


def declared_schema(name: str) -> T.StructType:
    """The declared schema of one of the eight tables."""
    fields = []
    for part in SCHEMA_DDL[name].split(","):
        col_name, type_name = part.split()
        fields.append(T.StructField(col_name, _DDL_TYPES[type_name], True))
    return T.StructType(fields)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table as stored (Parquet keeps its own schema)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str,
                names: Iterable[str] = CREDIT_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a Parquet dataset (replacing it by default) and return it as written."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
