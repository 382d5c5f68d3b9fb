"""Names, key columns and schemas of the lender's source tables."""

APPLICANT_KEY = "sk_id_curr"
LOAN_KEY = "sk_id_prev"
CREDIT_KEY = "sk_id_bureau"
ID_COLUMNS = (APPLICANT_KEY, LOAN_KEY, CREDIT_KEY)

TARGET = "target"
IS_TRAIN = "is_train"

# Sentinel for a missing date in the day-offset columns.
NO_DATE_SENTINEL = 365243

# Monthly status codes for a bureau credit that is one to five months past due.
ARREARS_STATUSES = ("1", "2", "3", "4", "5")

_APPLICATION_COLUMNS_DDL = """
    name_contract_type string, flag_own_car string, cnt_children bigint, amt_income_total double,
    amt_credit double, amt_annuity double, amt_goods_price double, name_income_type string,
    name_education_type string, name_family_status string, days_birth bigint,
    days_employed bigint, own_car_age double, occupation_type string, cnt_fam_members double,
    region_rating bigint, organization_type string, ext_score_1 double, ext_score_2 double,
    ext_score_3 double, flag_phone bigint, amt_savings double
"""

SOURCE_SCHEMAS = {
    "application_train": f"sk_id_curr bigint, target int, {_APPLICATION_COLUMNS_DDL}",
    "application_test": f"sk_id_curr bigint, {_APPLICATION_COLUMNS_DDL}",
    "bureau": """
        sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_currency string,
        days_credit bigint, credit_day_overdue bigint, days_credit_enddate double,
        days_enddate_fact double, amt_credit_max_overdue double, cnt_credit_prolong bigint,
        amt_credit_sum double, amt_credit_sum_debt double, amt_credit_sum_limit double,
        amt_credit_sum_overdue double, credit_type string, days_credit_update bigint,
        amt_annuity double
    """,
    "bureau_balance": "sk_id_bureau bigint, months_balance bigint, status string",
    "previous_application": """
        sk_id_prev bigint, sk_id_curr bigint, name_contract_type string, amt_annuity double,
        amt_application double, amt_credit double, amt_down_payment double,
        amt_goods_price double, hour_appr_process_start bigint, rate_down_payment double,
        name_contract_status string, days_decision bigint, code_reject_reason string,
        name_goods_category string, channel_type string, cnt_payment double,
        days_first_drawing double, days_first_due double, days_last_due_1st_version double,
        days_last_due double, days_termination double
    """,
    "pos_cash_balance": """
        sk_id_prev bigint, sk_id_curr bigint, months_balance bigint, cnt_instalment double,
        cnt_instalment_future double, name_contract_status string, sk_dpd bigint,
        sk_dpd_def bigint
    """,
    "installments_payments": """
        sk_id_prev bigint, sk_id_curr bigint, num_instalment_version double,
        num_instalment_number bigint, days_instalment double, days_entry_payment double,
        amt_instalment double, amt_payment double
    """,
    "credit_card_balance": """
        sk_id_prev bigint, sk_id_curr bigint, months_balance bigint, amt_balance double,
        amt_credit_limit bigint, amt_drawings double, amt_drawings_atm double,
        amt_min_due double, amt_payment double, cnt_drawings bigint,
        name_contract_status string, sk_dpd bigint, sk_dpd_def bigint
    """,
}

SOURCES = tuple(SOURCE_SCHEMAS)
APPLICATION_SOURCES = ("application_train", "application_test")
HISTORY_SOURCES = tuple(name for name in SOURCES if name not in APPLICATION_SOURCES)

# Sources with string columns, and the history tables among them that have the applicant key.
STRING_COLUMN_SOURCES = tuple(
    name for name in SOURCES if name != "installments_payments"
)
CATEGORICAL_SOURCES = (
    "bureau",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
)
