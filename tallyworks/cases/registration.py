"""Create customers and cases from registration requests. Customers are matched by exact name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from tallyworks.cases.columns import COURT_ALIAS, CUSTOMER_ID, CASE_NUMBER, REQUEST_ID
from tallyworks.cases.numbers import parse_case_numbers
from tallyworks.functions.text import strip_white_space
from tallyworks.operators.dedup import dedup_keep_first
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.keys import assign_surrogate_keys


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Add the parsed case number and court, the trimmed ``nome``, and a rejection ``reason`` (null if valid)."""
    reason = when(col("outcome") != "ok", col("outcome")).when(
        isnull("nome_cliente"), "no_customer"
    )
    return parse_case_numbers(requests_df).withColumns(
        {"nome": strip_white_space("nome_cliente"), "reason": reason}
    )


def filter_valid_requests(requests_df: DataFrame) -> DataFrame:
    """Return requests that have a customer name and a valid case number for a supported court."""
    return (
        validate_requests(requests_df)
        .filter("reason IS NULL")
        .select(REQUEST_ID, CASE_NUMBER, COURT_ALIAS, "nome")
    )


def _min_customer_id_by_name(
    customers_df: DataFrame, output_col: str = CUSTOMER_ID
) -> DataFrame:
    return customers_df.groupBy("nome").agg(F.min(CUSTOMER_ID).alias(output_col))


def build_new_customers(
    valid_requests_df: DataFrame, customers_df: DataFrame, max_id: Column | int
) -> DataFrame:
    """Build one customer per requested name not in ``customers_df``, with surrogate keys above ``max_id``."""
    new_names_df = (
        valid_requests_df.select("nome")
        .distinct()
        .join(_min_customer_id_by_name(customers_df), "nome", "left_anti")
    )
    return assign_surrogate_keys(new_names_df, CUSTOMER_ID, ["nome"], max_id)


def resolve_customers(
    valid_requests_df: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Look up the lowest customer id for each request's name, before and after new customers were inserted.

    ``created`` flags the first request for each new customer.
    """
    name_lookup_df = (
        valid_requests_df.groupBy("nome")
        .agg(F.min(REQUEST_ID).alias("first_request"))
        .join(_min_customer_id_by_name(before_df, "known_cliente_id"), "nome", "left")
        .join(_min_customer_id_by_name(after_df), "nome", "left")
    )
    created = isnull("known_cliente_id") & (col(REQUEST_ID) == col("first_request"))
    return lookup_join(valid_requests_df, name_lookup_df, ["nome"]).select(
        REQUEST_ID, "nome", "known_cliente_id", CUSTOMER_ID, created.alias("created")
    )


def build_new_cases(
    valid_requests_df: DataFrame,
    customers_df: DataFrame,
    registry_df: DataFrame,
    max_id: Column | int,
) -> DataFrame:
    """Build one case per unregistered case number from its first request, with surrogate keys above ``max_id``.

    Cases whose customer is missing from ``customers_df`` are dropped.
    """
    unregistered_df = dedup_keep_first(
        valid_requests_df, [CASE_NUMBER], [REQUEST_ID]
    ).join(registry_df, CASE_NUMBER, "left_anti")
    new_cases_df = lookup_join(
        unregistered_df, _min_customer_id_by_name(customers_df), ["nome"], "inner"
    ).drop("nome")
    return assign_surrogate_keys(new_cases_df, "id", [CASE_NUMBER], max_id)
