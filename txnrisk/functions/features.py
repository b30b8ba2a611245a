"""Model features, shared by training and scoring to prevent training-serving skew."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from txnrisk.functions.numbers import all_finite
from txnrisk.schemas import LABEL_COLUMN, MODEL_INPUTS


def balance_errors() -> dict[str, Column]:
    """Return the sender and recipient balance discrepancies as a mapping for `withColumns`."""
    return {
        "errorBalanceOrig": expr("newbalanceOrig + amount - oldbalanceOrg"),
        "errorBalanceDest": expr("oldbalanceDest + amount - newbalanceDest"),
    }


def numeric_label() -> Column:
    """Cast the fraud label to a double named `label`."""
    return expr(f"double({LABEL_COLUMN}) AS label")


def is_scorable() -> Column:
    """True if all numeric model inputs are finite. The transaction type may be any value, including null."""
    return all_finite(*MODEL_INPUTS)


def is_labelled() -> Column:
    """True for rows that are valid for training or testing: scorable, and labelled 0 or 1."""
    return expr(f"{LABEL_COLUMN} IN (0, 1)") & is_scorable()


def is_fraud() -> Column:
    """True if the ledger labels the payment as fraud."""
    return expr(f"{LABEL_COLUMN} = 1")
