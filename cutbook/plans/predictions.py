"""Transaction classifiers, each scored on a held-out test set."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutbook.functions.instants import utc_date
from cutbook.operators.learning import category_terms, fit_probability, word_terms
from cutbook.schemas import INFLOW, OUTFLOW, VERSION_ORDER
from cutbook.scratch import materialize

TRAIN, TEST, UNKNOWN = "train", "test", "unknown"


def predict_types(live_df: DataFrame) -> DataFrame:
    """Predict inflow or outflow for transactions with no known type and for the test set."""
    split = F.when(F.col("type").isin(INFLOW, OUTFLOW), _train_test_split()).otherwise(
        UNKNOWN
    )
    transactions_df = live_df.withColumn("role", split)
    is_train = F.col("role") == TRAIN
    categorical_features = {
        "operation": _operation_token(),
        "product": F.col("product"),
        "magnitude": F.floor(F.log1p(F.abs("amount"))),
    }
    terms = F.concat(
        category_terms(categorical_features), word_terms(F.col("description"))
    )
    p_inflow = fit_probability(
        transactions_df.where(is_train), terms, F.col("type") == INFLOW
    )
    scored_df = transactions_df.where(~is_train).withColumn("p_entrada", p_inflow)
    prediction = (
        F.when(F.col("p_entrada") >= 0.5, INFLOW)
        .otherwise(OUTFLOW)
        .alias("predicted_type")
    )
    return scored_df.select("version_id", "role", "type", "p_entrada", prediction)


def predict_correction_risk(history_df: DataFrame) -> DataFrame:
    """Predict each transaction's correction probability from its first version's features."""
    categorical_features = {
        "no_amount": F.isnull("amount"),
        "product": F.col("product"),
        "week": F.trunc(utc_date(F.col("valid_from")), "week"),
    }
    terms = F.concat(
        category_terms(categorical_features), word_terms(F.col("description"))
    )
    transactions_df = materialize(
        history_df.groupBy("transaction_id")
        .agg(
            F.min_by(terms, F.struct(*VERSION_ORDER)).alias("first_terms"),
            (F.min("row_hash") != F.max("row_hash")).alias("was_corrected"),
        )
        .withColumn("role", _train_test_split())
    )
    train_df = transactions_df.where(F.col("role") == TRAIN)
    risk = fit_probability(train_df, F.col("first_terms"), F.col("was_corrected"))
    return transactions_df.select(
        "transaction_id", "role", "was_corrected", risk.alias("risk")
    )


def _train_test_split() -> Column:
    """Hold out 3/16 of transactions by hash, so duplicates always fall in the same split."""
    return F.when(
        F.col("transaction_id").substr(1, 1).isin("0", "1", "2"), TEST
    ).otherwise(TRAIN)


def _operation_token() -> Column:
    """Extract the description's first word as a separate feature, since it names the operation."""
    return F.lower(F.substring_index("description", " ", 1))
