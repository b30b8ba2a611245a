"""SQL fragments shared by the DuckDB queries, written for readability rather than performance."""

from txnrisk import schemas

LEDGER_COLUMNS = ", ".join(schemas.LEDGER_SCHEMA.names)
TRAINING_COLUMNS = ", ".join(schemas.TRAINING_SET_SCHEMA.names)
EVENT_COLUMNS = ", ".join(schemas.EVENT_SCHEMA.names)
SCORED_COLUMNS = ", ".join(schemas.SCORED_SCHEMA.names)
PAYMENT_KEY = ", ".join(schemas.PAYMENT_KEY)
FEATURES = ", ".join(schemas.FEATURES)

IS_SCORABLE = " AND ".join(
    f"coalesce(isfinite({name}::DOUBLE), false)" for name in schemas.MODEL_INPUTS
)

BALANCE_ERRORS = """newbalanceOrig + amount - oldbalanceOrg AS errorBalanceOrig,
                    oldbalanceDest + amount - newbalanceDest AS errorBalanceDest"""

FRAUD_COUNT = "count(*) FILTER (prediction = 1)"
FRAUD_METRICS = f"""{FRAUD_COUNT} AS fraud_count,
                    coalesce(100 * {FRAUD_COUNT} / nullif(count(*), 0), 0) AS fraud_rate,
                    coalesce(sum(amount) FILTER (prediction = 1 AND NOT isnan(amount)), 0) AS fraud_volume"""

CURRENT_MODEL = "(SELECT arg_max(m, model_id) FROM saved_models m)"
ALL_MODELS = "unnest((SELECT list(m) FROM saved_models m))"


def missing(name: str) -> str:
    """Build a predicate that checks whether a ledger column is null or NaN."""
    is_double = schemas.LEDGER_SCHEMA[name].dataType == schemas.DOUBLE
    return f"({name} IS NULL OR isnan({name}))" if is_double else f"({name} IS NULL)"


IS_COMPLETE = " AND ".join(
    f"NOT {missing(name)}" for name in schemas.LEDGER_SCHEMA.names
)


def cleaned(table: str, id_column: str) -> str:
    """Build a subquery that deduplicates by payment key, keeping the first complete row."""
    return f"""(SELECT * FROM {table} WHERE {IS_COMPLETE}
                QUALIFY row_number() OVER (PARTITION BY {PAYMENT_KEY} ORDER BY {id_column}) = 1)"""


def scored(table: str, model: str = CURRENT_MODEL) -> str:
    """Build a subquery that scores the scorable rows of `table`.

    Adds the `model` struct, `type_weight`, `margin`, `fraud_probability` and `prediction`.
    """
    dot_product = " + ".join(
        f"{name} * model.coefficients[{i}]"
        for i, name in enumerate(schemas.FEATURES, 1)
    )
    return f"""(
        SELECT *, coalesce(model.coefficients[8 + list_position(model.type_labels, type)], 0) AS type_weight,
               model.intercept + {dot_product} + type_weight AS margin,
               1 / (1 + exp(-margin)) AS fraud_probability, (fraud_probability > 0.5)::DOUBLE AS prediction
        FROM (SELECT *, {BALANCE_ERRORS}, {model} AS model FROM {table} WHERE {IS_SCORABLE}))"""


def contributions(scored_sql: str) -> str:
    """Build a subquery that explodes each row of a `scored` subquery into one row per feature.

    Adds the feature's 1-based index (`place`), name (`feature`) and `contribution`.
    """
    return f"""(
        SELECT *, {[*schemas.FEATURES, "type"]}[place] AS feature,
               coalesce([{FEATURES}][place] * model.coefficients[place], type_weight) AS contribution
        FROM (SELECT *, unnest(range(1, 10)) AS place FROM {scored_sql}))"""


def _event_field_sql(name: str) -> str:
    data_type = schemas.PUBLISHED_EVENT_SCHEMA[name].dataType
    text_expr = f"(payload ->> '{name}')"
    if data_type == schemas.STRING:
        return f"{text_expr} AS {name}"
    type_check = f"json_type(payload, '{name}') IN ('BIGINT', 'UBIGINT')"
    if data_type == schemas.DOUBLE:
        type_check += f" OR json_type(payload, '{name}') = 'DOUBLE' OR {text_expr} IN ('NaN', 'Infinity', '-Infinity')"
    return f"CASE WHEN {type_check} THEN try_cast({text_expr} AS {data_type.simpleString()}) END AS {name}"


# Topic messages with `payload` (null unless a JSON object), `arrival` (epoch seconds) and all event fields.
EVENTS = f"""(
    SELECT *, floor(epoch(broker_time))::BIGINT AS arrival,
           {", ".join(map(_event_field_sql, schemas.PUBLISHED_EVENT_SCHEMA.names))}
    FROM (SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS payload
          FROM (SELECT *, try(decode(value)) AS text FROM topic_messages)))"""

IDENTIFIED_EVENTS = (
    f"(SELECT * FROM {EVENTS} WHERE {IS_SCORABLE} AND transaction_id IS NOT NULL)"
)
SCORED_EVENTS = scored(EVENTS)
LABELLED_LEDGER = (
    f"(SELECT * FROM raw_transactions WHERE isFraud IN (0, 1) AND {IS_SCORABLE})"
)
