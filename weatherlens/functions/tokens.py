"""Most frequent token of a comma-separated text, as a JVM-side expression.

The compatible report joins each window's descriptions with commas and picks
the most frequent token of that text.  The rule:

* split at every comma; trailing empty tokens are dropped, leading and inner
  empty tokens count;
* tokens compare exactly (case and blanks count);
* the highest count wins, a tie goes to the token seen first;
* empty text gives empty text, null gives null.

The expression is built from higher-order functions, so it runs inside
whole-stage code generation on batch and streaming plans alike, with no
Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, functions as F

FUNCTION_NAME = "most_frequent_token"

# Body of the SQL function: ``s`` is the argument.  The token array is bound
# once through a one-element transform so that it is split a single time.
MOST_FREQUENT_TOKEN_SQL = (
    "CASE WHEN s IS NULL THEN NULL ELSE "
    "element_at(transform(array(split(regexp_replace(s, ',+\\\\z', ''), ',', -1)), "
    "tk -> array_max(transform(array_distinct(tk), "
    "(t, i) -> named_struct('n', size(filter(tk, x -> x = t)), 'p', -i, 't', t))).t), 1) "
    "END"
)


def tokens(text: Column) -> Column:
    """Split at commas, keeping leading and inner empty tokens, dropping trailing ones."""
    return F.split(F.regexp_replace(text, r",+\z", ""), ",", -1)


def most_frequent_token(text: Column) -> Column:
    """Column expression of the most-frequent-token rule (see module doc)."""

    def pick(tk: Column) -> Column:
        ranked = F.transform(
            F.array_distinct(tk),
            lambda t, i: F.named_struct(
                F.lit("n"), F.size(F.filter(tk, lambda x: x == t)),
                F.lit("p"), -i,
                F.lit("t"), t,
            ),
        )
        return F.array_max(ranked)["t"]

    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(
        F.element_at(F.transform(F.array(tokens(text)), pick), 1)
    )


def register_functions(spark: SparkSession) -> None:
    """Register ``most_frequent_token(text)`` in the session for SQL and streams."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {FUNCTION_NAME}(s STRING) "
        f"RETURNS STRING RETURN {MOST_FREQUENT_TOKEN_SQL}"
    )


def call_most_frequent_token(text: Column) -> Column:
    """Invoke the registered function by name (requires ``register_functions``)."""
    return F.call_function(FUNCTION_NAME, text)
