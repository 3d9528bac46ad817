"""Validation and quality rules: declared schemas, value domains and balance bookkeeping.

Declared schemas are given as a DataFrame of (column_name, position, data_type, nullable)
rows, such as the ``expected_schemas`` table filtered to one dataset; the actual schema is turned
into the same shape and the comparison is a join. Row rules are Column predicates evaluated in
one scan; a failed rule is reported, never raised, unless a caller asks for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlens.functions.numeric import cents
from txnlens.operators.profiling import schema_frame
from txnlens.sources.tables import VALID_TYPES


def declared(expected: DataFrame, dataset: str) -> DataFrame:
    return expected.where(F.col("dataset") == dataset).select("column_name", "position", "data_type", "nullable")


def _compare(df: DataFrame, expected: DataFrame) -> DataFrame:
    actual = schema_frame(df.sparkSession, df).select(
        "column_name", F.col("position").alias("actual_position"),
        F.col("data_type").alias("actual_type"), F.col("nullable").alias("actual_nullable"))
    exp = expected.select("column_name", F.col("position").alias("expected_position"),
                          F.col("data_type").alias("expected_type"), F.col("nullable").alias("expected_nullable"))
    return exp.join(actual, "column_name", "full")


def type_mismatches(df: DataFrame, expected: DataFrame) -> DataFrame:
    """Every declared column that is absent or whose Spark type name differs (exact names and types)."""
    c = _compare(df, expected).where(F.col("expected_type").isNotNull())
    bad = F.col("actual_type").isNull() | (F.col("actual_type") != F.col("expected_type"))
    return c.where(bad).select("column_name", "expected_type", "actual_type", "expected_position")


def validate_schema(df: DataFrame, expected: DataFrame) -> DataFrame:
    """One row, passed: every declared column present with exactly its type (extras, order, nullability ignored)."""
    return type_mismatches(df, expected).agg((F.count(F.lit(1)) == 0).alias("passed"))


def schema_diff(df: DataFrame, expected: DataFrame) -> DataFrame:
    """Strict comparison: strict_equal and the missing, extra and retyped column lists.

    strict_equal needs the same names in the same order with the same types and nullability; a
    pure reordering is not strictly equal yet has three empty lists.
    """
    c = _compare(df, expected)
    missing = F.when(F.col("actual_type").isNull(), F.struct(F.col("expected_position").alias("p"), F.col("column_name").alias("n")))
    extra = F.when(F.col("expected_type").isNull(), F.struct(F.col("actual_position").alias("p"), F.col("column_name").alias("n")))
    retyped = F.when(
        F.col("actual_type").isNotNull() & F.col("expected_type").isNotNull() & (F.col("actual_type") != F.col("expected_type")),
        F.struct(F.col("expected_position").alias("p"), F.col("column_name").alias("n")),
    )
    same = (
        F.col("actual_type").isNotNull() & F.col("expected_type").isNotNull()
        & (F.col("actual_position") == F.col("expected_position"))
        & (F.col("actual_type") == F.col("expected_type"))
        & (F.col("actual_nullable") == F.col("expected_nullable"))
    )

    def names(c: Column) -> Column:
        return F.transform(F.sort_array(F.collect_list(c)), lambda s: s["n"])

    return c.agg(
        F.bool_and(F.coalesce(same, F.lit(False))).alias("strict_equal"),
        names(missing).alias("missing_columns"),
        names(extra).alias("extra_columns"),
        names(retyped).alias("retyped_columns"),
    )


def schema_figures(df: DataFrame, expected: DataFrame) -> DataFrame:
    """The comparison as figures (column_name, metric, value): ``matches``, and 1 for each missing, extra or retyped column.

    ``matches`` is 1 when names, order and types are as declared, else 0; nullability plays no part.
    """
    c = _compare(df, expected)
    retyped = F.col("actual_type") != F.col("expected_type")
    fault = F.when(F.col("actual_type").isNull(), "missing").when(F.col("expected_type").isNull(), "extra").when(retyped, "retyped")
    same = fault.isNull() & (F.col("actual_position") == F.col("expected_position"))
    matches = c.agg(F.bool_and(same).cast("double").alias("value")).select(F.lit("").alias("column_name"), F.lit("matches").alias("metric"), "value")
    return matches.union(c.where(fault.isNotNull()).select("column_name", fault, F.lit(1.0)))


# ---------------------------------------------------------------------------------------------
# Row rules
# ---------------------------------------------------------------------------------------------

def value_rules(df: DataFrame) -> list[tuple[str, str, Column]]:
    """(rule, column, violation predicate) of the ledger value checks.

    A negative amount violates (a NULL amount passes); a flag violates when NULL or not 0/1.
    """
    return [
        ("amount_not_negative", "amount", F.coalesce(F.col("amount") < 0, F.lit(False))),
        ("isFraud_binary", "isFraud", ~F.coalesce(F.col("isFraud").isin(0, 1), F.lit(False))),
        ("isFlaggedFraud_binary", "isFlaggedFraud", ~F.coalesce(F.col("isFlaggedFraud").isin(0, 1), F.lit(False))),
    ]


def validate_values(df: DataFrame) -> DataFrame:
    """rule, violations, passed for each value rule in one aggregate; an absent column fails."""
    present = set(df.columns)
    aggs, rows = [], []
    for rule, column, bad in value_rules(df):
        if column in present:
            aggs.append(F.count_if(bad).alias(rule))
            rows.append(F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations"), (F.col(rule) == 0).alias("passed")))
        else:
            rows.append(F.struct(F.lit(rule).alias("rule"), F.lit(None).cast("bigint").alias("violations"), F.lit(False).alias("passed")))
    row = df.agg(*aggs) if aggs else df.sparkSession.range(1)
    return row.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


class ValidationError(Exception):
    """Raised by ``validate_table(..., on_failure="raise")`` when a check fails."""


def validate_table(df: DataFrame, expected: DataFrame, on_failure: str = "report") -> DataFrame:
    """schema_passed, values_passed and passed; both checks always run.

    With ``on_failure="report"`` (the default) a failure is only reported in the result; with
    ``"raise"`` the one-row result is evaluated and a failure raises ``ValidationError``.
    """
    schema = validate_schema(df, expected).withColumnRenamed("passed", "schema_passed")
    values = validate_values(df).agg(F.bool_and("passed").alias("values_passed"))
    result = schema.join(values, how="inner", on=F.lit(True)).withColumn(
        "passed", F.col("schema_passed") & F.col("values_passed"))
    if on_failure == "raise":
        row = result.first()
        if not row["passed"]:
            raise ValidationError(f"validation failed: schema_passed={row['schema_passed']}, values_passed={row['values_passed']}")
    elif on_failure != "report":
        raise ValueError(f"unknown on_failure {on_failure!r}")
    return result


def domain_rules() -> list[tuple[str, Column]]:
    """(column, violation predicate): flags must be 0 or 1, type one of the five; NULL violates."""
    return [
        ("isFraud", ~F.coalesce(F.col("isFraud").isin(0, 1), F.lit(False))),
        ("isFlaggedFraud", ~F.coalesce(F.col("isFlaggedFraud").isin(0, 1), F.lit(False))),
        ("type", ~F.coalesce(F.col("type").isin(*VALID_TYPES), F.lit(False))),
    ]


def domain_violations(df: DataFrame) -> DataFrame:
    """One row per input row copy and violated rule: column_name, then the row's columns."""
    present = set(df.columns)
    names = [F.when(bad, F.lit(col)) for col, bad in domain_rules() if col in present]
    exploded = df.withColumn("column_name", F.explode(F.array(*names))).where(F.col("column_name").isNotNull())
    return exploded.select("column_name", *df.columns)


# Bookkeeping equations per type: (origin sign, destination checked). The origin must satisfy
# newbalanceOrig = oldbalanceOrg + sign * amount; when checked, the destination must satisfy
# newbalanceDest = oldbalanceDest + amount.
BALANCE_RULES = {
    "CASH_IN": (1, False),
    "CASH_OUT": (-1, False),
    "DEBIT": (-1, False),
    "PAYMENT": (-1, True),
    "TRANSFER": (-1, True),
}


def balance_flags(df: DataFrame, exact_float: bool = False) -> DataFrame:
    """Add orig_violation and dest_violation for the types with a bookkeeping rule.

    Operands are compared in whole cents (halves away from zero), so 0.30 - 0.10 = 0.20 holds;
    ``exact_float`` compares the raw doubles instead. A NULL operand fails its side. Rows of
    other types (off-list spellings included) get NULL flags.
    """
    def money(c: str) -> Column:
        return F.col(c) if exact_float else cents(F.col(c))

    amount, old_o, new_o = money("amount"), money("oldbalanceOrg"), money("newbalanceOrig")
    old_d, new_d = money("oldbalanceDest"), money("newbalanceDest")
    t = F.col("type")
    sign_case = None
    for name, (sign, _) in BALANCE_RULES.items():
        sign_case = (F.when if sign_case is None else sign_case.when)(t == name, F.lit(sign))
    checked = t.isin(*BALANCE_RULES)
    dest_checked = t.isin(*[n for n, (_, d) in BALANCE_RULES.items() if d])
    orig_ok = new_o == old_o + sign_case * amount
    dest_ok = new_d == old_d + amount
    return df.withColumns({
        "orig_violation": F.when(checked, ~F.coalesce(orig_ok, F.lit(False))),
        "dest_violation": F.when(checked, F.when(dest_checked, ~F.coalesce(dest_ok, F.lit(False))).otherwise(F.lit(False))),
    })


def balance_violations(df: DataFrame, exact_float: bool = False) -> DataFrame:
    """Rows whose balances break their type's equation, with which side failed."""
    flagged = balance_flags(df, exact_float)
    return flagged.where(F.col("orig_violation") | F.col("dest_violation"))


def violation_digest(violations: DataFrame, rule: str = "type", order: list[str] = ("step", "nameOrig"), n: int = 5) -> tuple[DataFrame, DataFrame]:
    """Per rule: violations, shown = least(n, violations), omitted; and up to n sample rows per rule.

    Samples are the first rows in ``order``; the rank filter is planned as a window group limit,
    so each task forwards at most n candidates per rule.
    """
    counts = violations.groupBy(F.col(rule).alias("rule")).agg(F.count(F.lit(1)).alias("violations"))
    digest = counts.select(
        "rule", "violations",
        F.least(F.lit(n), F.col("violations")).cast("int").alias("shown"),
        (F.col("violations") - F.least(F.lit(n), F.col("violations"))).cast("bigint").alias("omitted"),
    )
    w = Window.partitionBy(rule).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    samples = violations.withColumn("sample_rank", F.row_number().over(w)).where(F.col("sample_rank") <= n)
    return digest, samples


def quality_summary(df: DataFrame, expected: DataFrame, outside: DataFrame | None = None, unbalanced: DataFrame | None = None) -> DataFrame:
    """check, status ('Passed'/'Failed') and violations for type, value-range and balance checks.

    ``outside`` and ``unbalanced`` are the stored :func:`domain_violations` and :func:`balance_violations`
    of ``df``, if there are any.
    """
    outside = domain_violations(df) if outside is None else outside
    unbalanced = balance_violations(df) if unbalanced is None else unbalanced
    types = type_mismatches(df, expected).agg(F.count(F.lit(1)).alias("v")).select(F.lit("Data Type Checks").alias("check"), "v")
    domain = outside.agg(F.count(F.lit(1)).alias("v")).select(F.lit("Value Range Checks").alias("check"), "v")
    balance = unbalanced.agg(F.count(F.lit(1)).alias("v")).select(F.lit("Balance Consistency Checks").alias("check"), "v")
    return types.unionByName(domain).unionByName(balance).select(
        "check",
        F.when(F.col("v") == 0, F.lit("Passed")).otherwise(F.lit("Failed")).alias("status"),
        F.col("v").cast("bigint").alias("violations"),
    )

