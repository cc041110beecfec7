"""Impute the use category for processes where it is missing from the register.

The model is a decision list (Rivest, 1987). Each context (feature combination) seen in training,
such as a substance and holder pair, yields a rule that predicts its most frequent use. Each process
is scored with its most reliable matching rule. Rules are stored as table rows, so there is no limit
on the cardinality of uses or holders.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
)

from orebook.functions.aggregates import most_frequent
from orebook.operators.joins import lookup_join
from orebook.plans.models.fitting import ModelResult, split_by_process
from orebook.register import PROCESS_KEY
from orebook.runtime import materialize, run_concurrently

_CONTEXTS = {
    "substance": "struct(subs)",
    "holder": "struct(subs, nome)",
    "size": "struct(subs, floor(ln(area_ha)) AS magnitude)",
}
# Lower bound of the Wilson score interval (z = 2) for a rule's accuracy. A specific context
# overrides a general one only when it has enough supporting examples.
_RELIABILITY = "(hits + 2 - 2 * sqrt(hits * (1 - hits / n) + 1)) / (n + 4)"


def impute_use(processes_df: DataFrame) -> ModelResult:
    """Predict `uso` for summarized processes from their substance, holder and size.

    The quality metric is accuracy on held-out processes. The baseline predicts the most frequent
    use per substance.
    """
    context_exprs = [f"{sql} AS {name}" for name, sql in _CONTEXTS.items()]
    split_df = processes_df.withColumn("subset", split_by_process(isnotnull("uso")))
    df = materialize(split_df.selectExpr(*PROCESS_KEY, "subset", "uso", *context_exprs))
    train_df = df.filter("subset = 'train'")
    global_mode, *rule_dfs = run_concurrently(
        df.sparkSession,
        train_df.groupBy("uso").count().agg(most_frequent("uso", "count")).first,
        *(partial(_fit_rules, train_df, name) for name in _CONTEXTS),
    )
    for name, rules_df in zip(_CONTEXTS, rule_dfs, strict=True):
        df = lookup_join(df, rules_df, [name], "left")

    default = lit(global_mode[0]).cast("string")
    best_rule = greatest(*(f"{name}_rule" for name in _CONTEXTS))
    scored_df = df.withColumn("predicted_uso", coalesce(best_rule["uso"], default))
    baseline = coalesce(
        expr("IF(substance.subs IS NULL, NULL, substance_rule.uso)"), default
    )
    quality_df = scored_df.filter("subset = 'test'").agg(
        lit("accuracy").alias("metric"),
        count("*").alias("n_test"),
        expr("avg(int(predicted_uso = uso)) AS model"),
        avg((baseline == col("uso")).cast("int")).alias("baseline"),
    )
    return ModelResult(
        scored_df.select(*PROCESS_KEY, "subset", "uso", "predicted_uso"), quality_df
    )


def _fit_rules(train_df: DataFrame, context: str) -> DataFrame:
    """Fit one (reliability, uso) rule for each distinct value of `context`."""
    return materialize(
        train_df.groupBy(context, "uso")
        .count()
        .groupBy(context)
        .agg(
            most_frequent("uso", "count").alias("uso"),
            F.max("count").alias("hits"),
            F.sum("count").alias("n"),
        )
        .selectExpr(
            context, f"struct({_RELIABILITY} AS reliability, uso) AS {context}_rule"
        )
    )
