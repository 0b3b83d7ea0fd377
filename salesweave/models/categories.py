"""Predict a product's category from its description using naive Bayes on word tokens.

The model consists only of counts, so leave-one-out prediction just subtracts each product's own contribution.
A single counting pass therefore scores every product without leaking its label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    size,
    upper,
    when,
)

from salesweave.functions.parsing import clean_text
from salesweave.operators.enrich import clean_master, first_known
from salesweave.operators.joins import null_safe_join, lookup_join
from salesweave.schema import PRODUCT
from salesweave.sources.tables import read_table
from salesweave.storage import checkpoint

# Additive smoothing applied to every (word, category) count.
_SMOOTHING = 0.2


def _tokenize_descriptions(product_master: DataFrame) -> DataFrame:
    """Return the known category and distinct case-folded tokens of each product that has a description.

    Every product also gets an empty token, so the category priors still apply when all of its words are unseen.
    """
    cleaned_master = clean_master(product_master, PRODUCT).withColumn(
        "description", clean_text("description")
    )
    products = cleaned_master.groupBy("upc").agg(
        first_known("description"), first_known("category")
    )
    tokens = regexp_extract_all(
        upper(lower("description")), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return products.dropna(subset=["upc", "description"]).select(
        "upc",
        col("category").alias("known_category"),
        array_union(tokens, lit([""])).alias("words"),
    )


def predict_categories(product_master: DataFrame) -> DataFrame:
    """Return the leave-one-out predicted category and its probability for each product that has a description."""
    products = checkpoint(_tokenize_descriptions(product_master))
    words = products.select(
        "upc",
        "known_category",
        size("words").alias("length"),
        explode("words").alias("word"),
    )
    vocabulary_size = words.agg(count_distinct("word")).first()[0]
    labelled = words.dropna(subset=["known_category"]).withColumnRenamed(
        "known_category", "category"
    )
    word_counts = labelled.groupBy("word", "category").agg(count("*").alias("uses"))
    category_counts = labelled.groupBy("category").agg(
        count_if(col("word") == "").alias("members"), count("*").alias("all_uses")
    )

    own_count = "int(category <=> known_category)"
    evidence = lookup_join(words, word_counts, ["word"], "inner").groupBy(
        "upc", "known_category", "length", "category"
    )
    evidence = evidence.agg(
        expr(f"sum(log1p((uses - {own_count}) / {_SMOOTHING}D)) AS evidence")
    )
    unseen_log_prob = (
        f"-ln((all_uses - {own_count} * length) / {_SMOOTHING}D + {vocabulary_size})"
    )
    # Round scores to nine decimals so that ties do not depend on floating-point summation order.
    scores = lookup_join(evidence, category_counts, ["category"], "inner").filter(
        f"members > {own_count}"
    )
    scores = scores.selectExpr(
        "upc",
        "category",
        f"round(ln(members - {own_count}) + evidence + length * {unseen_log_prob}, 9) AS score",
    )
    odds = scores.withColumn(
        "odds", exp(col("score") - F.max("score").over(Window.partitionBy("upc")))
    )
    predictions = odds.groupBy("upc").agg(
        F.min(when(col("odds") == 1, col("category"))).alias("predicted_category"),
        F.round(1 / F.sum("odds"), 9).alias("confidence"),
    )
    return null_safe_join(products.drop("words"), predictions, ["upc"], "left")


def infer_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for filling missing values in the product master and reviewing suspect entries."""
    return predict_categories(read_table(spark, data_dir, "product_master"))
