"""Predict missing product categories in the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    log,
    log1p,
    lower,
    max_by,
    regexp_extract_all,
    size,
    struct,
    transform,
    upper,
)

from shopledger.operators.skew import estimate_hot_keys, lookup
from shopledger.scratch import materialize
from shopledger.sources.shop import Shop

_HOLDOUT_MODULUS = 5


def predict_product_category(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict product categories using naive Bayes on all title and description tokens.

    Predictions cover unlabelled products and a holdout of one in five labelled products (by id).
    The holdout is excluded from training so that accuracy can be measured from the result.
    Each product gets the highest-scoring category it shares a token with, falling back to the most common one.
    """
    products = Shop(spark, source_dir, store_dir).products
    # Title tokens are more informative than description tokens, so prefix them to make separate features.
    title_tokens = transform(
        _tokenize("title"), lambda token: concat(lit("title:"), token)
    )
    tokens = array_distinct(concat(title_tokens, _tokenize("description")))
    tokenized_df = materialize(products.select("id", "category", tokens.alias("words")))
    is_train = col("category").isNotNull() & (col("id") % _HOLDOUT_MODULUS != 0)
    train_df = tokenized_df.where(is_train)
    inference_df = tokenized_df.where(~is_train)
    count_aggs = count("*").alias("products"), F.sum(size("words")).alias("all_words")
    category_stats = materialize(train_df.groupBy("category").agg(*count_aggs))
    most_common = category_stats.agg(
        max_by("category", struct("products", "category"))
    ).first()[0]
    predictions = inference_df.join(
        _predict_categories(train_df, category_stats, inference_df), "id", "left"
    )
    return predictions.select(
        "id",
        "category",
        coalesce("likeliest", lit(most_common)).alias("predicted_category"),
    )


def _predict_categories(
    train_df: DataFrame, category_stats: DataFrame, inference_df: DataFrame
) -> DataFrame:
    """Return the most likely category for each product.

    The model is a table of counts by token and category, applied with a join, so it need not fit in memory.
    With Laplace smoothing, a token unseen in a category contributes only to the normalization term.
    """
    token = explode("words").alias("word")
    token_counts = materialize(
        train_df.select("category", token).groupBy("word", "category").count()
    )
    vocabulary = token_counts.select("word").distinct()
    tokens = inference_df.select("id", token)
    hot_keys = estimate_hot_keys(tokens, "word")
    in_vocab_counts = (
        lookup(tokens, vocabulary, "word", "left_semi", hot_keys)
        .groupBy("id")
        .agg(count("*").alias("known"))
    )
    matches = lookup(tokens, token_counts, "word", "inner", hot_keys).groupBy(
        "id", "category"
    )
    candidates = materialize(
        matches.agg(F.sum(log1p("count")).alias("support")).join(in_vocab_counts, "id")
    )
    score = (
        log("products")
        + col("support")
        - col("known") * log(col("all_words") + vocabulary.count())
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    best_category = max_by("category", struct(F.round(score, 9), "category")).alias(
        "likeliest"
    )
    return (
        lookup(candidates, category_stats, "category", "inner", spread_by="id")
        .groupBy("id")
        .agg(best_category)
    )


def _tokenize(text_col: str) -> Column:
    """Split a text column into case-folded alphabetic tokens."""
    return regexp_extract_all(
        lower(upper(coalesce(text_col, lit("")))), lit(r"[\p{L}\p{M}]+"), 0
    )
