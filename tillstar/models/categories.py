"""Predict categories from product text so uncategorised products can be loaded into the mart.

The model is a table of category weights per word. Training and prediction use only joins and
aggregations, so the vocabulary never has to fit on a single node. Predictions are out-of-fold:
each product is scored using only the product-category links from the other folds.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import get_first_per_key
from tillstar.operators.rows import drop_nulls
from tillstar.sources.landed import RawTables, read_raw_tables
from tillstar.sources.scratch import materialize

NUM_FOLDS = 10
# Pseudo-count added to each word's link total to down-weight rare words.
SMOOTHING = 5

# Bias token added to every product, so the category prior decides when the text is uninformative.
_ANY_PRODUCT = ""


def suggest_categories(raw_tables: RawTables) -> DataFrame:
    """Return each product's link count, suggested category and whether it matches a linked one."""
    category_ids = raw_tables["categories"].select("category_id").distinct()
    all_links = (
        raw_tables["product_categories"].select("product_id", "category_id").distinct()
    )
    category_links = materialize(
        lookup_join(all_links, category_ids, "category_id", "left_semi")
    )
    words = materialize(_tokenize_products(raw_tables["products"]))

    votes = materialize(_compute_word_votes(words, category_links))
    # The bias token would be a hot key, so broadcast its votes, which are only one row per fold.
    is_bias_token = F.col("word") == _ANY_PRODUCT
    join_keys = ["word", "fold"]
    product_votes = lookup_join(words.filter(~is_bias_token), votes, join_keys).union(
        words.filter(is_bias_token).join(
            F.broadcast(votes.filter(is_bias_token)), join_keys, "left"
        )
    )
    # Repartition by product before exploding, so the many vote rows are summed without a shuffle.
    scores = (
        product_votes.repartition("product_id")
        .select("product_id", F.inline_outer("votes"))
        .groupBy("product_id", F.col("category_id").alias("suggested_category_id"))
        .agg(F.sum("vote").alias("score"))
    )
    order_by = [F.desc_nulls_last("score"), "suggested_category_id"]
    is_hit = F.bool_or(F.col("category_id").eqNullSafe(F.col("suggested_category_id")))
    link_count = F.count("category_id")
    return (
        get_first_per_key(scores, ["product_id"], order_by)
        .join(category_links, "product_id", "left")
        .groupBy("product_id", "suggested_category_id")
        .agg(
            link_count.alias("link_count"),
            F.when(link_count > 0, is_hit).alias("is_hit"),
        )
        .select("product_id", "link_count", "suggested_category_id", "is_hit")
    )


def _tokenize_products(products: DataFrame) -> DataFrame:
    """Return each product's fold and distinct name and description words across all versions."""
    text = F.lower(F.concat_ws(" ", "name", "description"))
    words = F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    return (
        drop_nulls(products, "product_id")
        .select(
            "product_id", F.explode(F.array_append(words, _ANY_PRODUCT)).alias("word")
        )
        .distinct()
        .withColumn("fold", F.pmod(F.hash("product_id"), F.lit(NUM_FOLDS)))
    )


def _compute_word_votes(words: DataFrame, category_links: DataFrame) -> DataFrame:
    """Compute the category weights (`votes`) for each word and fold, trained on the other folds.

    A vote is the category's squared share of the word's links, so one discriminative word outweighs
    many ambiguous ones. Votes are scaled to integers so their sum does not depend on row order.
    """
    out_of_fold_counts = F.array(
        *[F.count_if(F.col("fold") != fold) for fold in range(NUM_FOLDS)]
    )
    counts = (
        lookup_join(words, category_links, "product_id")
        .groupBy("word", "category_id")
        .agg(out_of_fold_counts.alias("counts"))
        .select("word", "category_id", F.posexplode("counts").alias("fold", "links"))
        .filter("links > 0")
    )
    # Each window partition has at most one row per category.
    share = F.col("links") / (
        F.sum("links").over(Window.partitionBy("word", "fold")) + SMOOTHING
    )
    votes = counts.withColumn("vote", F.ceil(share * share * 1e9))
    vote_list = F.collect_list(F.struct("category_id", "vote")).alias("votes")
    return votes.groupBy("word", "fold").agg(vote_list)


def suggest_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every product and evaluate it against any existing category links."""
    table_names = ["products", "product_categories", "categories"]
    return suggest_categories(read_raw_tables(spark, data_dir, table_names))
