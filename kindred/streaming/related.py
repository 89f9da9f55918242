"""Related posts for newly fetched articles, from a corpus whose weights stay as fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kindred.operators import similarity as sim
from kindred.operators import tfidf as tf_ops
from kindred.operators.recommend import nest_recommendations
from kindred.plans.recommend import Lexicon, Weights
from kindred.session import stored
from kindred.streaming.jobs import one_state_part_per_core, successful_posts


def recommend_articles(articles: DataFrame, corpus: DataFrame, fitted: Weights, lexicon: Lexicon,
                       k: int = sim.TOP_K, min_score: float = sim.MIN_SCORE) -> DataFrame:
    """(fetch_id, url, title, recommendations) of articles (fetch_id, url, title, body) against the corpus.

    Terms that the corpus vocabulary lacks don't count.  The corpus post with
    an article's own url is no neighbour of it, and neither are other articles.
    """
    posts = articles.withColumnRenamed("fetch_id", "post_id")
    counts = tf_ops.term_counts(posts, lexicon.stop_words, lexicon.nouns, lexicon.exceptions, text_col="body")
    vectors = stored(sim.post_vectors(tf_ops.tfidf(counts, fitted.vocab)), "article-vectors")
    # A corpus has each url once, so one more than k leaves k others.
    pairs = sim.pair_scores(fitted.vectors, vectors, min_score, k + 1, include_self=True, folder=fitted.folder)
    itself = posts.select("post_id", "url").join(corpus.select(F.col("post_id").alias("id"), "url"), "url").drop("url")
    best = sim.top_k_from_pairs(pairs.join(itself, ["post_id", "id"], "left_anti"), k, min_score)
    nested = nest_recommendations(best, posts, corpus)
    return (posts.select("post_id", "url").join(nested, "post_id")
            .select(F.col("post_id").alias("fetch_id"), "url", "title", "recommendations"))


def start_recommend_posts(log_stream: DataFrame, corpus: DataFrame, fitted: Weights, lexicon: Lexicon, out: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Successful fetches -> ``out/recommendations``, one row for each fetch_id, in a folder for each micro-batch.

    A batch that is replayed after a failure replaces its own folder, so no fetch is lost or repeated.
    """
    spark = corpus.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out}/articles/batch_id={batch_id}"
        batch.select("fetch_id", "url", "title", "body").write.mode("overwrite").parquet(path)
        # Read by the corpus session, which plans adaptively; a stream's own session doesn't.
        recommend_articles(spark.read.parquet(path), corpus, fitted, lexicon) \
            .write.mode("overwrite").parquet(f"{out}/recommendations/batch_id={batch_id}")

    with one_state_part_per_core(spark):
        return (successful_posts(log_stream).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "1 minute"})).foreachBatch(write).start())
