"""Language-agnostic topic modeling of complaints in poor reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmill.functions.numbers import mean, safe_divide
from marketmill.functions.rules import arrived_late, is_poor_review
from marketmill.learning.topics import fit_topics, hash_word
from marketmill.operators.filters import filter_not_null
from marketmill.operators.grouping import summarize, top_per_key
from marketmill.operators.joins import splittable_join
from marketmill.session import checkpoint

# Complaint vocabulary thresholds: minimum document frequency in poor reviews, and minimum lift over other reviews.
MIN_REVIEWS_PER_WORD = 3
MIN_WORD_LIFT = 2

NUM_TOP_WORDS = 8


def complaint_topics(
    reviews: DataFrame, orders: DataFrame, topics: int = 5
) -> DataFrame:
    """Aggregate poor reviews that have text by topic. Reviews with no vocabulary words get a null topic.

    At most `topics` topics are fitted, with no near-duplicates.

    `late_share` is the late delivery rate among a topic's reviews with a known delivery outcome. `late_lift` is
    its ratio to the rate across all these reviews; a value well above 1 indicates a topic about late delivery.
    """
    text = F.lower(F.concat_ws(" ", "review_comment_title", "review_comment_message"))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"(\p{L}[\p{L}\p{M}]*)")))
    tokenized = checkpoint(
        filter_not_null(reviews, "review_score")
        .select("review_id", "order_id", "review_score", words.alias("words"))
        .where(F.size("words") > 0)
        .distinct()
        .withColumn("review", F.monotonically_increasing_id())
    )
    labeled = _assign_topics(
        tokenized.where(is_poor_review()),
        _build_complaint_vocabulary(tokenized),
        topics,
    )
    outcomes = summarize(orders, "order_id", was_late=F.bool_or(arrived_late()))

    late_count = F.count_if("was_late")
    outcome_count = F.count("was_late")
    global_window = Window.partitionBy()
    overall_late_share = safe_divide(
        F.sum(late_count).over(global_window), F.sum(outcome_count).over(global_window)
    )
    return summarize(
        splittable_join(labeled, outcomes, "order_id"),
        "topic",
        "top_words",
        reviews=F.count("*"),
        review_share=safe_divide(F.count("*"), F.sum(F.count("*")).over(global_window)),
        avg_review_score=mean("review_score"),
        late_reviews=late_count,
        late_share=safe_divide(late_count, outcome_count),
        late_lift=safe_divide(
            safe_divide(late_count, outcome_count), overall_late_share
        ),
    )


def _build_complaint_vocabulary(tokenized: DataFrame) -> DataFrame:
    """Return each `word` overrepresented in poor reviews. Filtering by lift avoids the need for a stop word list."""
    count_exprs = {
        "poor": F.count_if(is_poor_review()),
        "other": F.count_if(~is_poor_review()),
    }
    totals = summarize(tokenized, **count_exprs).first()
    word_counts = summarize(
        tokenized.withColumn("word", F.explode("words")), "word", **count_exprs
    )
    meets_min_lift = F.col("poor") * float(totals.other) >= F.col("other") * float(
        totals.poor * MIN_WORD_LIFT
    )
    return word_counts.where(
        meets_min_lift & (F.col("poor") >= MIN_REVIEWS_PER_WORD)
    ).select("word")


def _assign_topics(reviews: DataFrame, vocabulary: DataFrame, topics: int) -> DataFrame:
    """Add `topic` and its `top_words` to each review. Both are null for reviews with no vocabulary words."""
    tokens = splittable_join(
        reviews.select("review", F.explode("words").alias("word")),
        vocabulary,
        "word",
        "semi",
    )
    complaints = checkpoint(
        summarize(
            tokens,
            "review",
            words=F.collect_list("word"),
            terms=F.collect_set(hash_word(F.col("word"))),
        )
    )
    assignments = complaints.withColumn("topic", fit_topics(complaints, topics))

    word_counts = (
        assignments.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    top_words = top_per_key(
        word_counts, "topic", [F.desc("count"), "word"], NUM_TOP_WORDS, "position"
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("position", "word")))
    topic_names = summarize(
        top_words, "topic", top_words=F.array_join(ranked_words["word"], " ")
    )
    return reviews.join(
        assignments.select("review", "topic").join(F.broadcast(topic_names), "topic"),
        "review",
        "left",
    )
