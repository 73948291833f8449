"""Models learned from a community's posts: which answers get accepted, and which tags a question needs.

Both learn from four fifths of the posts and mark the others as held out, by a
checksum of the id, so that reruns agree and accuracy can be measured on posts
that the model has not seen.
"""

from __future__ import annotations

from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dumpforge.functions.text import signed_integer_value, tag_list, valid_or_null
from dumpforge.plans.post_table import post_table
from dumpforge.schemas import ANSWER_TYPE
from dumpforge.session import stored
from dumpforge.sources import tables

S = "SourceId"
FOLDS = 5
AMOUNTS = ("Upvotes", "Downvotes", "Comments", "Badges", "Reputation", "answers")
#: A word speaks for a tag if this many tagged questions have both, and it is this many times as frequent with the tag as without.
FEWEST_TOGETHER = 3
LEAST_LIFT = 2.0
#: How many questions' worth of the overall tag frequencies a site's own frequencies start from.
PRIOR_QUESTIONS = 20.0


def held_out(*ids: str) -> Column:
    return F.crc32(F.concat_ws("/", *ids).cast("binary")) % FOLDS == 0


# -- accepted answers ---------------------------------------------------------

def answer_features(posts: DataFrame) -> DataFrame:
    """One row per answer of a post table: what its votes, its author and its rivals look like, and whether it is accepted.

    Rows that repeat an answer count once, with the highest values.  Missing
    counts are 0.  An answer without a parent has no rivals.
    """
    amounts = [F.greatest(F.max(F.coalesce(c, F.lit(0))), F.lit(0)).alias(n) for n, c in (
        *((n, F.col(n)) for n in AMOUNTS[:4]), ("Reputation", signed_integer_value("Reputation")))]
    answers = posts.where((F.col("PostTypeId") == ANSWER_TYPE) & F.col("PostId").isNotNull()).groupBy(S, "PostId").agg(
        F.min("ParentId").alias("ParentId"), F.min(valid_or_null("CreationDate")).alias("written"),
        F.coalesce(F.max("Acceptance"), F.lit(0)).alias("accepts"), *amounts).withColumn("net", F.col("Upvotes") - F.col("Downvotes"))
    rivals = answers.groupBy(S, "ParentId").agg(
        F.count(F.lit(1)).alias("answers"), F.max("net").alias("best"), F.min("written").alias("first"))
    both = answers.join(rivals, [S, "ParentId"], "left")
    return both.select(
        S, "PostId", "ParentId", held_out(S, "PostId").alias("held_out"), (F.col("accepts") > 0).alias("accepted"),
        *[F.log1p(F.coalesce(F.col(a), F.lit(1)).cast("double")).alias(a) for a in AMOUNTS],
        F.coalesce(F.col("net") == F.col("best"), F.lit(True)).cast("double").alias("is_best"),
        F.coalesce(F.col("written") == F.col("first"), F.lit(False)).cast("double").alias("is_first"))


def acceptance_chances(spark: SparkSession, posts: DataFrame) -> DataFrame:
    """Every answer of a post table with its predicted chance (0 to 1) of an accept vote.

    Without any answer to learn from, chances are NULL.
    """
    answers = stored(spark, answer_features(posts), "answer-features")
    results = [S, "PostId", "ParentId", "held_out", "accepted"]
    learned = answers.where(~F.col("held_out")).withColumn("label", F.col("accepted").cast("double"))
    if learned.isEmpty():
        return answers.select(*results, F.lit(None).cast("double").alias("chance"))
    vectors = VectorAssembler(inputCols=[*AMOUNTS, "is_best", "is_first"], outputCol="features")
    model = LogisticRegression(regParam=1e-4).fit(vectors.transform(learned))
    return model.transform(vectors.transform(answers)).select(*results, vector_to_array("probability")[1].alias("chance"))


def acceptance_model(spark: SparkSession, folder: str) -> DataFrame:
    """Which answers are likely to be accepted: learned from the post table, given for every answer."""
    return acceptance_chances(spark, post_table(spark, folder))


# -- tags -----------------------------------------------------------------------

def _questions(questions: DataFrame) -> DataFrame:
    """Each question with its different tags and the different words of its title and body, without markup."""
    text = F.concat_ws(" ", "Title", F.regexp_replace("Body", "<[^>]*>", " "))
    words = F.array_remove(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), "")
    return questions.select(S, "question_id", held_out(S, "question_id").alias("held_out"), words.alias("words"),
                            F.coalesce(F.array_distinct(tag_list("Tags")), F.array().cast("array<string>")).alias("tags"))


def word_evidence(tagged: DataFrame) -> DataFrame:
    """(word, tag, weight, share): how strongly a word speaks for a tag, and the tag's share of all questions.

    The weight is the logarithm of how much more frequent the word is with the
    tag than without.  Words that are about as frequent everywhere drop out,
    which also keeps the most common words from meeting every tag later on.
    """
    total = tagged.count()
    words = tagged.select(F.explode("words").alias("word"), "tags")
    per_word = words.groupBy("word").agg(F.count(F.lit(1)).alias("n_word"))
    per_tag = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n_tag"))
    together = words.select("word", F.explode("tags").alias("tag")).groupBy("word", "tag").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= FEWEST_TOGETHER)
    with_tag = (F.col("n") + 0.5) / (F.col("n_tag") + 1)
    without = (F.col("n_word") - F.col("n") + 0.5) / (total - F.col("n_tag") + 1)
    return together.join(per_word, "word").join(per_tag, "tag").select(
        "word", "tag", F.log(with_tag / without).alias("weight"), (F.col("n_tag") / total).alias("share")) \
        .where(F.col("weight") >= log(LEAST_LIFT))


def suggested_tags(spark: SparkSession, questions: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` likeliest tags of every question: rank, tag, score, and whether the question carries it.

    ``questions`` has SourceId, question_id, Title, Body and Tags.  It learns
    from the tagged questions that are not held out.  The score adds the evidence of the
    words to the logarithm of the tag's frequency on the site; equal scores go
    by name.  A question whose words speak for no tag has no row.
    """
    prepared = stored(spark, _questions(questions), "question-words")
    tagged = prepared.where(~F.col("held_out") & (F.size("tags") > 0))
    evidence = stored(spark, word_evidence(tagged), "tag-evidence")
    site_sizes = tagged.groupBy(S).agg(F.count(F.lit(1)).alias("site_questions"))
    site_tags = tagged.select(S, F.explode("tags").alias("tag")).groupBy(S, "tag").agg(F.count(F.lit(1)).alias("site_tagged"))
    scores = prepared.select(S, "question_id", F.explode("words").alias("word")).join(evidence, "word") \
        .groupBy(S, "question_id", "tag").agg(F.sum("weight").alias("weight"), F.max("share").alias("share"))
    on_site = (F.coalesce("site_tagged", F.lit(0)) + PRIOR_QUESTIONS * F.col("share")) \
        / (F.coalesce("site_questions", F.lit(0)) + PRIOR_QUESTIONS)
    # Sums of many logarithms depend on their order in the last digits.
    score = F.round(F.col("weight") + F.log(on_site), 9).alias("score")
    likeliest = Window.partitionBy(S, "question_id").orderBy(F.col("score").desc(), "tag")
    ranked = scores.join(site_tags, [S, "tag"], "left").join(site_sizes, S, "left").select(S, "question_id", "tag", score) \
        .withColumn("rank", F.row_number().over(likeliest)).where(F.col("rank") <= k)
    return ranked.join(prepared.select(S, "question_id", "held_out", "tags"), [S, "question_id"]).select(
        S, "question_id", "held_out", "rank", "tag", "score", F.array_contains("tags", F.col("tag")).alias("carried"))


def tag_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Tags that fit the words of each question, learned from the tagged ones."""
    return suggested_tags(spark, tables.read_table(spark, folder, "tagged_questions"))
