"""Text jobs over talk descriptions: word counts, near-duplicates, ranked search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talkshelf.functions import description_words, word_shingles
from talkshelf.operators.minhash import similar_pairs


def description_word_counts(talk_details: DataFrame) -> DataFrame:
    """Per word (runs of letters and digits, lower-cased): occurrences and distinct ids."""
    words = talk_details.filter(F.col("description").isNotNull()).select(
        "id", F.explode(description_words("description")).alias("word")
    )
    return words.groupBy("word").agg(F.count("*").alias("occurrences"), F.count_distinct("id").alias("ids"))


def near_duplicate_descriptions(talk_details: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of ids whose 3-word shingle sets have Jaccard similarity >= ``threshold``.

    Shingles of all description rows of one id are united. Candidates come
    from MinHash banding; each reported similarity is exact.
    """
    sets = (
        talk_details.filter(F.col("description").isNotNull() & F.col("id").isNotNull())
        .select("id", F.explode(word_shingles("description", 3)).alias("sh"))
        .groupBy("id")
        .agg(F.array_sort(F.collect_set("sh")).alias("shingles"))
    )
    return similar_pairs(sets, "id", "shingles", threshold)


def ranked_keyword_search(
    talk_list: DataFrame,
    talk_details: DataFrame,
    query: str,
    limit: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Talks ranked by BM25 relevance of title plus description to a free-text query.

    A talk's text is its title and all its description rows. Words are runs
    of letters and digits, lower-cased. Returns slug, title, score and rank
    for the ``limit`` best talks (ties by slug).
    """
    terms = sorted(set(w.lower() for w in _words(query)))
    if not terms or limit < 1:
        raise ValueError("query needs at least one word and limit must be positive")

    def counted(rows: DataFrame, text: str) -> DataFrame:
        """``rows`` with the number of words of a text, and of each term in it, in place of the text."""
        with_words = rows.withColumn("__w", description_words(F.coalesce(text, F.lit(""))))
        found = [F.size("__w") - F.size(F.array_remove("__w", t)) for t in terms]
        return with_words.withColumn("__n", F.array(F.size("__w"), *found)).drop("__w")

    # Words are counted where the texts are read, so that only numbers are shuffled.
    described = counted(talk_details.select("id", "description"), "description").select("id", F.col("__n").alias("__d"))
    sums = [F.coalesce(F.sum(F.col("__d")[i]), F.lit(0)) for i in range(len(terms) + 1)]
    docs = (
        talk_list.filter(F.col("slug").isNotNull()).join(described, "id", "left")
        .groupBy("slug").agg(F.max("title").alias("title"), F.array(*sums).alias("__d"))
    )
    docs = counted(docs, "title").withColumn("__n", F.zip_with("__n", "__d", lambda a, b: a + b))
    n_docs, avg_len = docs.agg(F.count("*"), F.avg(F.col("__n")[0])).first()
    if not n_docs:
        return docs.sparkSession.createDataFrame([], "rank int, slug string, title string, score double")
    per_term = F.array(*[F.struct(F.lit(t).alias("term"), F.col("__n")[i].alias("__tf")) for i, t in enumerate(terms, 1)])
    tf = docs.select("slug", "title", F.col("__n")[0].alias("__len"), F.inline(per_term)).filter("__tf > 0")
    df_ = tf.groupBy("term").agg(F.count("*").alias("__df"))
    scored = (
        tf.join(df_, "term")
        .withColumn("__n", F.lit(n_docs))
        .withColumn("__avg", F.lit(avg_len))
        .withColumn("__idf", F.log(1 + (F.col("__n") - F.col("__df") + 0.5) / (F.col("__df") + 0.5)))
        .withColumn(
            "__part",
            F.col("__idf")
            * F.col("__tf")
            * (k1 + 1)
            / (F.col("__tf") + k1 * (1 - b + b * F.col("__len") / F.col("__avg"))),
        )
        .groupBy("slug", "title")
        .agg(F.sum("__part").alias("score"))
    )
    top = scored.orderBy(F.col("score").desc(), F.col("slug")).limit(limit)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("slug")))
    ).select("rank", "slug", "title", "score")


def _words(text: str) -> list[str]:
    import regex

    return regex.findall(r"[\p{L}\p{Nd}]+", text.lower())

