"""Benchmark passages in training documents, found with a positional inverted index.

A passage is ``WINDOW`` consecutive words of a benchmark item; an item with fewer
words is one passage.  The search runs in four steps:

1. Count how often each benchmark word occurs in the training documents.  A
   passage with a word that never occurs can't match and is dropped.
2. Every passage is looked up by its rarest words (``RAREST``).  The index stores
   the postings of those words: word, document, position.
3. Postings are shifted by the word's offset in the item.  Where all the rarest
   words of a passage land on one place, or within ``slop`` words for proximity
   matches, the passage is a candidate.
4. Candidates are compared with the words of the document: the whole passage in its place
   for exact matches, each of its words near its place for proximity matches.

Upper and lower case A-Z are the same; words are runs of letters, digits and
characters beyond ASCII.  A null text has no words and neither matches nor is
matched; repeated rows are judged each; an empty benchmark leaves every document
clean; other columns of the input are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planetsift.llm.storage import hinted, written

WINDOW = 13
RAREST = 3
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def plain_case(text: Column) -> Column:
    """Lower case for A-Z alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def any_case(text: Column) -> Column:
    """Lower case for all letters, used for index terms: quick, and terms find at
    least what the exact comparison accepts.  Lower case of a final sigma depends
    on what follows the word, so both forms become one."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def tokens(docs: DataFrame) -> DataFrame:
    """(doc, pos, term) of every word."""
    split = docs.select(document_key().alias("doc"), words(any_case(F.col("text"))).alias("words"))
    return split.select("doc", F.posexplode("words").alias("pos", "term"))


def passages(items: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per passage that can occur: item_id, start, n (words), phrase (its
    hash) and rarest, an array of (pos, term) by rising frequency in ``docs``."""
    split = items.select("item_id", words(plain_case(F.col("text"))).alias("words")).where(F.size("words") > 0).distinct()
    terms = split.select(F.explode("words").alias("word")).select(any_case(F.col("word")).alias("term")).distinct()
    terms = hinted(written(terms, "benchmark-terms"))
    found = tokens(docs).select("term").join(terms, "term").groupBy("term").agg(F.count("*").alias("frequency"))
    n = F.least(F.size("words"), F.lit(WINDOW))
    windows = split.select("item_id", "words", n.alias("n"), F.explode(F.sequence(F.lit(0), F.size("words") - n)).alias("start"))
    windows = windows.select("item_id", "start", "n", F.slice("words", F.col("start") + 1, F.col("n")).alias("phrase"))
    each = windows.select(
        "item_id", "start", "n", F.xxhash64("phrase").alias("phrase"), F.posexplode("phrase").alias("at", "word")
    ).withColumn("term", any_case(F.col("word")))
    ranked = each.join(found, "term").groupBy("item_id", "start", "n", "phrase").agg(
        F.count("*").alias("known"),
        F.array_sort(F.collect_list(F.struct("frequency", (F.col("start") + F.col("at")).alias("pos"), "term"))).alias("by_rarity"),
    )
    rarest = F.transform(F.slice("by_rarity", 1, RAREST), lambda x: F.struct(x["pos"].alias("pos"), x["term"].alias("term")))
    return ranked.where("known = n").select("item_id", "start", "n", "phrase", rarest.alias("rarest"))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Stored postings (term, doc, pos) of ``terms``."""
    return written(tokens(docs).join(hinted(terms), "term"), "postings")


def intersect(postings: DataFrame, sought: DataFrame, slop: int = 0) -> DataFrame:
    """Passages all of whose rarest words occur at their places in a document:
    (doc, item_id, start, n, phrase, at), with ``at`` the passage's first word.
    With ``slop``, the places may differ by so many words in all."""
    anchors = sought.select("item_id", F.explode("rarest").alias("a")).select("item_id", "a.pos", "a.term").distinct()
    anchors = hinted(written(anchors.withColumnRenamed("pos", "item_pos"), "anchors"))
    shifted = postings.join(anchors, "term").select("doc", "item_id", (F.col("pos") - F.col("item_pos")).alias("shift"), "item_pos")
    if slop:
        near = Window.partitionBy("doc", "item_id").orderBy("shift").rangeBetween(0, slop)
        met = shifted.select("doc", "item_id", "shift", F.collect_set("item_pos").over(near).alias("places")).distinct()
    else:
        met = shifted.groupBy("doc", "item_id", "shift").agg(F.collect_set("item_pos").alias("places"))
    needed = sought.withColumn("needed", F.transform("rarest", lambda x: x["pos"])).drop("rarest")
    hit = met.join(hinted(needed), "item_id").where(F.size(F.array_except("needed", "places")) == 0)
    return hit.select("doc", "item_id", "start", "n", "phrase", (F.col("shift") + F.col("start")).alias("at"))


def search(docs: DataFrame, items: DataFrame, slop: int = 0) -> DataFrame:
    """Candidate passages of ``items`` in ``docs``; see ``intersect``."""
    sought = written(passages(items, docs), "passages")
    terms = sought.select(F.explode("rarest.term").alias("term")).distinct()
    return intersect(build_index(docs, written(terms, "rare-terms")), sought, slop)


def exact_hits(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """(doc, n_hit, items): words inside passages and the ids of their items, for
    the documents with any."""
    place = F.struct("at", "n", "phrase", F.col("item_id").cast("string").alias("item"))
    by_doc = written(candidates.groupBy("doc").agg(F.collect_set(place).alias("places")), "candidates")
    texts = docs.select(document_key().alias("doc"), "text").join(hinted(by_doc, 20_000), "doc").dropDuplicates(["doc"])
    read = texts.select("doc", "places", words(plain_case(F.col("text"))).alias("words"))
    same = read.select(
        "doc",
        # The outer transform splits the text once, not once per place.
        F.expr(
            "transform(array(words), w -> array_sort(filter(places,"
            " p -> p.at >= 0 AND xxhash64(slice(w, p.at + 1, p.n)) = p.phrase)))[0]"
        ).alias("places"),
    )
    covered = F.expr(
        "aggregate(places, struct(0 AS end, 0L AS total), (s, p) -> struct("
        "greatest(s.end, p.at + p.n) AS end,"
        " s.total + greatest(0, p.at + p.n - greatest(s.end, p.at)) AS total), s -> s.total)"
    )
    return same.select("doc", covered.alias("n_hit"), F.array_sort(F.array_distinct("places.item")).alias("items"))


def near_matches(docs: DataFrame, items: DataFrame, slop: int) -> DataFrame:
    """(doc, item_id, start, n, at): passages all of whose words occur in a document near
    their places, so that a word is shifted by ``slop`` places more than another at most.
    ``at`` is where the rarest words put the passage."""
    asked = items.select("item_id", words(plain_case(F.col("text"))).alias("words")).distinct()
    found = written(search(docs, items, slop), "near-candidates").join(asked, "item_id")
    found = found.withColumn("sought", F.slice("words", F.col("start") + 1, F.col("n"))).where(F.xxhash64("sought") == F.col("phrase"))
    by_doc = found.groupBy("doc").agg(F.collect_set(F.struct("item_id", "start", "n", "at", "sought")).alias("places"))
    texts = docs.select(document_key().alias("doc"), "text").join(by_doc, "doc").dropDuplicates(["doc"])

    def fits(place: Column, held: Column) -> Column:
        def from_shift(shift: Column) -> Column:
            near = lambda i: F.slice(held, shift + slop + i + 1, F.lit(slop + 1))
            return F.forall(F.sequence(F.lit(0), place["n"] - 1), lambda i: F.array_contains(near(i), F.get(place["sought"], i)))

        least = F.lit(-slop)
        return F.exists(F.sequence(F.greatest(place["at"] - slop, least), F.greatest(place["at"], least)), from_shift)

    # Empty words before the text keep all places positive; the outer transform splits the text once.
    held = F.concat(F.array_repeat(F.lit(""), slop), words(plain_case(F.col("text"))))
    kept = F.transform(F.array(held), lambda w: F.filter("places", lambda p: fits(p, w)))[0]
    return texts.select("doc", F.explode(kept).alias("place")).select("doc", "place.item_id", "place.start", "place.n", "place.at")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every document with doc (its key), doc_id, n_words, n_hit, items and
    contaminated: whether at least a twentieth of its words lie in passages."""
    hits = exact_hits(docs, search(docs, items))
    counted = docs.select("doc_id", document_key().alias("doc"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    joined = counted.join(hits, "doc", "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return joined.select(
        "doc",
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with their own columns."""
    bad = written(contamination(docs, items).where("contaminated").select("doc").distinct(), "contaminated")
    held = docs.select(document_key().alias("doc"), F.struct("*").alias("held"))
    return held.join(hinted(bad), "doc", "left_anti").select("held.*")


def benchmark_overlap(spark, data_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
