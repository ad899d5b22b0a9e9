"""Quality rules: text counts and the divergence of a document from its language.

Everything here is a DataFrame expression.  Each text is read once into a few
counts; the references of the languages are sums of those counts over the whole
table, and a document's verdict compares its own shares with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.llm.batches import bound, prepare, read_table, stored

#: Frequent function words of English, French, German and Spanish, counted where they stand between blanks.
COMMON_WORDS = ["the", "of", "and", "to", "de", "la", "les", "et", "der", "die", "und", "das", "que", "el", "en"]
#: Characters counted apart: capitals, digits, symbols and other punctuation.  Small letters and blanks are the rest.
CHARACTER_CLASSES = [r"\p{Lu}", r"\p{Nd}", r"[#*$%&|<>]", r"[\p{P}&&[^#*$%&|<>]]"]
WINDOW = 5


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of five that occurs at least twice in the text."""

    def covered(starts: Column) -> Column:
        following = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.element_at(starts, -1) + WINDOW))
        return F.when(F.size(starts) == 0, 0).otherwise(F.aggregate(F.zip_with(starts, following, lambda a, b: F.least(b - a, F.lit(WINDOW))),
                           F.lit(0), lambda total, n: total + n))

    def starts_of_repeats(windows: Column) -> Column:
        # The place of each window replaces the lowest part of its hash, so that plain numbers can be sorted.
        n = F.size(windows)
        keyed = F.transform(windows, lambda h, i: F.shiftright(h, 1) - F.pmod(F.shiftright(h, 1), n) + i)

        def equal_neighbours(keys: Column) -> Column:
            place = lambda key: F.pmod(key, n).cast("int")
            return F.filter(F.zip_with(F.slice(keys, 1, n - 1), F.slice(keys, 2, n), lambda a, b: F.when(
                a - F.pmod(a, n) == b - F.pmod(b, n), F.array(place(a), place(b)))), lambda pair: pair.isNotNull())

        return F.sort_array(F.array_distinct(F.flatten(bound(F.sort_array(keyed), equal_neighbours))))

    def count(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            bound(starts_of_repeats(windows), covered))

    def runs(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    windows = bound(F.transform(words, lambda w: F.xxhash64(w)), runs)
    return F.when(F.size(words) < WINDOW, 0).otherwise(bound(windows, count))


def text_counts(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> DataFrame:
    """Counts of each text, stored once: the base figures, its character classes and its common words."""
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{lang}`"), F.lit("")).alias("lang"),
                         F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    value = F.col("text")
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def figures(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        repeated_words(words).cast("long").alias("n_repeat_words"))

    frequent = F.filter(F.split(F.lower(value), " "), lambda w: w.isin(COMMON_WORDS))
    common = bound(frequent, lambda f: F.transform(F.array(*[F.lit(w) for w in COMMON_WORDS]), lambda c: F.size(
        F.filter(f, lambda w: w == c)).cast("double")))
    classes = F.array(*[F.regexp_count(value, F.lit(c)).cast("double") for c in CHARACTER_CLASSES])
    counted = source.select("doc_id", "lang", F.length("text").alias("n_chars"),
                             F.length(F.regexp_replace(value, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
                             bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                             classes.alias("classes"), common.alias("common"), bound(words_of(value), figures).alias("f"))
    return (stored(counted, "text-counts")
            .select("doc_id", "lang", "f.n_words", "word_chars", F.col("classes")[2].cast("long").alias("n_symbols"),
                    "n_dup_lines", "f.n_repeat_words",
                    _with_rest(F.col("classes"), F.col("n_chars")).alias("characters"),
                    _with_rest(F.col("common"), F.col("f.n_words")).alias("words")))


def _with_rest(counts: Column, total: Column) -> Column:
    return F.concat(counts, F.array(total - F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)))


def _shares(counts: Column) -> Column:
    return bound(F.aggregate(counts, F.lit(0.0), lambda a, b: a + b),
                 lambda total: F.transform(counts, lambda c: F.try_divide(c, total)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares: 0 for equal ones, 1 for disjoint ones."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(
        F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2), F.lit(0.0), lambda x, y: x + y)))


def quality_verdicts(docs: DataFrame, min_words: int = 50, min_reference_words: int = 2000,
                     max_character_distance: float = 0.25, max_word_distance: float = 0.8, min_common_share: float = 0.05,
                     text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> DataFrame:
    """A row per document: its counts, distances from its language and whether it is kept.

    A document fails the base rule with under 10 words, or where over a fifth of
    its words lie in repeated runs of five.  The others are kept unless their
    character classes or common words diverge from those of all documents in
    their language that pass the base rule.  ``max_word_distance`` is a share of the
    distance that a text without any common word has from its language: as most
    words are not common ones, that distance is far below 1 and differs by language.
    Texts under ``min_words`` words, and languages with under ``min_reference_words``,
    are too short to judge and pass.  Where common words make less than
    ``min_common_share`` of a language, good texts lack them too, and only the
    character classes count.
    Null texts count as empty, documents without a language form one of their
    own, and repeated rows are judged alike.
    """
    prepare(docs.sparkSession)
    counts = text_counts(docs, text, lang, doc_id).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    sums = lambda name, n: F.array(*[F.sum(F.col(name)[i]) for i in range(n)]).alias(f"all_{name}")
    languages = counts.where(~F.col("base_failed")).groupBy("lang").agg(
        F.sum("n_words").alias("reference_words"),
        sums("characters", len(CHARACTER_CLASSES) + 1), sums("words", len(COMMON_WORDS) + 1))
    distance = lambda name: F.coalesce(
        jensen_shannon(_shares(F.col(name)), _shares(F.col(f"all_{name}"))), F.lit(0.0))
    without_common = F.array(*[F.lit(0.0)] * len(COMMON_WORDS), F.lit(1.0))
    languages = languages.withColumns({
        "common_share": 1 - F.element_at(_shares(F.col("all_words")), -1),
        "farthest": jensen_shannon(without_common, _shares(F.col("all_words")))})
    judged = counts.join(languages, "lang", "left").withColumns(
        {"character_distance": distance("characters"), "word_distance": distance("words")})
    long_enough = (F.col("n_words") >= min_words) & (F.coalesce("reference_words", F.lit(0)) >= min_reference_words)
    lacks_common = (F.coalesce("common_share", F.lit(0.0)) >= min_common_share) & (
        F.col("word_distance") > max_word_distance * F.col("farthest"))
    diverges = (F.col("character_distance") > max_character_distance) | lacks_common
    return judged.withColumn("kept", ~F.col("base_failed") & ~(long_enough & diverges)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))
