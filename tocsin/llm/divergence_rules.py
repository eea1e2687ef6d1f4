"""Quality rules that compare a document with its language.

Each document gives two histograms: its characters by class and its words by
the common words of its language. Summed over the corpus they are the
language's reference. A document whose Jensen-Shannon distance from either
reference is too large is dropped, unless it is too short to tell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.session import fresh_folder

BLANKS = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: Character classes that are counted; all other characters form one more.
CLASSES = {"upper": r"\p{Lu}", "digit": r"[0-9]", "mark": r"[.,;:!?'\"()-]", "symbol": SYMBOLS}

#: The commonest words of each language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to in a is that for it as was with be by on not he his are",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas sur ce",
}

#: Words from which on a document can be compared with its language.
LEAST_WORDS = 80
#: Largest distance kept, of characters and of words.
MOST_DISTANCE = (0.25, 0.3)

WINDOW = 5


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of five that the text holds twice or
    more. Windows are compared by 64-bit hashes, in order of hash and place."""

    def in_windows(hashes: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(places, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _let(
            ordered,
            lambda s: F.filter(
                s,
                lambda w, j: F.coalesce(w["h"] == F.get(s, j + 1)["h"], F.lit(False))
                | F.coalesce(w["h"] == F.get(s, j - 1)["h"], F.lit(False)),
            ),
        )
        steps = _let(
            F.sort_array(F.transform(repeated, lambda w: w["i"])),
            lambda at: F.transform(at, lambda i, j: F.least(F.coalesce(F.get(at, j + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    counted = _let(
        _let(F.transform(words, lambda w: F.xxhash64(w)), in_windows),
        lambda windows: F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered(windows)).otherwise(F.lit(0)),
    )
    return F.when(F.size(words) > WINDOW, counted).otherwise(F.lit(0))


def text_profile(documents: DataFrame, common_words: dict[str, str] = COMMON_WORDS) -> DataFrame:
    """Per row of ``documents(doc_id, text, lang)``: counts of words, of their
    characters, symbols, repeated lines and repeated words, and the two
    histograms. A null text has no words; without a known ``lang`` the word
    histogram is null."""
    text = F.coalesce("text", F.lit(""))
    lists = F.create_map(*[F.lit(x) for lang, words in common_words.items() for x in (lang, words)])

    def of_words(words: Column) -> Column:
        common = F.transform(F.split(F.try_element_at(lists, F.col("lang")), " "), lambda w: F.size(words) - F.size(F.array_remove(words, w)))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            common.alias("common"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = [F.regexp_count(text, F.lit(pattern)) for pattern in CLASSES.values()]
    return documents.select(
        "doc_id",
        "lang",
        _let(F.array_remove(F.split(text, BLANKS + "+"), ""), of_words).alias("words"),
        _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        F.array(*counts).alias("classes"),
    ).select(
        "doc_id",
        "lang",
        "words.n_words",
        "words.word_chars",
        F.get("classes", F.lit(3)).cast("long").alias("n_symbols"),
        "n_dup_lines",
        "words.n_repeat_words",
        _with_rest("classes", F.col("words.word_chars")).alias("char_histogram"),
        _with_rest("words.common", F.col("words.n_words")).alias("word_histogram"),
    )


def _with_rest(counts: str, total: Column) -> Column:
    """The counts and what is left of the total."""
    counted = F.aggregate(F.col(counts), F.lit(0), lambda a, b: a + b)
    return F.transform(F.concat(F.col(counts), F.array((total - counted).cast("int"))), lambda n: n.cast("double"))


def js_distance(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of equal length."""

    def shares(counts: Column) -> Column:
        return _let(
            F.aggregate(counts, F.lit(0.0), lambda x, y: x + y), lambda total: F.transform(counts, lambda n: n / total)
        )

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares(a), shares(b), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda x, y: x + y) / 2, F.lit(0.0)))


def divergence_verdicts(
    documents: DataFrame,
    common_words: dict[str, str] = COMMON_WORDS,
    least_words: int = LEAST_WORDS,
    most_distance: tuple[float, float] = MOST_DISTANCE,
) -> DataFrame:
    """The profile of every row of ``documents(doc_id, text, lang)`` with
    ``char_distance``, ``word_distance`` and ``diverges``.

    Documents under ``least_words`` words or in a language without a word list
    never diverge. One scan of the texts writes the profiles to the shared
    folder; references, at most one per word list, come from all of them.
    """
    spark = documents.sparkSession
    path = fresh_folder(spark, "text-profiles")
    text_profile(documents, common_words).write.parquet(path)
    profiles = spark.read.parquet(path)

    def summed(histogram: str, bins: int) -> Column:
        return F.array(*[F.sum(F.get(histogram, F.lit(i))) for i in range(bins)])

    bins = max(len(words.split()) for words in common_words.values()) + 1
    references = (
        profiles.filter(F.col("lang").isin(*common_words))
        .groupBy(F.col("lang").alias("reference_lang"))
        .agg(
            summed("char_histogram", len(CLASSES) + 1).alias("char_reference"),
            F.filter(summed("word_histogram", bins), lambda n: n.isNotNull()).alias("word_reference"),
        )
    )
    known = profiles.join(F.broadcast(references), F.col("lang") == F.col("reference_lang"), "left")
    judged = (F.col("n_words") >= least_words) & F.col("reference_lang").isNotNull()
    return known.withColumns(
        {
            "char_distance": F.when(judged, js_distance(F.col("char_histogram"), F.col("char_reference"))),
            "word_distance": F.when(judged, js_distance(F.col("word_histogram"), F.col("word_reference"))),
        }
    ).withColumn(
        "diverges",
        F.coalesce(
            (F.col("char_distance") > most_distance[0]) | (F.col("word_distance") > most_distance[1]), F.lit(False)
        ),
    ).drop("reference_lang", "char_reference", "word_reference", "char_histogram", "word_histogram")
