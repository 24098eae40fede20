"""Quality rules for texts, in SQL functions only.

Fixed rules look at length and at repeated passages. A text that passes them is
compared with its language: histograms of its character classes and of common
words against those of all texts of a language, by Jensen-Shannon distance. Text
like no language of the corpus is rejected, unless it is too short to tell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtrail.sources.tables import RunScratch

# The most frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that for it as was with be by on are this at from or "
    "der die und den von zu das mit des auf ist nicht ein eine als auch dem sich "
    "de la le et les un du une que est pour qui dans par sur au il elle "
    "el en los se del las por con no su para es lo como"
).split()
# Character classes of the histogram; what is in none of them is the last class.
CLASSES = {"capitals": "A-Z", "digits": "0-9", "stops": ".,", "signs": "!-+/:-@\\[-`{-~-", "foreign": "^\\x00-\\x7F"}
SYMBOLS = "#*$%&|<>"
BLANKS = "\\x20\\x09-\\x0D"
WINDOW = 8
LEAST_WORDS = 20
#: Largest distances (0 to 1) that still pass, and the words a text needs for each comparison.
CLASS_DISTANCE, CLASS_WORDS = 0.25, 20
WORD_DISTANCE, WORD_WORDS = 0.50, 60

#: A language with fewer different texts is no reference: its texts would be compared with themselves.
LEAST_TEXTS = 10


def let(value: Column, body) -> Column:
    """`body` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of WINDOW words found at least twice in the text."""

    def of_windows(windows: Column) -> Column:
        """Sort windows with their places; equal neighbours repeat; count the places they cover."""

        def covered(ordered: Column) -> Column:
            again = F.filter(
                ordered,
                lambda w, n: (F.get(ordered, n - 1)["hash"] == w["hash"]) | (F.get(ordered, n + 1)["hash"] == w["hash"]),
            )
            places = F.array_sort(F.transform(again, lambda w: w["place"]))
            start = F.struct(F.lit(0).alias("sum"), F.lit(-WINDOW).alias("last"))
            return F.aggregate(
                places,
                start,
                lambda done, at: F.struct(
                    (done["sum"] + F.least(F.lit(WINDOW), at - done["last"])).alias("sum"), at.alias("last")
                ),
                lambda done: done["sum"],
            )

        placed = F.transform(windows, lambda w, n: F.struct(w.alias("hash"), n.alias("place")))
        repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(repeats, let(F.sort_array(placed), covered)).otherwise(0)

    def of_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        windows = F.transform(starts, lambda n: F.xxhash64(*[F.get(hashes, n + k) for k in range(WINDOW)]))
        return F.when(F.size(hashes) > WINDOW, let(windows, of_windows)).otherwise(0)

    return let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules need, in `measures`, over whole texts; NULL counts as empty.

    word_chars: characters in words. n_symbols: characters of SYMBOLS.
    n_dup_lines: lines with a word that equal an earlier one. n_repeat_words:
    words in passages of WINDOW words that occur again in the text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    count = lambda inside: F.length(F.regexp_replace(body, F.lit(f"[^{inside}]++"), F.lit("")))
    none = F.array().cast("array<string>")
    trimmed = F.regexp_replace(body, F.lit(f"^[{BLANKS}]++|[{BLANKS}]++$"), F.lit(""))
    words = let(trimmed, lambda t: F.when(t == "", none).otherwise(F.split(t, f"[{BLANKS}]+")))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(f"[^{BLANKS}]"))
    listed = F.array(*map(F.lit, dict.fromkeys(COMMON_WORDS)))
    common = let(
        F.filter(F.transform(F.col("_words"), F.lower), lambda w: w.isin(COMMON_WORDS)),
        lambda found: F.transform(listed, lambda c: F.size(F.filter(found, lambda w: w == c))),
    )
    foreign = F.length(F.regexp_replace(body, F.lit("[\\x00-\\x7F]++"), F.lit("")))
    classes = [foreign if name == "foreign" else count(inside) for name, inside in CLASSES.items()]
    return (
        docs.withColumn("_words", words)
        .withColumn(
            "measures",
            F.struct(
                F.size("_words").cast("bigint").alias("n_words"),
                F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
                count("#*$%&|<>").cast("bigint").alias("n_symbols"),
                let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
                _repeated_words(F.col("_words")).cast("bigint").alias("n_repeat_words"),
                F.array(*classes).alias("classes"),
                common.alias("common"),
            ),
        )
        .drop("_words")
    )


def _shares(counts: Column, total: Column) -> Column:
    """Counts as shares of a total, with what is left as the last share."""
    size = F.greatest(total, F.lit(1)).cast("double")
    rest = F.greatest(total - F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, x: a + x), F.lit(0))
    return F.transform(F.concat(counts.cast("array<bigint>"), F.array(rest.cast("bigint"))), lambda x: x / size)


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares, 0 (equal) to 1 (disjoint)."""
    half = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    parts = F.zip_with(p, q, lambda x, y: half(x, y) + half(y, x))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Judge every text: its counts, `base_failed`, both distances and `kept`; other columns stay out.

    The references are the mean histograms of all texts per language that pass
    the fixed rules, for languages with at least LEAST_TEXTS different ones. A text is
    compared with every language, so its own label does not matter. Without any
    reference only the fixed rules decide.
    """
    scratch = RunScratch(docs.sparkSession)
    measured = scratch.materialize(
        measure(docs.select("doc_id", F.col(text).alias("text"), F.col(lang).alias("lang"))).select("doc_id", "lang", F.xxhash64("text").alias("_text"), "measures.*"),
        "text-measures",
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    histograms = measured.select(
        "*",
        failed.alias("base_failed"),
        _shares(F.col("classes"), F.col("word_chars")).alias("_classes"),
        _shares(F.col("common"), F.col("n_words")).alias("_common"),
    )
    sizes = {"_classes": len(CLASSES) + 1, "_common": len(dict.fromkeys(COMMON_WORDS)) + 1}
    means = [F.avg(F.col(name)[n]).alias(f"{name}{n}") for name, size in sizes.items() for n in range(size)]
    # One row per language of the corpus.
    different = F.approx_count_distinct("_text").alias("_texts")
    labelled = histograms.where(~F.col("base_failed") & F.col("lang").isNotNull())
    references = labelled.groupBy("lang").agg(different, *means).where(F.col("_texts") >= LEAST_TEXTS).collect()

    def nearest(name: str) -> Column:
        known = [F.array(*[F.lit(float(r[f"{name}{n}"])) for n in range(sizes[name])]) for r in references]
        return F.array_min(F.array(*[distance(F.col(name), k) for k in known])) if known else F.lit(0.0)

    unlike = (F.col("class_distance") > CLASS_DISTANCE) & (F.col("n_words") >= CLASS_WORDS) | (
        F.col("word_distance") > WORD_DISTANCE
    ) & (F.col("n_words") >= WORD_WORDS)
    return (
        histograms.withColumns({"class_distance": nearest("_classes"), "word_distance": nearest("_common")})
        .withColumn("kept", ~F.col("base_failed") & ~unlike)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "class_distance", "word_distance",
        )
    )
