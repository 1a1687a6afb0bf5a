"""Text statistics for quality filtering, computed with built-in Spark expressions.

Typical texts are processed within their row, without a shuffle. That needs many times the text's
size in memory, so very long texts get the same counts from one row per word, which Spark can spill.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.llm.columns import let

_WORD_CHAR = r"[^\x20\x09-\x0D]"
_LINE_CHAR = r"[^\n]"
WORD = f"{_WORD_CHAR}+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


def text_counts(text: Column) -> Column:
    """Return a struct of counts over the full text, which must not be null.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by an 8-gram that occurs more
    than once. ``n_stutters`` counts words that equal the previous word.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = _additive_counts(text, words) | {
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(
        _extract_words(text),
        lambda words: let(
            _extract_nonblank_lines(text), lambda lines: build_counts(words, lines)
        ),
    )


def long_text_counts(texts: DataFrame, section_size: int) -> DataFrame:
    """Replace ``text`` with the fields of ``text_counts``. The ``row`` column must be unique.

    Each array of words or lines covers at most about ``section_size`` characters.
    """
    text = F.col("text")

    def split_sections(non_breaking_char: str) -> DataFrame:
        # Use possessive quantifiers, since a backtracking pattern recurses on non-BMP characters.
        sections = F.regexp_extract_all(
            text, F.lit(f"(?s).{{1,{section_size}}}+{non_breaking_char}*+"), 0
        )
        return texts.select("row", F.posexplode(sections).alias("section", "text"))

    tokenized = split_sections(_WORD_CHAR).withColumn("words", _extract_words(text))
    additive = _additive_counts(text, F.col("words"))
    sums = tokenized.groupBy("row").agg(
        *(F.sum(additive[name]).alias(name) for name in additive)
    )
    lines = split_sections(_LINE_CHAR).select(
        "row", F.explode(_extract_nonblank_lines(text)).alias("line")
    )
    line_counts = lines.groupBy("row").agg(
        F.count("*").alias("n_lines"),
        (F.count("*") - F.count_distinct("line")).alias("n_dup_lines"),
    )
    words = tokenized.select(
        "row", "section", F.posexplode("words").alias("at", "word")
    )
    counts = sums.join(line_counts, "row", "left").join(
        _repetition_counts(words), "row", "left"
    )
    return texts.drop("text").join(counts.fillna(0), "row")


def text_ratios() -> dict[str, Column]:
    """Return ratio expressions over the ``text_counts`` columns; a zero denominator gives 0."""
    ratios = {
        "symbols_per_word": ("n_symbols", "n_words"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "stutter_share": ("n_stutters", "n_words"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "mean_word_length": ("word_chars", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
    }
    return {
        name: F.zeroifnull(F.try_divide(*operands)) for name, operands in ratios.items()
    }


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def _extract_nonblank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _additive_counts(text: Column, words: Column) -> dict[str, Column]:
    """Return the counts that can be summed across the sections of a text."""
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
    }


def _repetition_counts(words: DataFrame) -> DataFrame:
    """Compute ``n_repeat_words`` and ``n_stutters`` per ``row`` from its exploded words.

    A text's trailing n-grams are truncated to different lengths, so they never count as repeats.
    """
    by_position = Window.partitionBy("row").orderBy("section", "at")
    next_words = [
        F.lead("word", offset).over(by_position) for offset in range(1, REPEAT_WINDOW)
    ]
    ngrams = words.select(
        "row",
        F.row_number().over(by_position).alias("place"),
        (F.col("word") == next_words[0]).alias("stutters"),
        F.concat_ws(" ", "word", *next_words).alias("window"),
    )
    is_repeated = F.count("*").over(Window.partitionBy("row", "window")) > 1
    flagged = ngrams.withColumn("start", F.when(is_repeated, F.col("place")))
    latest_start = F.max("start").over(Window.partitionBy("row").orderBy("place"))
    flagged = flagged.withColumn(
        "covered", F.col("place") < latest_start + REPEAT_WINDOW
    )
    return flagged.groupBy("row").agg(
        F.count_if("covered").alias("n_repeat_words"),
        F.count_if("stutters").alias("n_stutters"),
    )


def _count_repeated_words(words: Column) -> Column:
    ngrams = F.transform(
        F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1),
        lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)),
    )

    def count_covered(ngrams: Column) -> Column:
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            _count_covered_words(_find_repeated_window_starts(ngrams))
        )

    return F.when(F.size(words) > REPEAT_WINDOW, let(ngrams, count_covered)).otherwise(
        0
    )


def _find_repeated_window_starts(ngrams: Column) -> Column:
    """Return the ascending indices of repeated n-grams, found by comparing sorted neighbours."""
    indexed = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("words"), i.alias("at"))
    )

    def find_duplicates(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (ngram.words == prev_ngram.words) | (ngram.words == next_ngram.words)

        return F.filter(sorted_ngrams, is_duplicate)

    return F.sort_array(let(F.sort_array(indexed), find_duplicates)["at"])


def _count_covered_words(starts: Column) -> Column:
    def merge_interval(acc: Column, start: Column) -> Column:
        end = start + REPEAT_WINDOW
        total = acc.total + end - F.greatest(start, acc.end)
        return F.struct(total.alias("total"), end.alias("end"))

    return F.aggregate(
        starts, F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")), merge_interval
    ).total
