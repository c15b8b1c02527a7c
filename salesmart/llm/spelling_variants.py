"""Spelling variants: words one edit apart, and the frequent form that each rare one stands for.

Comparing all words with each other is out of the question, so words meet by
what one edit leaves intact.  The shorter word of a pair contributes two
disjoint chunks, its halves.  An inserted, deleted or replaced character lies
in one half only, so the longer word holds the other half as a gram, shifted
by one place at most.  The longer word therefore contributes the grams at the
places that a chunk can reach.  The same holds within the damaged half, where
one of two quarters survives, and both survivors together make the join key.
Long keys keep the groups small even where many words share a beginning or an
ending.  The edit distance of every pair that meets is then checked.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import materialize

#: Everything between words: all but Latin letters up to U+00FF.
_BETWEEN_WORDS = "[^A-Za-zÀ-ÿ]+"


def word_counts(docs: DataFrame, min_length: int = 7, min_uses: int = 2, text_column: str = "text") -> DataFrame:
    """Distinct words of all texts with A-Z in lower case, and how often each occurs: word, n."""
    texts = F.translate(text_column, ascii_uppercase, ascii_lowercase)
    return (
        docs.select(F.explode(F.split(texts, _BETWEEN_WORDS)).alias("word"))
        .where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_uses)
    )


def _chunk_keys(word: Column, length: Column, extra: int) -> list[Column]:
    """What is left of ``word`` if one edit hits any quarter of a word of ``length`` characters.

    ``word`` has ``extra`` characters more than that, and they lie in the quarter hit.
    """
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    return [
        F.struct(
            length.cast("int").alias("length"),
            F.lit(quarter).alias("quarter"),
            F.concat(
                F.substring(word, F.lit(1), begin.cast("int")),
                F.substring(word, (end + 1 + extra).cast("int"), (length - end).cast("int")),
            ).alias("rest"),
        )
        for quarter, (begin, end) in enumerate(zip(cuts, cuts[1:]))
    ]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words exactly one edit apart, in both directions: word, near, near_n."""
    length = F.length("word")
    same = words.select("word", "n", F.explode(F.array(*_chunk_keys(F.col("word"), length, 0))).alias("key"))
    longer = words.select("word", "n", F.explode(F.array(*_chunk_keys(F.col("word"), length - 1, 1))).alias("key"))
    grams = same.union(longer).select(F.col("word").alias("near"), F.col("n").alias("near_n"), "key")
    pairs = (
        same.join(grams, "key")
        .where((F.length("word") < F.length("near")) | (F.col("word") < F.col("near")))
        .where(F.levenshtein("word", "near", 1) == 1)
        .select("word", "n", "near", "near_n")
        .distinct()
    )
    both = F.array(
        F.struct("word", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (word, form) to the end: word, root.

    Each pass doubles the steps taken.  Every form is more frequent than its
    word, so the chains end.
    """
    chains = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = materialize(chains.join(onward, "root", "left"))
        chains = followed.select("word", F.coalesce("next", "root").alias("root"))
        if followed.where("next IS NOT NULL").isEmpty():
            return chains


def spelling_variants(docs: DataFrame, min_length: int = 7, min_uses: int = 2, ratio: int = 10) -> DataFrame:
    """Every word with the form it is a variant of: word, form, root, n, n_near, form_n.

    Words are runs of Latin letters of at least ``min_length`` characters that
    occur ``min_uses`` times.  ``n_near`` counts the words one edit away.  The
    most frequent of them, the least in code-point order on ties, is the form
    if it occurs ``ratio`` times as often; otherwise form and form_n are null.
    ``root`` is the last form reached from the word, or the word itself.  Null
    texts have no words, repeated rows count again, and only ``text`` is read.
    """
    words = materialize(word_counts(docs, min_length, min_uses))
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    often = -F.col("best.rank") >= ratio * F.col("n")
    judged = materialize(
        words.join(near, "word", "left").select(
            "word",
            F.when(often, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(often, -F.col("best.rank")).alias("form_n"),
        )
    )
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
