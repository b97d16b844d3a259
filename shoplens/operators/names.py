"""Names in questions, resolved to the rows that carry them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Joined names of this many characters may differ by one character.
FUZZY_LENGTH = 6


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))


def typed_forms(name: Column) -> Column:
    """``name`` and what is left of it without any one character.

    Two texts that differ by one inserted, deleted or replaced character have such a form in common.
    """
    without = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), F.when(F.length(name) >= FUZZY_LENGTH - 1, without).otherwise(F.array().cast("array<string>"))))


def name_index(**tables: DataFrame) -> DataFrame:
    """(``kind``, ``entity_id``, ``name``) of the rows of all ``tables`` (id, name), with cleaned names."""
    rows = [df.select(F.lit(kind).alias("kind"), F.col("id").alias("entity_id"), F.array_join(words(F.col("name")), " ").alias("name"))
            for kind, df in tables.items()]
    return reduce(DataFrame.union, rows).where("name != ''")


def resolve_names(questions: DataFrame, names: DataFrame) -> DataFrame:
    """The rows of ``names`` that each of ``questions`` (``id``, ``content``) names, each once.

    Consecutive words of a question name a row if they equal its name or, from six characters on, differ by
    one character. Runs of words and names are joined on their common forms, so no question is compared
    with every name. A run gives way to a longer one of the same kind around it, and a misspelt
    name to another that the same words spell exactly. Rows that share a name are all returned.
    """
    known = names.select("kind", "name").distinct()
    # One word more than the longest name has: a stray space may have cut a word in two.
    most_words, most_characters = names.agg(F.max(F.size(F.split("name", " "))), F.max(F.length("name"))).first()
    longest = (most_words or 0) + 1
    asked = questions.select(F.col("id").alias("question_id"), words(F.col("content")).alias("words")).where("size(words) > 0")
    starts = asked.select("question_id", "words", F.explode(F.sequence(F.lit(1), F.size("words"))).alias("start"))
    most = F.least(F.lit(longest), F.size("words") - F.col("start") + 1)
    runs = starts.select("*", F.explode(F.sequence(F.lit(1), most)).alias("n"))
    runs = runs.select("question_id", "start", "n", F.array_join(F.slice("words", F.col("start"), F.col("n")), " ").alias("run"))

    # Questions repeat words, so each different run is looked up once.
    runs = runs.where(F.length("run") <= (most_characters or 0) + 1)
    looked_up = runs.select("run").distinct().select("run", F.explode(typed_forms(F.col("run"))).alias("form"))
    forms = known.select("kind", "name", F.explode(typed_forms(F.col("name"))).alias("form"))
    fits = (F.col("run") == F.col("name")) | ((F.length("name") >= FUZZY_LENGTH) & (F.levenshtein("run", "name") <= 1))
    found = looked_up.join(forms, "form").where(fits).select("run", "kind", "name").distinct()
    matches = runs.join(found, "run").withColumn("typo", F.col("run") != F.col("name"))

    # As many matches as a question has words, times the names that one run can stand for.
    match = F.struct("start", (F.col("start") + F.col("n")).alias("stop"), "typo", "name")
    grouped = matches.groupBy("question_id", "kind").agg(F.collect_set(match).alias("all"))

    def beaten(one: Column) -> Column:
        def beats(other: Column) -> Column:
            around = (other["start"] <= one["start"]) & (other["stop"] >= one["stop"])
            longer = other["stop"] - other["start"] > one["stop"] - one["start"]
            return around & (longer | (one["typo"] & ~other["typo"]))

        return F.exists("all", beats)

    kept = grouped.select("question_id", "kind", F.explode(F.array_distinct(F.transform(F.filter("all", lambda x: ~beaten(x)), lambda x: x["name"]))).alias("name"))
    return kept.join(names, ["kind", "name"]).select("question_id", "kind", "entity_id").distinct()
