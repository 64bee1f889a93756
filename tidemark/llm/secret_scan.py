"""Scan of texts for secrets, with a random forest against false positives.

Any long unbroken word could be a key or a token. Known formats of keys, and the name
that a value is assigned to, settle some of these. From them a forest learns to judge
the others, by what was not looked at for that: the length, the changes between
letters and digits, how much common words cover, the path of the document and the
words around the name. All steps are DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

SPACE = r"[ \t\n\x0B\f\r]+"
#: A long run, with padding and up to four further parts after dots, as signed and encrypted
#: tokens have. A name before "=" is not part of the value.
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}(?:\.[A-Za-z0-9_-]{6,}){0,4}(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
#: Characters looked at before a candidate.
CONTEXT = 100
SECRET_WORDS = r"(?i)(secret|token|passw|pwd|api|key(?!word|board)|auth(?!ors?(?![a-z]))|bearer|credential|private)"
#: Whole words; those of an address such as example.com don't count.
HARMLESS_WORDS = (r"(?i)(?<![a-z0-9.@])(examples?|samples?|dummy|placeholder|tests?|fake|your)"
                  r"(?![a-z0-9@]|\.[a-z0-9])")
#: The name that a value is assigned to, at the end of the text before it.
NAME = r"""([A-Za-z][A-Za-z0-9_.-]*)["'\]]*\s*[=:]{1,2}>?\s*["'`(]*(?:[Bb]earer\s+)?$"""
#: Keys and tokens told by their own format.
KEY_FORMATS = (r"(?:^|/)(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[opsru]_[A-Za-z0-9]{36}|github_pat_[A-Za-z0-9_]{40,}"
               r"|glpat-[A-Za-z0-9_-]{20,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}"
               r"|[rs]k_(?:live|test)_[A-Za-z0-9]{16,}|eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+(?:\.[A-Za-z0-9_-]+)?)$")
#: What plain numbers, dates and words with a number at the end don't have.
SCRAMBLED = r"[0-9][A-Za-z]|[0-9]{5}"
#: Identifiers and checksums, by their format or by the word before them.
IDENTIFIER_FORMATS = r"^(?:[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|sha[0-9]{3}-.*)$"
CHECKSUM_BEFORE = r"(?i)(?<![a-z])(commit|revision|sha-?[0-9]*|md5|digest|checksum|hash|etag|integrity)[^A-Za-z0-9]*$"
#: All findings of one label weigh as much as this many at most, so that a frequent label
#: doesn't outweigh the other.
LABEL_WEIGHT = 10_000
#: Words of the dictionary, the most frequent ones near all candidates.
DICTIONARY_WORDS = 300
FEATURES = ["length", "changes", "distinct", "upper", "covered", "path_harmless", "near_secret", "near_harmless"]
REPLACEMENT = "<secret>"


def find_candidates(docs: DataFrame) -> DataFrame:
    """Long runs with a digit: doc_id, row_key, word_no (from 1), candidate, path and ``before``,
    the end of the text before it: of the run before it in the same word, or of the three words
    before. A word can have several. A null text has none."""
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"),
                        F.coalesce("source", F.lit("")).alias("path"), F.split("text", SPACE).alias("words"))
    places = F.filter(F.sequence(F.lit(1), F.size("words")),
                      lambda i: (F.length(F.get("words", i - 1)) >= 16) & F.get("words", i - 1).rlike(CANDIDATE))
    found = F.transform(places, lambda i: F.struct(
        i.alias("word_no"), F.get("words", i - 1).alias("word"),
        F.array_join(F.slice("words", F.greatest(i - 3, F.lit(1)), F.least(i - 1, F.lit(3))), " ").alias("last")))
    words = (texts.where(F.size("words") > 0).select("doc_id", "row_key", "path", F.explode(found).alias("found"))
             .select("doc_id", "row_key", "path", "found.*"))
    runs = words.select("doc_id", "row_key", "path", "word_no", F.right("last", F.lit(CONTEXT)).alias("last"),
                        F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0)).alias("run"),
                        F.split("word", CANDIDATE, -1).alias("between"))
    runs = runs.withColumn("previous", F.concat(F.array(F.lit(None).cast("string")), "run"))
    before = F.concat(F.coalesce("run.previous", F.concat("last", F.lit(" "))), "run.between")
    return (runs.select("doc_id", "row_key", "path", "word_no", "last",
                        F.explode(F.arrays_zip("run", "between", "previous")).alias("run"))
            .select("doc_id", "row_key", "path", "word_no", F.col("run.run").alias("candidate"),
                    F.right(before, F.lit(CONTEXT)).alias("before"))
            .where(F.col("candidate").rlike("[0-9]")))


def describe(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the features of each candidate. The name that it is assigned to is none of them."""
    text, size = F.col("candidate"), F.length("candidate")

    def share(left_over: Column) -> Column:
        return 1 - F.length(left_over) / size

    common = "|".join(dictionary) or "(?!)"
    near = F.regexp_replace("before", NAME, "")
    flags = {"path_harmless": F.col("path").rlike(HARMLESS_WORDS), "near_secret": near.rlike(SECRET_WORDS),
             "near_harmless": near.rlike(HARMLESS_WORDS)}
    return candidates.withColumns({
        "length": size.cast("double"),
        "changes": F.length(F.regexp_replace(F.regexp_replace(text, r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])", " "),
                                             r"[^ ]", "")) / size,
        "distinct": F.size(F.array_distinct(F.split(text, ""))) / size,
        "upper": share(F.regexp_replace(text, "[A-Z]", "")),
        "covered": share(F.regexp_replace(F.lower(text), common, "")),
        **{name: flag.cast("double") for name, flag in flags.items()}})


def judge_by_evidence(candidates: DataFrame) -> DataFrame:
    """Add ``label``: 1 for known formats of keys, and for values assigned to a secret's name
    unless they look like plain words or numbers; 0 for these, identifiers and checksums under
    no such name; null for all others."""
    text = F.col("candidate")
    named = F.regexp_extract("before", NAME, 1).rlike(SECRET_WORDS)
    plain = ~(text.rlike("[A-Za-z]") & text.rlike(SCRAMBLED))
    harmless = plain | text.rlike(IDENTIFIER_FORMATS) | F.col("before").rlike(CHECKSUM_BEFORE)
    return candidates.withColumn("label", F.when(text.rlike(KEY_FORMATS) | (named & ~plain), 1.0)
                                 .when(~named & harmless, 0.0))


def fit_forest(labelled: DataFrame) -> RandomForestClassificationModel | None:
    """Fit on all rows; None unless both labels occur."""
    counts = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    weights = {label: min(1.0, LABEL_WEIGHT / n) for label, n in counts.items()}
    weighted = labelled.withColumn("weight", F.when(F.col("label") == 1, weights[1.0]).otherwise(weights[0.0]))
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=7, featureSubsetStrategy="onethird", weightCol="weight")
    return forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(weighted)
                      .select("features", "label", "weight"))


def scan_documents(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Secrets found: doc_id, row_key, word_no, secret and score (0.5 to 1).

    Candidates that evidence settles have the score 1 or are left out; the forest judges
    the others. It learns from ``labelled``, with the columns FEATURES, candidate and label
    (0 or 1), by default the settled candidates of ``docs``. If these lack one of the labels,
    only settled secrets are found. Repeated rows are reported each.
    """
    checkpoint_root(docs.sparkSession)
    candidates = find_candidates(docs).checkpoint()
    words = candidates.select(F.explode(F.split(F.lower("before"), "[^a-z]+")).alias("w")).where("length(w) between 3 and 8")
    dictionary = [r["w"] for r in words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(DICTIONARY_WORDS).collect()]
    described = describe(candidates, dictionary)
    described = judge_by_evidence(described)
    forest = fit_forest(described.where("label is not null") if labelled is None else labelled)
    if forest is None:
        judged = described.withColumn("score", F.col("label"))
    else:
        judged = (forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described))
                  .withColumn("score", F.coalesce("label", vector_to_array("probability")[1])))
    return (judged.where("score >= 0.5")
            .select("doc_id", "row_key", F.col("word_no").cast("long").alias("word_no"),
                    F.col("candidate").alias("secret"), "score"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret found replaced by a mark."""
    longest_first = F.sort_array(F.collect_set(F.struct(F.length("secret").alias("size"), "secret")), asc=False)
    found = scan_documents(docs).groupBy(F.col("row_key").alias("_key")).agg(longest_first.alias("_secrets"))
    text = F.aggregate("_secrets", F.col("text"), lambda t, found: F.replace(t, found["secret"], F.lit(REPLACEMENT)))
    return (docs.withColumn("_key", F.xxhash64("doc_id", "text")).join(found, "_key", "left")
            .withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(text))
            .select(*docs.columns))
