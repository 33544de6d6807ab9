"""Secret scans: wide patterns find candidates, a random forest drops the false ones.

A candidate is any value given to a credential's name, however short or plain, and elsewhere any
long run of the characters that keys are made of. Card numbers, hashes, identifiers and ordinary
words ("password: required") look the same to such patterns. The forest judges a candidate by its
length, the transitions between kinds of characters, how much of it is made of stop words and of
words that the corpus uses elsewhere, the path of its document and the words around it. It learns from labelled findings: reviewed ones where a table of them is given,
else the candidates whose surroundings settle the matter.

Everything is built from Spark SQL expressions and Spark's own random forest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import StopWordsRemover, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.sources.storage import cut_lineage

# A credential's name up to the value given to it. The bounds let it stand in a lookbehind.
ASSIGNMENT = (
    r"(?i:token|secret|passw(?:or)?d|passphrase|pwd|(?:api|access|private).?key|credentials?|auth(?!or))\w{0,12}"
    r"[\"']?\s{0,3}(?:=>|[=:])\s{0,3}[\"'`]?"
)
# The value: six or more characters up to white space or a quote, without closing punctuation. The
# shorter lookbehinds come first, as they rule out nearly every place at little cost.
ASSIGNED_VALUE = rf"(?<=[=:>\s\"'`])(?<=[=:>]\s{{0,3}}[\"'`]?)(?<={ASSIGNMENT})[^\s\"'`<>=:]" r"[^\s\"'`<>]{4,}[^\s\"'`<>.,;:)\]}]"
# Elsewhere a run of 16 or more characters that keys are made of, at least one of them a digit. It
# may end in padding; before "=" and a value it is a name.
KEY_RUN = r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*+[0-9])[A-Za-z0-9+/_\-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_\-=\"']))?+(?!=)"
CANDIDATE = f"{ASSIGNED_VALUE}|{KEY_RUN}"
EXAMPLE_PATH = r"(?i)(test|example|sample|fixture|mock|demo|doc)"
CONTEXT = 48  # characters on each side
WORD = r"(?<![\p{L}0-9])\p{L}{3,}(?![\p{L}0-9])"  # letters between digits belong to keys
WORD_TEXTS = 3  # texts that use a word, from which it counts as known

FEATURES = (
    "length",
    "distinct",
    "digit_share",
    "letter_to_digit",
    "digit_to_letter",
    "case_changes",
    "word_coverage",
    "known_words",
    "example_path",
    "assigned",
    "quoted",
    "words_before",
    "digits_around",
)


def _common_words() -> str:
    languages = ("english", "french", "german", "spanish")
    words = {w for name in languages for w in StopWordsRemover.loadDefaultStopWords(name) if len(w) > 2 and w.isalpha()}
    return "|".join(sorted(words, key=lambda w: (-len(w), w)))


def _document_key(docs: DataFrame, text: str, path: str) -> list[Column]:
    return [F.xxhash64(F.col(text), F.col(path)).alias("text_key"), F.octet_length(F.col(text)).alias("text_bytes")]


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Candidates of ``docs`` (text and a path column), once for each different text and path.

    Returns text_key and text_bytes (which identify the text), nth (its place among the text's
    candidates), value, before, after and path. Null texts have none.
    """
    gaps = F.split(F.col("text"), CANDIDATE, -1)
    texts = (
        docs.where(F.col("text").rlike(CANDIDATE))
        .select(
            *_document_key(docs, "text", path),
            F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
            F.regexp_extract_all("text", F.lit(CANDIDATE), 0).alias("values"),
            F.transform(
                gaps, lambda g: F.struct(F.right(g, F.lit(CONTEXT)).alias("end"), F.left(g, F.lit(CONTEXT)).alias("start"))
            ).alias("gaps"),
        )
        .dropDuplicates(["text_key", "text_bytes"])
    )
    return texts.select("*", F.posexplode("values").alias("nth", "value")).select(
        "text_key",
        "text_bytes",
        "nth",
        "value",
        F.get("gaps", F.col("nth")).end.alias("before"),
        F.get("gaps", F.col("nth") + 1).start.alias("after"),
        "path",
    )


def known_words(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Words within the findings' values that ``WORD_TEXTS`` texts of ``docs`` use outside any candidate."""
    wanted = findings.select(F.explode(F.regexp_extract_all(F.lower("value"), F.lit(WORD), 0)).alias("word")).distinct()
    prose = F.lower(F.regexp_replace("text", CANDIDATE, " "))
    used = docs.select(F.explode(F.array_distinct(F.split(prose, r"[^\p{L}]+"))).alias("word"))
    # Counted before the join: a word then leaves a task once, not once for each text that uses it.
    counts = used.groupBy("word").agg(F.count("*").alias("texts")).where(F.col("texts") >= WORD_TEXTS)
    return counts.join(wanted, "word").select("word")


def describe(findings: DataFrame, words: DataFrame) -> DataFrame:
    """Add the forest's ``FEATURES`` to findings with value, before, after and path.

    ``words`` (word) is the dictionary for the share of a value that known words make up.
    """
    parts = findings.select("value").distinct()
    parts = parts.select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit(WORD), 0)).alias("word"))
    known = parts.join(words, "word").groupBy("value").agg(F.sum(F.length("word")).alias("known_letters"))
    findings = findings.join(known, "value", "left")
    value, before, after = F.col("value"), F.coalesce("before", F.lit("")), F.coalesce("after", F.lit(""))
    length = F.greatest(F.length(value), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    uncovered = F.length(F.regexp_replace(F.lower(value), _common_words(), ""))
    columns = {
        "length": length,
        "distinct": F.size(F.array_distinct(F.split(value, ""))),
        "digit_share": share("[0-9]"),
        "letter_to_digit": share("[A-Za-z](?=[0-9])"),
        "digit_to_letter": share("[0-9](?=[A-Za-z])"),
        "case_changes": share("[a-z](?=[A-Z])"),
        "word_coverage": 1 - uncovered / length,
        "known_words": F.col("known_letters") / length,
        "example_path": F.col("path").rlike(EXAMPLE_PATH),
        "assigned": before.rlike(f"{ASSIGNMENT}$"),
        "quoted": before.rlike("[\"'`]$") & after.rlike("^[\"'`]"),
        "words_before": F.regexp_count(before, F.lit(r"\p{L}{2,}")),
        "digits_around": F.regexp_count(F.concat(before, after), F.lit("[0-9]")),
    }
    features = (F.coalesce(c.cast("double"), F.lit(0.0)).alias(n) for n, c in columns.items())
    return findings.select("*", *features).drop("known_letters")


def _given_value() -> Column:
    """Whether a described finding is given to a credential's name and no ordinary word."""
    return (F.col("assigned") == 1) & (F.col("known_words") <= 0.5)


def settled_findings(described: DataFrame) -> DataFrame:
    """Findings whose surroundings settle them, with ``is_secret``.

    A value given to a credential's name is one unless known words make up most of it or its path
    is an example's. Words are none, and neither are digits alone without such a name.
    """
    real = _given_value() & (F.col("distinct") >= 5) & (F.col("example_path") == 0)
    plain = (F.col("digit_share") == 1) | (F.col("word_coverage") > 0.5)
    false = (F.col("known_words") > 0.5) | ((F.col("assigned") == 0) & plain)
    return described.where(real | false).withColumn("is_secret", real.cast("double"))


def train_forest(labelled: DataFrame, sample: int = 20_000) -> RandomForestClassificationModel | None:
    """Fit on at most ``sample`` described findings with ``is_secret``, drawn by a hash of the value.

    Returns None when the findings do not hold both kinds.
    """
    rows = cut_lineage(
        labelled.where(F.col("is_secret").isNotNull())
        .select(*FEATURES, F.col("is_secret").cast("double").alias("label"), F.xxhash64("value", "before").alias("draw"))
        .orderBy("draw")
        .limit(sample)
    )
    if rows.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=24, maxDepth=6, seed=7, featureSubsetStrategy="sqrt")
    return forest.fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows))


def scan_secrets(docs: DataFrame, path: str = "source", labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate of ``docs`` with its ``probability`` of being a secret and ``is_secret``.

    ``labelled`` holds reviewed findings: value, before, after, path and is_secret. Copies of a
    text on the same path are judged once. Without labelled findings of both kinds, a value that
    is given to a credential's name and no ordinary word is a secret. Null and empty texts have no
    candidates, a null path is an empty one, and other columns of ``docs`` are ignored.
    """
    candidates = cut_lineage(find_candidates(docs, path))
    inspected = candidates if labelled is None else candidates.select("value").unionAll(labelled.select("value"))
    words = cut_lineage(known_words(docs, inspected))
    found = cut_lineage(describe(candidates, words))
    model = train_forest(settled_findings(found) if labelled is None else describe(labelled, words))
    if model is None:
        judged = found.withColumn("probability", _given_value().cast("double"))
    else:
        features = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(found)
        judged = model.transform(features).withColumn("probability", F.get(vector_to_array("probability"), F.lit(1)))
    return judged.select(
        "text_key", "text_bytes", "nth", "value", "path", "probability", (F.col("probability") >= 0.5).alias("is_secret")
    )


def document_findings(docs: DataFrame, path: str = "source", labelled: DataFrame | None = None) -> DataFrame:
    """The findings of ``scan_secrets`` for every row of ``docs``.

    Returns doc_id, nth, value, path, probability and is_secret. Repeated rows have their findings
    each; rows with a null or empty text have none.
    """
    keys = docs.where(F.col("text").rlike(CANDIDATE)).select("doc_id", *_document_key(docs, "text", path))
    return keys.join(scan_secrets(docs, path, labelled), ["text_key", "text_bytes"]).drop("text_key", "text_bytes")


def redact_secrets(
    docs: DataFrame, path: str = "source", labelled: DataFrame | None = None, mask: str = "<secret>"
) -> DataFrame:
    """The rows of ``docs`` with every secret in ``text`` replaced by ``mask``.

    Adds ``secrets``, the number replaced; a column already called so is replaced. Only texts
    with a candidate are joined to the verdicts.
    """
    flags = F.transform(F.sort_array(F.collect_list(F.struct("nth", "is_secret"))), lambda f: f.is_secret)
    verdicts = (
        scan_secrets(docs, path, labelled)
        .groupBy("text_key", "text_bytes")
        .agg(flags.alias("_flags"))
        .select(F.struct("text_key", "text_bytes").alias("_key"), "_flags")
    )
    docs = docs.drop("secrets")
    suspect = F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))
    values = F.zip_with(
        F.regexp_extract_all("text", F.lit(CANDIDATE), 0), "_flags", lambda v, flag: F.when(flag, mask).otherwise(v)
    )
    gaps = F.split(F.col("text"), CANDIDATE, -1)
    masked = F.array_join(F.zip_with(gaps, values, lambda g, v: F.concat(g, F.coalesce(v, F.lit("")))), "")
    judged = (
        docs.where(suspect)
        .withColumn("_key", F.struct(*_document_key(docs, "text", path)))
        .join(verdicts, "_key")
        .select(
            *(masked.alias(c) if c == "text" else F.col(c) for c in docs.columns),
            F.size(F.filter("_flags", lambda flag: flag)).alias("secrets"),
        )
    )
    return docs.where(~suspect).select("*", F.lit(0).alias("secrets")).unionByName(judged)
