"""Text jobs: deduplication, normalisation, the labelled corpus and its statistics, samples,
splits and encodings. Each job is ``job(spark, data_dir) -> DataFrame``; ``*_SQL`` constants
state the same results in DuckDB SQL over views named after the raw tables.

The labelled corpus feeds most of these jobs. A job that reads it more than once writes it
once to its run folder and reads the table back, so the corpus plan runs a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import corpus as corpus_ops
from revlens.operators import features, phrases, sampling, terms
from revlens.operators.prepare import FEMALE, MALE
from revlens.plans.common import (
    SQL_BUSINESSES,
    SQL_USERS,
    Inputs,
    sql_normalize,
    sql_unit_hash,
    sql_whole_stars,
    sql_word_count,
)
from revlens.sources import storage, vectors

COUNTRY = "USA"
BALANCED_PER_CLASS = 1_000
VECTOR_DIM = 50


def corpus_frame(inputs: Inputs, country: str = COUNTRY) -> DataFrame:
    return corpus_ops.labelled_corpus(inputs.raw.reviews, inputs.users, inputs.businesses, country)


def written_corpus(spark: SparkSession, inputs: Inputs, job: str, country: str = COUNTRY) -> DataFrame:
    """The labelled corpus written to the job's run folder and read back."""
    return storage.write_table(corpus_frame(inputs, country), f"{storage.run_dir(spark, job)}/corpus")


# --- deduplication and normalisation -------------------------------------------------------


def dedup_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One surviving review (lowest review_id) per distinct raw text, with its copy count."""
    return corpus_ops.dedup_text(Inputs(spark, data_dir).raw.reviews)


DEDUP_TEXT_SQL = """
SELECT min(review_id) AS review_id, text, count(DISTINCT review_id) AS copies
FROM reviews WHERE text IS NOT NULL GROUP BY text
"""


def normalized_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's normalised text and raw word count."""
    return corpus_ops.normalized_text(Inputs(spark, data_dir).raw.reviews)


NORMALIZED_TEXT_SQL = f"""
SELECT review_id, {sql_normalize('text')} AS review, {sql_word_count('text')} AS word_count
FROM (SELECT DISTINCT review_id, text FROM reviews)
"""


def labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated, normalised USA corpus by known-gender authors, written as a table."""
    return written_corpus(spark, Inputs(spark, data_dir), "corpus")


SQL_CORPUS = f"""
{SQL_USERS.strip()},
{SQL_BUSINESSES.strip()},
qualifying AS (
  SELECT DISTINCT r.review_id, r.text, r.stars, u.gender
  FROM reviews r
  JOIN biz b ON r.business_id = b.business_id AND b.country = '{COUNTRY}'
  JOIN users u ON r.user_id = u.user_id AND u.gender IN (0, 1)
  WHERE r.text IS NOT NULL
),
survivors AS (SELECT text, min(review_id) AS review_id FROM qualifying GROUP BY text),
corpus AS (
  SELECT q.review_id, {sql_normalize('q.text')} AS review, q.gender,
         {sql_whole_stars('q.stars')} AS stars
  FROM survivors s JOIN qualifying q ON s.review_id = q.review_id
  WHERE {sql_normalize('q.text')} <> ''
),
tokenized AS (
  SELECT review_id, regexp_extract_all(review, '[^ ]+') AS tokens FROM corpus
)"""

LABELLED_CORPUS_SQL = f"""
WITH {SQL_CORPUS.strip()}
SELECT review_id, review, gender, stars FROM corpus
"""


def tokenized_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus review as its ordered list of words."""
    return corpus_ops.tokenized(corpus_frame(Inputs(spark, data_dir)))


TOKENIZED_SENTENCES_SQL = f"""
WITH {SQL_CORPUS.strip()}
SELECT review_id, tokens FROM tokenized
"""

# --- term weights --------------------------------------------------------------------------


def term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 most frequent content terms of review and of tip text, with weights."""
    raw = Inputs(spark, data_dir).raw
    reviews = raw.reviews.select("review_id", "text").dropDuplicates(["review_id"])
    texts = reviews.select(F.lit("reviews").alias("source"), "text").unionByName(
        raw.tips.select(F.lit("tips").alias("source"), "text")
    )
    return terms.term_weights(texts, "text", ["source"])


def _sql_terms(texts: str, key: str) -> str:
    stop = ", ".join("'" + w.replace("'", "''") + "'" for w in terms.ENGLISH_STOP_WORDS)
    return f"""
occurrences AS (
  SELECT {key}, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_][\\p{{L}}\\p{{N}}_'']+')) AS term
  FROM {texts} WHERE text IS NOT NULL
),
counts AS (
  SELECT {key}, term, count(*) AS count FROM occurrences
  WHERE NOT regexp_full_match(term, '[0-9\\p{{Nd}}]+') AND term NOT IN ({stop})
  GROUP BY {key}, term
),
ranked AS (
  SELECT {key}, CAST(row_number() OVER (PARTITION BY {key} ORDER BY count DESC, term) AS INTEGER) AS rank,
         term, count, count / max(count) OVER (PARTITION BY {key}) AS weight
  FROM counts
)"""


TERM_WEIGHTS_SQL = f"""
WITH texts AS (
  SELECT 'reviews' AS source, text FROM (SELECT DISTINCT review_id, text FROM reviews)
  UNION ALL SELECT 'tips', text FROM tips
),
{_sql_terms('texts', 'source').strip()}
SELECT source, rank, term, count, weight FROM ranked WHERE rank <= 200
"""


def term_weights_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-cloud weights of the corpus reviews by women (0) and by men (1)."""
    corpus = corpus_frame(Inputs(spark, data_dir))
    return terms.term_weights(corpus, "review", ["gender"])


TERM_WEIGHTS_BY_GENDER_SQL = f"""
WITH {SQL_CORPUS.strip()},
texts AS (SELECT gender, review AS text FROM corpus),
{_sql_terms('texts', 'gender').strip()}
SELECT gender, rank, term, count, weight FROM ranked WHERE rank <= 200
"""


def gender_term_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus terms by how much more typical they are of women's (positive) or men's reviews:
    weighted log-odds with the combined corpus as prior, strongest female terms first."""
    corpus = corpus_frame(Inputs(spark, data_dir))
    scored = terms.log_odds_contrast(corpus, "review", "gender", FEMALE, MALE)
    return scored.select(
        "term",
        F.col("first_count").alias("female_count"),
        F.col("second_count").alias("male_count"),
        "log_odds",
        "z_score",
    ).orderBy(F.col("z_score").desc(), "term")


GENDER_TERM_CONTRAST_SQL = f"""
WITH {SQL_CORPUS.strip()},
texts AS (SELECT gender, review AS text FROM corpus WHERE gender IN (0, 1)),
{_sql_terms('texts', 'gender').strip()},
wide AS (
  SELECT term, sum(CASE WHEN gender = 0 THEN count ELSE 0 END) AS y1,
         sum(CASE WHEN gender = 1 THEN count ELSE 0 END) AS y2
  FROM counts GROUP BY term
),
tot AS (SELECT sum(y1) AS n1, sum(y2) AS n2 FROM wide),
parts AS (
  SELECT term, y1, y2, y1 + y2 AS a, (SELECT n1 FROM tot) AS n1, (SELECT n2 FROM tot) AS n2,
         (SELECT n1 + n2 FROM tot) AS a0
  FROM wide
),
scored AS (
  SELECT term, y1, y2, a,
         ln(CASE WHEN n1 + a0 - y1 - a > 0 THEN (y1 + a) / (n1 + a0 - y1 - a) END)
           - ln(CASE WHEN n2 + a0 - y2 - a > 0 THEN (y2 + a) / (n2 + a0 - y2 - a) END) AS delta
  FROM parts
)
SELECT term, y1 AS female_count, y2 AS male_count, delta AS log_odds,
       delta / sqrt(1.0 / (y1 + a) + 1.0 / (y2 + a)) AS z_score
FROM scored
"""


def term_weights_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-cloud weights of the corpus reviews of each star rating."""
    corpus = corpus_frame(Inputs(spark, data_dir)).where(F.col("stars").isNotNull())
    return terms.term_weights(corpus, "review", ["stars"])


TERM_WEIGHTS_BY_STARS_SQL = f"""
WITH {SQL_CORPUS.strip()},
texts AS (SELECT stars, review AS text FROM corpus WHERE stars IS NOT NULL),
{_sql_terms('texts', 'stars').strip()}
SELECT stars, rank, term, count, weight FROM ranked WHERE rank <= 200
"""

# --- phrases -------------------------------------------------------------------------------


def _tokens(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return corpus_ops.tokenized(written_corpus(spark, Inputs(spark, data_dir), job))


def phrase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent corpus word pairs seen at least 5 times, scored as candidate phrases."""
    return phrases.phrase_scores(_tokens(spark, data_dir, "phrase_scores"))


PHRASE_SCORES_SQL = f"""
WITH {SQL_CORPUS.strip()},
words AS (SELECT w, count(*) AS n FROM (SELECT unnest(tokens) AS w FROM tokenized) GROUP BY w),
pair_rows AS (
  SELECT tokens[i] AS a, tokens[i + 1] AS b
  FROM (SELECT tokens, unnest(range(1, len(tokens))) AS i FROM tokenized)
),
pairs AS (SELECT a, b, count(*) AS pair_count FROM pair_rows GROUP BY a, b),
v AS (SELECT (SELECT count(*) FROM words) + (SELECT count(*) FROM pairs) AS v)
SELECT p.a AS word_a, p.b AS word_b, p.pair_count, wa.n AS count_a, wb.n AS count_b,
       (p.pair_count - 5) / (wa.n * wb.n) * v.v AS score,
       (p.pair_count - 5) / (wa.n * wb.n) * v.v > 10 AS is_phrase
FROM pairs p JOIN words wa ON p.a = wa.w JOIN words wb ON p.b = wb.w, v
WHERE p.pair_count >= 5
"""


def merged_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus review's tokens with detected phrases joined into single tokens."""
    docs = _tokens(spark, data_dir, "merged_phrases")
    return phrases.merge_phrases(docs, phrases.phrase_scores(docs))


# --- sizes, samples and splits -------------------------------------------------------------


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the labelled corpus, and those with stars 1 to 5."""
    return sampling.corpus_size(corpus_frame(Inputs(spark, data_dir)))


CORPUS_SIZE_SQL = f"""
WITH {SQL_CORPUS.strip()}
SELECT count(*) AS corpus_rows, count(*) FILTER (WHERE stars BETWEEN 1 AND 5) AS labelled_rows
FROM corpus
"""


def proportional_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible sample at one fraction for every star rating, sized to 130,000 rows."""
    corpus = written_corpus(spark, Inputs(spark, data_dir), "proportional_sample")
    return sampling.proportional_sample(corpus)


SQL_SAMPLE = f"""
{SQL_CORPUS.strip()},
fraction AS (SELECT least(1.0, {sampling.DEFAULT_TARGET} / count(*)) AS f FROM corpus),
sample AS (
  SELECT c.* FROM corpus c, fraction
  WHERE c.stars BETWEEN 1 AND 5 AND {sql_unit_hash(sampling.SEED, 'sample', 'c.review_id')} < fraction.f
)"""

PROPORTIONAL_SAMPLE_SQL = f"""
WITH {SQL_SAMPLE.strip()}
SELECT review_id, review, gender, stars FROM sample
"""


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 1,000 reproducibly chosen corpus rows of each star rating."""
    corpus = written_corpus(spark, Inputs(spark, data_dir), "balanced_sample")
    return sampling.balanced_sample(corpus, BALANCED_PER_CLASS)


BALANCED_SAMPLE_SQL = f"""
WITH {SQL_CORPUS.strip()},
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY stars ORDER BY {sql_unit_hash(sampling.SEED, 'balance', 'review_id')}, review_id) AS r
  FROM corpus WHERE stars BETWEEN 1 AND 5
)
SELECT review_id, review, gender, stars FROM ranked WHERE r <= {BALANCED_PER_CLASS}
"""


def split_rows(spark: SparkSession, inputs: Inputs, job: str) -> tuple[DataFrame, DataFrame]:
    """(corpus, split) where split is the stratified split of the proportional sample."""
    corpus = written_corpus(spark, inputs, job)
    split = sampling.stratified_split(sampling.proportional_sample(corpus))
    return corpus, split.select("review_id", "stars", "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation and test sets of the proportional sample, stratified by stars."""
    return split_rows(spark, Inputs(spark, data_dir), "stratified_split")[1]


SQL_SPLIT = f"""
{SQL_SAMPLE.strip()},
ranked AS (
  SELECT review_id, stars,
         row_number() OVER (PARTITION BY stars ORDER BY
           {sql_unit_hash(sampling.SEED, 'split', 'review_id')}, review_id) - 1 AS r,
         count(*) OVER (PARTITION BY stars) AS n
  FROM sample WHERE review IS NOT NULL AND gender IS NOT NULL AND stars IS NOT NULL
),
assigned AS (
  SELECT review_id, stars,
         CASE WHEN r < (2 * n) // 10 THEN 'validation'
              WHEN r >= n - (n - (2 * n) // 10) // 10 THEN 'test'
              ELSE 'train' END AS split
  FROM ranked
),
capped AS (
  SELECT *, row_number() OVER (PARTITION BY split ORDER BY
           {sql_unit_hash(sampling.SEED, 'cap', 'review_id')}, review_id) AS c
  FROM assigned
),
split AS (
  SELECT review_id, stars, split FROM capped
  WHERE c <= CASE split WHEN 'train' THEN 100000 WHEN 'validation' THEN 20000 ELSE 10000 END
)"""

STRATIFIED_SPLIT_SQL = f"""
WITH {SQL_SPLIT.strip()}
SELECT review_id, stars, split FROM split
"""


def hash_threshold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled corpus row assigned to a split by hash thresholds alone."""
    return sampling.hash_threshold_split(corpus_frame(Inputs(spark, data_dir)))


HASH_THRESHOLD_SPLIT_SQL = f"""
WITH {SQL_CORPUS.strip()}
SELECT review_id, stars,
       CASE WHEN {sql_unit_hash(sampling.SEED, 'split', 'review_id')} < 0.2 THEN 'validation'
            WHEN {sql_unit_hash(sampling.SEED, 'split', 'review_id')} < 0.28 THEN 'test'
            ELSE 'train' END AS split
FROM corpus WHERE stars BETWEEN 1 AND 5
"""

# --- vocabulary and encodings --------------------------------------------------------------


class Encoded:
    """The corpus, split, vocabulary and encodings of one run, each built once."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str, fit_on: str = "train"):
        if fit_on not in ("train", "all"):
            raise ValueError(f"fit_on must be 'train' or 'all', not {fit_on!r}")
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.out = storage.run_dir(spark, job)
        self.corpus = corpus = storage.write_table(corpus_frame(self.inputs), f"{self.out}/corpus")
        split = sampling.stratified_split(sampling.proportional_sample(corpus))
        self.split = storage.write_table(
            split.select("review_id", "stars", "split"), f"{self.out}/split"
        )
        self.tokens = self.split.join(corpus_ops.tokenized(corpus), "review_id").select(
            "review_id", "split", "stars", "tokens"
        )
        fit_rows = self.tokens if fit_on == "all" else self.tokens.where(F.col("split") == "train")
        self.vocabulary = storage.write_table(
            features.vocabulary(fit_rows), f"{self.out}/vocabulary"
        )

    def padded(self, max_words: int = features.MAX_WORDS, length: int = features.LENGTH) -> DataFrame:
        return features.encode(
            self.tokens.select("review_id", "split", "tokens"), self.vocabulary, max_words, length
        )

    def training_set(self, max_words: int = features.MAX_WORDS, length: int = features.LENGTH) -> DataFrame:
        # The token rows already carry split and stars, so no join back to the split is needed.
        encoded = features.encode(self.tokens, self.vocabulary, max_words, length)
        return encoded.select("review_id", "split", "stars", "ids", features.one_hot(F.col("stars")).alias("label"))

    def word_vectors(self, dim: int = VECTOR_DIM) -> DataFrame:
        return vectors.parse_vector_lines(self.inputs.raw.vector_lines, dim)[0]

    def embedding_table(self, dim: int = VECTOR_DIM, max_words: int = features.MAX_WORDS) -> DataFrame:
        return features.embedding_table(self.vocabulary, self.word_vectors(dim), dim, max_words)


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the training reviews ranked by frequency and numbered from 1."""
    return Encoded(spark, data_dir, "vocabulary").vocabulary


SQL_VOCABULARY = f"""
{SQL_SPLIT.strip()},
train_words AS (
  SELECT unnest(t.tokens) AS word
  FROM split s JOIN tokenized t ON s.review_id = t.review_id WHERE s.split = 'train'
),
word_counts AS (SELECT word, count(*) AS count FROM train_words GROUP BY word),
vocabulary AS (
  SELECT word, CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS word_id, count
  FROM word_counts
)"""

VOCABULARY_SQL = f"""
WITH {SQL_VOCABULARY.strip()}
SELECT word, word_id, count FROM vocabulary
"""


def padded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each split review as 1,000 word ids, left-padded or clipped."""
    return Encoded(spark, data_dir, "padded_sequences").padded()


SQL_PADDED = f"""
positions AS (
  SELECT s.review_id, s.split, unnest(t.tokens) AS word,
         unnest(range(1, len(t.tokens) + 1)) AS pos
  FROM split s JOIN tokenized t ON s.review_id = t.review_id
),
ids AS (
  SELECT p.review_id, list(v.word_id ORDER BY p.pos) AS ids
  FROM positions p JOIN vocabulary v ON p.word = v.word AND v.word_id < {features.MAX_WORDS}
  GROUP BY p.review_id
),
padded AS (
  SELECT s.review_id, s.split, s.stars,
         list_slice(list_concat(list_transform(range({features.LENGTH}), lambda x: 0),
                                coalesce(i.ids, [])),
                    len(coalesce(i.ids, [])) + 1, len(coalesce(i.ids, [])) + {features.LENGTH}) AS ids
  FROM split s LEFT JOIN ids i ON s.review_id = i.review_id
)"""

PADDED_SEQUENCES_SQL = f"""
WITH {SQL_VOCABULARY.strip()},
{SQL_PADDED.strip()}
SELECT review_id, split, CAST(ids AS INTEGER[]) AS ids FROM padded
"""


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each split review's stars as a class index and a five-element indicator."""
    split = split_rows(spark, Inputs(spark, data_dir), "one_hot_labels")[1]
    return features.one_hot_labels(split)


ONE_HOT_LABELS_SQL = f"""
WITH {SQL_SPLIT.strip()}
SELECT review_id, split, CAST(stars - 1 AS INTEGER) AS class_index,
       list_transform(range(5), lambda j: CAST(CASE WHEN j = stars - 1 THEN 1 ELSE 0 END AS INTEGER)) AS label
FROM split
"""


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, padded word ids and one-hot label of every sampled review, written as a table."""
    enc = Encoded(spark, data_dir, "training_set")
    return storage.write_table(enc.training_set(), f"{enc.out}/training_set")


TRAINING_SET_SQL = f"""
WITH {SQL_VOCABULARY.strip()},
{SQL_PADDED.strip()}
SELECT review_id, split, stars, CAST(ids AS INTEGER[]) AS ids,
       list_transform(range(5), lambda j: CAST(CASE WHEN j = stars - 1 THEN 1 ELSE 0 END AS INTEGER)) AS label
FROM padded
"""


def load_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pretrained vectors parsed from text lines, written with a quarantine of bad lines."""
    inputs = Inputs(spark, data_dir)
    out = storage.run_dir(spark, "word_vectors")
    vecs, quarantine = vectors.parse_vector_lines(inputs.raw.vector_lines, VECTOR_DIM)
    storage.write_table(quarantine, f"{out}/quarantine")
    return storage.write_table(vecs, f"{out}/vectors")


SQL_VECTORS = f"""
lines AS (SELECT DISTINCT line FROM vector_lines),
parsed AS (
  SELECT line, string_split(line, ' ') AS f FROM lines
),
checked AS (
  SELECT f[1] AS word, f[2:] AS nums,
         len(f) - 1 = {VECTOR_DIM}
         AND len(list_filter(f[2:], lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 AS ok
  FROM parsed
),
pretrained AS (
  SELECT word, CAST(list_transform(any_value(nums), lambda x: CAST(x AS FLOAT)) AS FLOAT[]) AS vector
  FROM checked GROUP BY word
  HAVING count(*) = 1 AND bool_and(ok) AND word <> ''
)"""

LOAD_WORD_VECTORS_SQL = f"""
WITH {SQL_VECTORS.strip()}
SELECT word, vector FROM pretrained
"""


def embedding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A vector for every vocabulary id up to the cap: pretrained, else reproducible random."""
    return Encoded(spark, data_dir, "embedding_table").embedding_table()


EMBEDDING_TABLE_SQL = f"""
WITH {SQL_VOCABULARY.strip()},
{SQL_VECTORS.strip()},
ids AS (
  SELECT 0 AS word_id, '' AS word
  UNION ALL SELECT word_id, word FROM vocabulary WHERE word_id <= {features.MAX_WORDS}
)
SELECT CAST(i.word_id AS INTEGER) AS word_id, i.word, p.vector IS NOT NULL AS pretrained,
       coalesce(p.vector, CAST(list_transform(range({VECTOR_DIM}), lambda j:
         CAST({sql_unit_hash(sampling.SEED, 'init', "i.word || ':' || CAST(j AS VARCHAR)")} / 2 - 0.25 AS FLOAT)) AS FLOAT[])) AS vector
FROM ids i LEFT JOIN pretrained p ON i.word = p.word
"""


def document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and max of the word vectors of every encoded review, as one feature array."""
    enc = Encoded(spark, data_dir, "document_vectors")
    ts = enc.training_set()
    pooled = features.document_vectors(
        ts.select("review_id", "split", "stars", "ids"), enc.embedding_table(), VECTOR_DIM
    )
    return pooled.select("review_id", "split", "stars", "features")
