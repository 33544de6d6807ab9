"""Text, sampling and encoding jobs against their equivalent SQL."""

import pytest
from compare import assert_matches, duck

from revlens.plans import text as T

CASES = {
    "dedup_text": (T.dedup_text, T.DEDUP_TEXT_SQL),
    "normalized_text": (T.normalized_text, T.NORMALIZED_TEXT_SQL),
    "labelled_corpus": (T.labelled_corpus, T.LABELLED_CORPUS_SQL),
    "tokenized_sentences": (T.tokenized_sentences, T.TOKENIZED_SENTENCES_SQL),
    "term_weights": (T.term_weights, T.TERM_WEIGHTS_SQL),
    "term_weights_by_gender": (T.term_weights_by_gender, T.TERM_WEIGHTS_BY_GENDER_SQL),
    "term_weights_by_stars": (T.term_weights_by_stars, T.TERM_WEIGHTS_BY_STARS_SQL),
    "gender_term_contrast": (T.gender_term_contrast, T.GENDER_TERM_CONTRAST_SQL),
    "phrase_scores": (T.phrase_scores, T.PHRASE_SCORES_SQL),
    "corpus_size": (T.corpus_size, T.CORPUS_SIZE_SQL),
    "proportional_sample": (T.proportional_sample, T.PROPORTIONAL_SAMPLE_SQL),
    "balanced_sample": (T.balanced_sample, T.BALANCED_SAMPLE_SQL),
    "stratified_split": (T.stratified_split, T.STRATIFIED_SPLIT_SQL),
    "hash_threshold_split": (T.hash_threshold_split, T.HASH_THRESHOLD_SPLIT_SQL),
    "vocabulary": (T.vocabulary, T.VOCABULARY_SQL),
    "padded_sequences": (T.padded_sequences, T.PADDED_SEQUENCES_SQL),
    "one_hot_labels": (T.one_hot_labels, T.ONE_HOT_LABELS_SQL),
    "training_set": (T.training_set, T.TRAINING_SET_SQL),
    "load_word_vectors": (T.load_word_vectors, T.LOAD_WORD_VECTORS_SQL),
    "embedding_table": (T.embedding_table, T.EMBEDDING_TABLE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_matches(job(spark, data_dir), duck(data_dir), sql)
