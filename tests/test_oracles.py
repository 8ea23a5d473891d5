"""Jobs compared with the DuckDB SQL that states their results."""

import os

import pytest

from chatsieve.plans import corpus_jobs, echo_jobs, message_jobs, news_jobs, report_jobs, stream_jobs, thread_jobs, verdict_jobs
from oracle import compare_frames, duck

CASES = [
    (message_jobs.decode_messages, message_jobs.DECODED_MESSAGES_SQL),
    (message_jobs.normalize_message_text, message_jobs.MESSAGE_CLEANING_SQL),
    (message_jobs.content_words, message_jobs.CONTENT_WORDS_SQL),
    (message_jobs.detect_language, message_jobs.LANGUAGE_BY_WORD_LISTS_SQL),
    (message_jobs.score_texts, message_jobs.TEXT_SCORES_SQL),
    (message_jobs.coordinated_texts, message_jobs.CROSS_CHAT_TEXTS_SQL),
    (message_jobs.flatten_chat_messages, message_jobs.FLAT_CHAT_MESSAGES_SQL),
    (message_jobs.drop_commands, message_jobs.CHAT_TEXTS_WITHOUT_COMMANDS_SQL),
    (message_jobs.quarantine_bad_messages, message_jobs.REJECTED_RECORDS_SQL),
    (message_jobs.dedupe_replayed_messages, message_jobs.FIRST_COPIES_SQL),
    (message_jobs.message_arrival_lag, message_jobs.ARRIVAL_LAG_SQL),
    (message_jobs.text_spread_by_chat, message_jobs.TEXT_SPREAD_SQL),
    (message_jobs.translate_messages, message_jobs.TRANSLATIONS_SQL),
    (stream_jobs.upsert_by_id, stream_jobs.LATEST_PER_MESSAGE_KEY_SQL),
    (stream_jobs.streaming_language_counts, message_jobs.LANGUAGE_COUNTS_SQL),
    (report_jobs.translation_coverage, message_jobs.TRANSLATION_STATUS_COUNTS_SQL),
    (report_jobs.propaganda_rate_by_chat, report_jobs.CHAT_FLAG_RATES_SQL),
    (report_jobs.daily_flagged_volume, report_jobs.DAILY_FLAGS_SQL),
    (report_jobs.language_mix_by_chat, report_jobs.CHAT_LANGUAGE_SHARES_SQL),
    (report_jobs.top_flagged_users, report_jobs.MOST_FLAGGED_USERS_SQL),
    (report_jobs.top_flagged_phrases, report_jobs.FLAGGED_PHRASES_SQL),
    (stream_jobs.streaming_hourly_flags, stream_jobs.HOURLY_FLAGS_SQL),
    (stream_jobs.chat_flag_bursts, stream_jobs.FLAG_BURSTS_SQL),
    (report_jobs.score_drift_by_day, report_jobs.SCORE_DRIFT_SQL),
    (report_jobs.explain_flagged_messages, report_jobs.FLAGGED_TERMS_SQL),
    (thread_jobs.flagged_reply_threads, thread_jobs.REPLY_THREADS_SQL),
    (verdict_jobs.settle_verdicts, verdict_jobs.SETTLED_VERDICTS_SQL),
    (verdict_jobs.evaluate_on_verdicts, verdict_jobs.LANGUAGE_AGREEMENT_SQL),
    (verdict_jobs.pick_flag_threshold, verdict_jobs.FLAG_THRESHOLDS_SQL),
    (echo_jobs.news_echoes_in_chats, echo_jobs.NEWS_ECHOES_SQL),
    (news_jobs.normalize_news_text, news_jobs.NEWS_CLEANING_SQL),
    (news_jobs.select_channel_history, news_jobs.CHANNEL_HISTORY_SQL),
    (news_jobs.filter_posts, news_jobs.USABLE_POSTS_SQL),
    (news_jobs.extract_channel_news, news_jobs.CHANNEL_NEWS_SQL),
    (news_jobs.channel_post_volume, news_jobs.CHANNEL_MONTHLY_VOLUME_SQL),
    (news_jobs.usable_post_phrases, news_jobs.USABLE_POST_NGRAMS_SQL),
    (corpus_jobs.read_line_corpus, corpus_jobs.LINE_DOCUMENTS_SQL),
    (corpus_jobs.text_lengths, corpus_jobs.DOCUMENT_LENGTHS_SQL),
    (corpus_jobs.label_corpus, corpus_jobs.PROPAGANDA_LABELLED_SQL),
    (corpus_jobs.combine_corpora, corpus_jobs.ALL_LABELLED_SQL),
    (corpus_jobs.build_labelled_corpus, corpus_jobs.TRAINING_CORPUS_SQL),
    (corpus_jobs.class_balance, corpus_jobs.CLASS_COUNTS_SQL),
    (corpus_jobs.split_train_validation, corpus_jobs.SEEDED_SPLIT_SQL),
    (corpus_jobs.reassemble_records, corpus_jobs.DUMP_RECORDS_SQL),
    (corpus_jobs.distinct_records, corpus_jobs.DISTINCT_DUMP_RECORDS_SQL),
    (corpus_jobs.normalize_record_text, corpus_jobs.RECORD_CLEANING_SQL),
    (corpus_jobs.repair_dump_corpus, corpus_jobs.REPAIRED_CORPUS_SQL),
    (corpus_jobs.translate_news_resumable, corpus_jobs.PENDING_NEWS_TRANSLATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    ok, message = compare_frames(job(spark, data_dir).toPandas(), duck(sql, data_dir))
    assert ok, message
