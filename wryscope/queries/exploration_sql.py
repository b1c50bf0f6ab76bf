"""DuckDB SQL reference implementations of the ``exploration`` queries."""

from wryscope.columns import STYLE_MEASURES
from wryscope.queries.corpora_sql import (
    COMBINED_CORPUS,
    LABELLED_CORPUS,
    LABELLED_NEWS,
    style_by_class,
)


def term_occurrences(corpus_sql: str, stop_words_sql: str = "SELECT ''") -> str:
    """Build a query with one row per ``term`` occurrence, with ``n_tokens``, position (``place``) and row metadata."""
    return f"""
    WITH tokenized AS MATERIALIZED (
        SELECT * EXCLUDE (headline, cleaned_headline, stops),
               [word FOR word IN string_split(cleaned_headline, ' ')
                IF length(word) > 1 AND NOT list_contains(stops, word)] AS tokens
        FROM (SELECT *, array({stop_words_sql}) AS stops FROM ({corpus_sql}))
    ), places AS (
        SELECT * EXCLUDE (tokens), generate_subscripts(tokens, 1) AS place, unnest(tokens) AS word,
               unnest(tokens[2:]) AS next_word
        FROM tokenized
    )
    SELECT *, word AS term, 1 AS n_tokens FROM places
    UNION ALL SELECT *, word || ' ' || next_word, 2 FROM places WHERE next_word IS NOT NULL"""


HEADLINE_STYLE_MEANS = style_by_class(LABELLED_NEWS)

WORD_COUNT_HISTOGRAM = f"""
    WITH headlines AS MATERIALIZED ({LABELLED_NEWS}), ranges AS (
        SELECT is_sarcastic, if(min(word_count) = max(word_count), 0.5, 0) AS padding,
               min(word_count) - padding AS lo, max(word_count) + padding AS hi
        FROM headlines GROUP BY is_sarcastic
    ), bins AS (SELECT *, unnest(range(30))::INTEGER AS bin FROM ranges)
    SELECT bins.is_sarcastic, bin, lo + bin * (hi - lo) / 30 AS lower_edge,
           lo + (bin + 1) * (hi - lo) / 30 AS upper_edge, count(row_id) AS n
    FROM bins LEFT JOIN headlines
      ON headlines.is_sarcastic = bins.is_sarcastic AND 30 * (word_count - lo) >= bin * (hi - lo)
     AND (30 * (word_count - lo) < (bin + 1) * (hi - lo) OR bin = 29)
    GROUP BY ALL"""

CHAR_COUNT_BOX_PLOT = f"""
    WITH headlines AS MATERIALIZED ({LABELLED_NEWS}), boxes AS (
        SELECT is_sarcastic, count(*) AS n, quantile_cont(char_count, 0.25) AS q1,
               quantile_cont(char_count, 0.5) AS median, quantile_cont(char_count, 0.75) AS q3
        FROM headlines GROUP BY is_sarcastic
    )
    SELECT boxes.*,
           min(char_count) FILTER (char_count >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
           max(char_count) FILTER (char_count <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
           count(*) FILTER (char_count < q1 - 1.5 * (q3 - q1)) AS n_below,
           count(*) FILTER (char_count > q3 + 1.5 * (q3 - q1)) AS n_above
    FROM boxes JOIN headlines USING (is_sarcastic) GROUP BY ALL"""

_MEASURES_AS_DOUBLES = ", ".join(
    f"{measure}::DOUBLE AS {measure}" for measure in STYLE_MEASURES
)

STYLE_CORRELATIONS = f"""
    WITH cells AS MATERIALIZED (
        UNPIVOT (SELECT row_id, is_sarcastic::DOUBLE AS is_sarcastic, {_MEASURES_AS_DOUBLES} FROM ({LABELLED_NEWS}))
        ON COLUMNS(* EXCLUDE (row_id)) INTO NAME name VALUE amount
    )
    SELECT a.name AS column_a, b.name AS column_b,
           CASE WHEN count(DISTINCT a.amount) > 1 AND count(DISTINCT b.amount) > 1
                THEN round(corr(a.amount, b.amount), 9) END AS correlation
    FROM cells a JOIN cells b USING (row_id) GROUP BY ALL"""

STYLE_VALUES = f"""
    UNPIVOT (SELECT source, row_id, is_sarcastic, {_MEASURES_AS_DOUBLES} FROM ({LABELLED_CORPUS}))
    ON {", ".join(STYLE_MEASURES)} INTO NAME measure VALUE amount"""

STYLE_SHIFT = f"""
    WITH figures AS MATERIALIZED (
        SELECT source, measure, avg(amount) AS mean, stddev_pop(amount) AS std,
               avg(amount) FILTER (is_sarcastic = 1) - avg(amount) FILTER (is_sarcastic = 0) AS class_gap
        FROM ({STYLE_VALUES}) GROUP BY ALL
    )
    SELECT own.source, own.measure, round(own.mean, 9) AS mean, round(own.std, 9) AS std,
           round((own.mean - news.mean) / if(news.std = 0, 1, news.std), 9) AS z_mean,
           round(own.class_gap, 9) AS class_gap
    FROM figures own LEFT JOIN figures news ON news.source = 'news' AND news.measure = own.measure"""

OUTLET_LABEL_PURITY = rf"""
    WITH hosts AS (
        SELECT kept.is_sarcastic, regexp_extract(lower(article_link), '^https?://([^/:?#]*)', 1) AS host
        FROM ({LABELLED_NEWS}) kept JOIN news_headlines USING (row_id)
    )
    SELECT coalesce(nullif(regexp_replace(host, '^www\.', ''), ''), 'unknown') AS outlet, count(*) AS n,
           count(*) FILTER (is_sarcastic = 1) AS n_sarcastic,
           100 * greatest(n_sarcastic, n - n_sarcastic) / n AS majority_pct
    FROM hosts GROUP BY outlet"""

NGRAM_COUNTS = f"""
    SELECT term, n_tokens, count(*) AS occurrences, count(DISTINCT (source, row_id)) AS n_texts
    FROM ({term_occurrences(COMBINED_CORPUS)}) GROUP BY ALL"""

TOP_BIGRAMS = f"""
    SELECT is_sarcastic,
           row_number() OVER (PARTITION BY is_sarcastic ORDER BY count(*) DESC, min((row_id, place)))::INTEGER
           AS rank, term AS bigram, count(*) AS occurrences
    FROM ({term_occurrences(LABELLED_NEWS, "FROM stop_words")})
    WHERE n_tokens = 2 GROUP BY is_sarcastic, term QUALIFY rank <= 10"""

# Exact reference values for the approximate (sketch-based) queries.
DISTINCT_TERMS = f"""
    SELECT coalesce(source, 'all') AS slice, n_tokens, count(*) AS occurrences, count(DISTINCT term) AS distinct_terms
    FROM ({term_occurrences(COMBINED_CORPUS)}) GROUP BY n_tokens, ROLLUP (source)"""

CONTENT_BIGRAM_COUNTS = f"""
    SELECT source, is_sarcastic, term AS bigram, count(*) AS occurrences,
           sum(count(*)) OVER (PARTITION BY source, is_sarcastic)::BIGINT AS total
    FROM ({term_occurrences(LABELLED_CORPUS, "FROM stop_words")})
    WHERE n_tokens = 2 GROUP BY source, is_sarcastic, term"""
