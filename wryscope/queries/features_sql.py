"""DuckDB SQL equivalents of the queries in ``features``."""

from wryscope.columns import STYLE_MEASURES
from wryscope.queries.corpora_sql import LABELLED_CORPUS, LABELLED_NEWS, MERGED_NEWS
from wryscope.queries.exploration_sql import term_occurrences


def _terms_by_vocabulary(corpus: str) -> str:
    return f"""
    SELECT *, unnest([if(n_tokens = 1, 'unigram', 'bigram'), 'unigram_bigram']) AS vocabulary
    FROM ({term_occurrences(corpus)})"""


def _fit_vocabularies(corpus: str) -> str:
    return f"""
    WITH fitted_on AS MATERIALIZED ({corpus}), kept AS (
        SELECT vocabulary, term, count(*) AS occurrences, count(DISTINCT text_no) AS n_texts
        FROM ({_terms_by_vocabulary("SELECT *, row_number() OVER () AS text_no FROM fitted_on")})
        GROUP BY vocabulary, term
        QUALIFY row_number() OVER (PARTITION BY vocabulary ORDER BY occurrences DESC, term) <= 10000
    )
    SELECT vocabulary, term, (row_number() OVER (PARTITION BY vocabulary ORDER BY term) - 1)::INTEGER AS term_index,
           occurrences, n_texts, ln((1 + (SELECT count(*) FROM fitted_on)) / (1 + n_texts)) + 1 AS idf
    FROM kept"""


VOCABULARIES = _fit_vocabularies(LABELLED_NEWS)

REFRESHED_VOCABULARY = f"""
    WITH earlier AS MATERIALIZED ({VOCABULARIES}),
    refreshed AS MATERIALIZED ({_fit_vocabularies(f"FROM ({MERGED_NEWS}) WHERE is_sarcastic IN (0, 1)")})
    SELECT refreshed.* EXCLUDE (vocabulary), earlier.idf IS NULL AS is_new
    FROM refreshed LEFT JOIN earlier USING (vocabulary, term) WHERE vocabulary = 'unigram'"""

_TFIDF_WEIGHTS = f"""
    SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY vocabulary, source, row_id)) AS weight
    FROM (
        SELECT vocabulary, source, row_id, term, term_index, count(*) AS tf, (1 + ln(count(*))) * min(idf) AS raw
        FROM ({_terms_by_vocabulary(LABELLED_CORPUS)}) JOIN ({VOCABULARIES}) USING (vocabulary, term) GROUP BY ALL
    )"""

HEADLINE_WORD_WEIGHTS = f"""
    SELECT row_id, term, tf, weight FROM ({_TFIDF_WEIGHTS}) WHERE source = 'news' AND vocabulary = 'unigram'"""

COMMENT_TERM_WEIGHTS = f"""
    SELECT row_id, term, term_index, weight FROM ({_TFIDF_WEIGHTS}) WHERE source = 'gen' AND vocabulary = 'unigram_bigram'"""

VOCABULARY_COVERAGE = f"""
    WITH found AS (
        SELECT vocabulary, source, row_id, count(*) AS terms, count(term_index) AS known
        FROM ({_terms_by_vocabulary(LABELLED_CORPUS)}) LEFT JOIN ({VOCABULARIES}) USING (vocabulary, term) GROUP BY ALL
    )
    SELECT vocabulary, source, count(*) AS n_texts, coalesce(sum(terms), 0)::BIGINT AS occurrences,
           coalesce(sum(known), 0)::BIGINT AS known_occurrences, 100 * sum(known) / sum(terms) AS coverage_pct,
           count(*) FILTER (coalesce(known, 0) = 0) AS n_empty
    FROM (SELECT source, row_id, unnest(['unigram', 'bigram', 'unigram_bigram']) AS vocabulary FROM ({LABELLED_CORPUS}))
    LEFT JOIN found USING (vocabulary, source, row_id) GROUP BY ALL"""

_Z_SCORES = ", ".join(
    f"""({measure} - avg({measure}) FILTER (source = 'news') OVER ())
        / coalesce(nullif(stddev_pop({measure}) FILTER (source = 'news') OVER (), 0), 1) AS z_{measure}"""
    for measure in STYLE_MEASURES
)

SCALED_STYLE = f"SELECT source, row_id, {_Z_SCORES} FROM ({LABELLED_CORPUS})"

FEATURE_VECTORS = f"""
    WITH vectors AS (
        SELECT vocabulary, source, row_id, list(term_index ORDER BY term_index) AS indices,
               list(weight ORDER BY term_index) AS weights
        FROM ({_TFIDF_WEIGHTS}) GROUP BY ALL
    ), texts AS (
        SELECT source, row_id, unnest(['style', 'unigram', 'unigram_style', 'bigram', 'unigram_bigram']) AS feature_set,
               unnest([NULL, 'unigram', 'unigram', 'bigram', 'unigram_bigram']) AS vocabulary,
               unnest([6, 0, 6, 0, 0]) AS n_measures, [{", ".join(f"z_{name}" for name in STYLE_MEASURES)}] AS measures
        FROM ({SCALED_STYLE})
    )
    SELECT source, row_id, feature_set, (coalesce(n_terms, 0) + n_measures)::INTEGER AS n_features,
           list_concat(indices, range(n_features - n_measures, n_features))::INTEGER[] AS indices,
           list_concat(weights, measures[:n_measures]) AS weights
    FROM texts LEFT JOIN vectors USING (vocabulary, source, row_id)
    LEFT JOIN (SELECT vocabulary, count(*) AS n_terms FROM ({VOCABULARIES}) GROUP BY ALL) USING (vocabulary)"""
