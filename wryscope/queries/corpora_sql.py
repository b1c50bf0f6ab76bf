"""DuckDB SQL reference implementations of the ``corpora`` queries."""

from functools import reduce

from wryscope.columns import CORPUS_COLUMNS, STYLE_MEASURES
from wryscope.functions.text import CONTRACTIONS
from wryscope.sources.tables import SCHEMAS

_WHITE_SPACE = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def raw_words(text: str) -> str:
    """Build a SQL expression that tokenises ``text`` on whitespace."""
    return f"regexp_extract_all({text}, '[^{_WHITE_SPACE}]+')"


def _expand_contractions(text: str) -> str:
    return reduce(
        lambda sql, contraction: f"regexp_replace({sql}, $${contraction}$$, '{CONTRACTIONS[contraction]}', 'gi')",
        CONTRACTIONS,
        text,
    )


def _clean_text(text: str) -> str:
    lowercased = rf"lower(regexp_replace({_expand_contractions(text)}, '(\pL)Σ($|\PL)', '\1ς\2', 'g'))"
    stripped = (
        rf"regexp_replace({lowercased}, '\p{{Nd}}|[^\pL\pN_{_WHITE_SPACE}]', '', 'g')"
    )
    return f"trim(regexp_replace({stripped}, '[{_WHITE_SPACE}]+', ' ', 'g'))"


def _style_measures(text: str) -> str:
    return f"""
        length({text}) AS char_count,
        len({raw_words(text)}) AS word_count,
        length(regexp_replace({text}, '[{_WHITE_SPACE}]', '', 'g')) / greatest(word_count, 1) AS avg_word_length,
        len(regexp_extract_all({text}, '["'']')) AS quote_count,
        len(regexp_extract_all({text}, '!')) AS exclamation_count,
        len(regexp_extract_all({text}, '[?]')) AS question_mark_count"""


def _process_texts(texts_sql: str) -> str:
    return f"""
    SELECT {", ".join(CORPUS_COLUMNS)}
    FROM (SELECT *, {_clean_text("headline")} AS cleaned_headline, {_style_measures("headline")} FROM ({texts_sql}))
    WHERE len(string_split(cleaned_headline, ' ')) > 2"""


def _deduplicate_headlines(relation: str) -> str:
    return f"SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY headline ORDER BY row_id) = 1"


def style_by_class(texts_sql: str) -> str:
    """Build a query for the row count, percentage of rows and mean style measures of each class."""
    return f"""
    SELECT if(is_sarcastic = 1, 'Sarcastic', 'Normal') AS class_name, count(*) AS n,
           100 * count(*) / sum(count(*)) OVER () AS pct,
           {", ".join(f"avg({measure}) AS mean_{measure}" for measure in STYLE_MEASURES)}
    FROM ({texts_sql}) GROUP BY is_sarcastic"""


PARSED_HEADLINE_LINES = r"""
    WITH objects AS (
        SELECT line_id, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS record
        FROM headline_lines WHERE regexp_matches(raw_line, '[^ \t\r\n]')
    ), checked AS (
        SELECT *, coalesce(json_type(record, '$.is_sarcastic'), 'NULL') AS label_type,
               try_cast(record->>'is_sarcastic' AS INTEGER) AS label,
               json_type(record) = 'OBJECT'
                   AND (label_type = 'NULL' OR label_type IN ('BIGINT', 'UBIGINT') AND label IS NOT NULL) AS ok
        FROM objects
    )
    SELECT line_id, if(ok, 'ok', 'malformed') AS status, if(ok, record->>'headline', NULL) AS headline,
           if(ok, label, NULL) AS is_sarcastic, if(ok, record->>'article_link', NULL) AS article_link
    FROM checked"""

PARSED_COMMENT_FILES = r"""
    WITH files AS (
        SELECT file_id, regexp_extract_all(csv_text, '("[^"]*"|[^"\r\n])+') AS records FROM comment_files
    ), records AS (
        SELECT file_id, unnest(records[2:]) AS record FROM files
        WHERE regexp_full_match(records[1], '(class|"class"),(id|"id"),(text|"text")')
    ), split AS (
        SELECT file_id, [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
                         FOR field IN regexp_extract_all(',' || record, ',(("[^"]*"|[^",])*)', 1)] AS fields
        FROM records
    )
    SELECT file_id, fields[1] AS class, fields[2] AS id, fields[3] AS text FROM split WHERE len(fields) <= 3"""

HEADLINE_INSPECTION = """
    WITH fields AS (SELECT headline, is_sarcastic, article_link FROM news_headlines)
    SELECT 'rows' AS measure, 'all' AS subject, count(*) AS n, NULL::DOUBLE AS pct FROM fields
    UNION ALL SELECT 'columns', 'all', 3, NULL
    UNION ALL SELECT 'duplicates', 'all', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fields)), NULL
              FROM fields
    UNION ALL SELECT 'nulls', 'headline', count(*) - count(headline), NULL FROM fields
    UNION ALL SELECT 'nulls', 'is_sarcastic', count(*) - count(is_sarcastic), NULL FROM fields
    UNION ALL SELECT 'nulls', 'article_link', count(*) - count(article_link), NULL FROM fields
    UNION ALL SELECT 'class', is_sarcastic::VARCHAR, count(*), 100 * count(*) / sum(count(*)) OVER ()
              FROM fields WHERE is_sarcastic IS NOT NULL GROUP BY is_sarcastic"""

HEADLINE_PREVIEW = "SELECT row_id, headline, is_sarcastic, article_link FROM news_headlines ORDER BY row_id LIMIT 5"

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column_no} AS column_no, '{data_type}' AS data_type,
           count(*) AS n_rows, count({column}) AS n_filled, count(*) - count({column}) AS n_null
    FROM {table}"""
    for table in ("news_headlines", "forum_comments")
    for column_no, (column, data_type) in enumerate(
        map(str.split, SCHEMAS[table].split(",")), start=1
    )
)

EXPANDED_COMMENTS = (
    f"SELECT row_id, {_expand_contractions('text')} AS expanded FROM forum_comments"
)

CLEANED_COMMENTS = f"""
    SELECT row_id, cleaned, len({raw_words("cleaned")}) AS n_words
    FROM (SELECT row_id, {_clean_text("text")} AS cleaned FROM forum_comments)"""

COMMENT_STYLE = f"SELECT row_id, {_style_measures('text')} FROM forum_comments"

_ANNOTATED_COMMENTS = """
    SELECT row_id, text AS headline, (class = 'sarc')::INTEGER AS is_sarcastic
    FROM forum_comments WHERE class IN ('sarc', 'notsarc')"""

COMMENT_STYLE_MEANS = style_by_class(
    f"SELECT is_sarcastic, {_style_measures('headline')} FROM ({_ANNOTATED_COMMENTS})"
)

DEDUPLICATED_HEADLINES = """
    SELECT row_id, headline, is_sarcastic, article_link, count(*) OVER copies AS copies,
           count(DISTINCT is_sarcastic) FILTER (is_sarcastic IN (0, 1)) OVER copies = 2 AS label_conflict
    FROM news_headlines WINDOW copies AS (PARTITION BY headline) QUALIFY row_id = min(row_id) OVER copies"""

NEWS_CORPUS = _process_texts(_deduplicate_headlines("news_headlines"))
FORUM_CORPUS = _process_texts(_ANNOTATED_COMMENTS)
COMBINED_CORPUS = f"SELECT 'news' AS source, * FROM ({NEWS_CORPUS}) UNION ALL SELECT 'gen', * FROM ({FORUM_CORPUS})"
LABELLED_NEWS = f"SELECT * FROM ({NEWS_CORPUS}) WHERE is_sarcastic IN (0, 1)"
LABELLED_CORPUS = f"SELECT * FROM ({COMBINED_CORPUS}) WHERE is_sarcastic IN (0, 1)"

DROPPED_ROWS = f"""
    WITH raw AS (
        SELECT 'news' AS source, headline AS text, row_id > min(row_id) OVER (PARTITION BY headline) AS duplicate,
               true AS annotated
        FROM news_headlines
        UNION ALL SELECT 'gen', text, false, coalesce(class IN ('sarc', 'notsarc'), false) FROM forum_comments
    ), fates AS (
        SELECT source, CASE WHEN duplicate THEN 'duplicate' WHEN NOT annotated THEN 'unlabelled'
                            WHEN words > 2 THEN 'kept' WHEN words > 0 THEN 'short' ELSE 'blank' END AS fate
        FROM (SELECT *, len({raw_words(_clean_text("text"))}) AS words FROM raw)
    )
    SELECT source, count(fate) AS n_raw,
           count(*) FILTER (fate = 'duplicate') AS n_duplicate, count(*) FILTER (fate = 'unlabelled') AS n_unlabelled,
           count(*) FILTER (fate = 'blank') AS n_blank, count(*) FILTER (fate = 'short') AS n_short,
           count(*) FILTER (fate = 'kept') AS n_kept
    FROM (VALUES ('news'), ('gen')) sources(source) LEFT JOIN fates USING (source) GROUP BY source"""

CORPUS_DISTRIBUTION = f"""
    SELECT coalesce(source, 'all') AS source, coalesce(name, 'all') AS class_name, count(*) AS n,
           100 * count(*) / max(count(*)) OVER () AS pct
    FROM (SELECT source, CASE is_sarcastic WHEN 0 THEN 'Normal' WHEN 1 THEN 'Sarcastic' ELSE 'Unlabelled' END AS name
          FROM ({COMBINED_CORPUS}))
    GROUP BY CUBE (source, name) HAVING count(*) > 0"""

STAGE_ROW_COUNTS = f"""
    WITH corpus AS MATERIALIZED ({COMBINED_CORPUS}), news AS (FROM corpus WHERE source = 'news')
    SELECT 1 AS stage_no, 'inspect_headlines' AS stage, (SELECT count(*) FROM news_headlines) AS rows_in,
           count(*) AS rows_out
    FROM ({HEADLINE_INSPECTION})
    UNION ALL SELECT 2, 'prepare_headlines', (SELECT count(*) FROM news_headlines), count(*) FROM news
    UNION ALL SELECT 3, 'explore_headlines', count(*), count(DISTINCT is_sarcastic) FILTER (is_sarcastic IN (0, 1))
              FROM news
    UNION ALL SELECT 4, 'prepare_comments', (SELECT count(*) FROM forum_comments), count(*) FILTER (source = 'gen')
              FROM corpus
    UNION ALL SELECT 5, 'sentiment_report', count(*), 2 * count(DISTINCT source) FILTER (is_sarcastic = 1) FROM corpus
    UNION ALL SELECT 6, 'combine_corpora', count(*), count(*) FROM corpus"""

DELIVERED_NEWS = _process_texts(
    _deduplicate_headlines(
        f"(SELECT line_id AS row_id, * FROM ({PARSED_HEADLINE_LINES}) WHERE status = 'ok')"
    )
)

MERGED_NEWS = f"""
    WITH archive AS MATERIALIZED ({NEWS_CORPUS})
    SELECT 'stored' AS origin, * FROM archive
    UNION ALL SELECT 'delivery', * FROM ({DELIVERED_NEWS}) ANTI JOIN archive USING (headline)"""
