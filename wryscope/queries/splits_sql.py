"""DuckDB SQL equivalents of the queries in ``splits`` that involve no randomness."""

from wryscope.queries.corpora_sql import FORUM_CORPUS, LABELLED_CORPUS

CONTIGUOUS_FOLDS = f"""
    WITH comments AS MATERIALIZED (
        SELECT row_id, is_sarcastic, min(row_id) OVER by_id AS first_of_label, row_number() OVER by_id AS seat
        FROM ({FORUM_CORPUS}) WINDOW by_id AS (PARTITION BY is_sarcastic ORDER BY row_id)
    ), dealt AS (
        SELECT is_sarcastic, ((row_number() OVER (ORDER BY first_of_label) - 1) % 5)::INTEGER AS fold FROM comments
    ), seats AS (SELECT *, row_number() OVER (PARTITION BY is_sarcastic ORDER BY fold) AS seat FROM dealt)
    SELECT row_id, is_sarcastic, fold FROM comments JOIN seats USING (is_sarcastic, seat)"""

CLASS_WEIGHTS = f"""
    SELECT source, row_id, is_sarcastic,
           count(*) OVER () / count(DISTINCT is_sarcastic) OVER () / count(*) OVER (PARTITION BY is_sarcastic) AS weight
    FROM ({LABELLED_CORPUS})"""
