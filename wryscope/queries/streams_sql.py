"""DuckDB SQL for the expected output of the streaming monitors after all input has been processed."""

from wryscope.queries.run_log_sql import POOLED_RUN_METRICS
from wryscope.queries.sentiment_sql import RATE_COLUMNS, WITH_SCORES

DAILY_CLASS_BALANCE = """
    WITH arrivals AS (
        SELECT 'news' AS source, published_at AS moment, is_sarcastic = 0 AS normal, is_sarcastic = 1 AS sarcastic
        FROM news_headlines
        UNION ALL SELECT 'gen', posted_at, class = 'notsarc', class = 'sarc' FROM forum_comments
    )
    SELECT source, make_timestamp(epoch_us(moment))::DATE AS day, count(*) AS n, count(*) FILTER (normal) AS n_normal,
           count(*) FILTER (sarcastic) AS n_sarcastic,
           100 * n_sarcastic / nullif(n_sarcastic + n_normal, 0) AS sarcastic_pct
    FROM arrivals WHERE moment IS NOT NULL GROUP BY source, day"""

DAILY_MISLEADING_RATES = f"""{WITH_SCORES}
    SELECT make_timestamp(epoch_us(posted_at))::DATE AS day, scorer, {RATE_COLUMNS}
    FROM verdicts JOIN forum_comments USING (row_id)
    WHERE source = 'gen' AND is_sarcastic = 1 AND posted_at IS NOT NULL GROUP BY ALL"""

RUN_CONFUSION_COUNTS = f"SELECT run_id, tp, fp, fn, tn, f1 FROM ({POOLED_RUN_METRICS})"
