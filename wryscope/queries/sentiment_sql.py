"""DuckDB SQL equivalents of the queries in ``sentiment``."""

from wryscope.operators.misreading import POSITIVE_WORDS
from wryscope.queries.corpora_sql import COMBINED_CORPUS, LABELLED_NEWS, raw_words


def with_scores(corpus: str) -> str:
    """Build the CTEs ``tokens`` (lexicon lookups), ``scored`` (text scores) and ``verdicts`` (unpivoted by scorer)."""
    return rf"""
    WITH corpus AS MATERIALIZED (SELECT *, {raw_words("headline")} AS pieces FROM ({corpus})),
    pieces AS (SELECT source, row_id, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece FROM corpus),
    stripped AS (
        SELECT *, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS core,
               if(length(core) < 3, piece, core) AS token, token = upper(token) AND token <> lower(token) AS shouted
        FROM pieces
    ), tokens AS MATERIALIZED (FROM stripped LEFT JOIN sentiment_lexicon ON term = lower(token)),
    contexts AS (
        SELECT *,
               [lag(modifier, 1) OVER in_order, lag(modifier, 2) OVER in_order, lag(modifier, 3) OVER in_order] AS near,
               shouted AND NOT bool_and(shouted) OVER whole AS stands_out,
               min(place) FILTER (lower(token) = 'but') OVER whole AS but_place
        FROM tokens
        WINDOW whole AS (PARTITION BY source, row_id), in_order AS (PARTITION BY source, row_id ORDER BY place)
    ), valences AS (
        SELECT *,
               [CASE kind WHEN 'booster' THEN 0.293 WHEN 'dampener' THEN -0.293 ELSE 0 END FOR kind IN near] AS steps,
               (valence + sign(valence) * (if(stands_out, 0.733, 0) + steps[1] + 0.95 * steps[2] + 0.9 * steps[3]))
               * pow(-0.74, len([kind FOR kind IN near IF kind = 'negator']))
               * CASE WHEN place < but_place THEN 0.5 WHEN place > but_place THEN 1.5 ELSE 1 END AS adjusted
        FROM contexts
    ), sums AS (
        SELECT source, row_id,
               round(coalesce(sum(adjusted) FILTER (isfinite(valence) AND modifier IS NULL), 0), 9) AS total,
               count(*) FILTER (isfinite(polarity)) AS n_matches,
               round(coalesce(avg(polarity) FILTER (isfinite(polarity)), 0), 9) + 0 AS polarity
        FROM valences GROUP BY ALL
    ), scored AS MATERIALIZED (
        SELECT *, total + sign(total) * (0.292 * least(exclamation_count, 4)
                                         + [0, 0, 0.36, 0.54, 0.96][least(question_mark_count, 4) + 1]) AS pushed,
               round(pushed / sqrt(pushed * pushed + 15), 4) + 0 AS compound,
               CASE WHEN compound >= 0.05 THEN 'positive' WHEN compound <= -0.05 THEN 'negative' ELSE 'neutral' END
                   AS compound_tone,
               CASE WHEN polarity > 0.05 THEN 'positive' WHEN polarity < -0.05 THEN 'negative' ELSE 'neutral' END
                   AS polarity_tone
        FROM corpus JOIN sums USING (source, row_id)
    ), verdicts AS (
        SELECT source, row_id, is_sarcastic, word_count, unnest(['compound', 'polarity']) AS scorer,
               unnest([compound, polarity]) AS score, unnest([compound_tone, polarity_tone]) AS tone
        FROM scored WHERE is_sarcastic IN (0, 1)
    )"""


WITH_SCORES = with_scores(COMBINED_CORPUS)

CLEANED_CORPUS = f"""
    SELECT * REPLACE (cleaned_headline AS headline, 0 AS exclamation_count, 0 AS question_mark_count)
    FROM ({COMBINED_CORPUS})"""

POSITIVE_RATES = " UNION ALL ".join(
    f"""({with_scores(corpus)}
    SELECT source, '{column}' AS text_column, scorer, is_sarcastic AS target, count(*) AS n,
           count(*) FILTER (tone = 'positive') AS n_positive,
           100 * count(*) FILTER (tone = 'positive') / count(*) AS positive_pct
    FROM verdicts GROUP BY ALL)"""
    for column, corpus in (
        ("headline", COMBINED_CORPUS),
        ("cleaned_headline", CLEANED_CORPUS),
    )
)

RATE_COLUMNS = """
    count(*) AS n_sarcastic, count(*) FILTER (tone = 'positive') AS n_positive,
    100 * count(*) FILTER (tone = 'positive') / count(*) AS misleading_pct"""

COMPOUND_SCORES = f"{WITH_SCORES} SELECT source, row_id, compound AS score, compound_tone AS tone FROM scored"

POLARITY_SCORES = f"""{WITH_SCORES}
    SELECT source, row_id, n_matches, polarity AS score, polarity_tone AS tone FROM scored"""

MISLEADING_RATES = f"""{WITH_SCORES}
    SELECT source, scorer, {RATE_COLUMNS} FROM verdicts WHERE is_sarcastic = 1 GROUP BY ALL"""

MISLEADING_RATES_BY_LENGTH = f"""{WITH_SCORES}
    SELECT source, scorer, 1::BIGINT << floor(log2(word_count + 0.5))::BIGINT AS min_words, {RATE_COLUMNS}
    FROM verdicts WHERE is_sarcastic = 1 GROUP BY ALL"""

SCORE_SUMMARIES = f"""{WITH_SCORES}
    SELECT source, scorer, is_sarcastic, count(*) AS n, round(avg(score), 9) AS mean,
           round(stddev_samp(score), 9) AS std, min(score) AS lowest, round(quantile_cont(score, 0.25), 9) AS q1,
           round(quantile_cont(score, 0.5), 9) AS median, round(quantile_cont(score, 0.75), 9) AS q3,
           max(score) AS highest
    FROM verdicts GROUP BY ALL"""

SCORE_HISTOGRAMS = f"""{WITH_SCORES}, ranges AS (
        SELECT source, scorer, is_sarcastic, list(score) AS scores,
               min(score) - if(min(score) = max(score), 0.5, 0) AS lo,
               max(score) + if(min(score) = max(score), 0.5, 0) AS hi
        FROM verdicts GROUP BY ALL
    )
    SELECT source, scorer, is_sarcastic, bin, lo, hi,
           len([score FOR score IN scores IF least(floor(40 * (score - lo) / (hi - lo) + 1e-9), 39) = bin]) AS n
    FROM (SELECT *, unnest(range(40))::INTEGER AS bin FROM ranges)"""

TONE_AGREEMENT = f"""{WITH_SCORES}
    SELECT source, is_sarcastic, compound_tone, polarity_tone, count(*) AS n,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY source, is_sarcastic) AS pct
    FROM scored WHERE is_sarcastic IN (0, 1) GROUP BY source, is_sarcastic, compound_tone, polarity_tone"""

MOST_MISLEADING_TEXTS = f"""{WITH_SCORES}
    SELECT source, row_number() OVER (PARTITION BY source ORDER BY compound DESC, row_id)::INTEGER AS rank,
           row_id, headline, compound, polarity
    FROM scored WHERE is_sarcastic = 1 QUALIFY rank <= 10"""

MISREAD_WORDS = f"""{WITH_SCORES}
    SELECT source, term, count(*) FILTER (is_sarcastic = 0) AS n_normal,
           count(*) FILTER (is_sarcastic = 1) AS n_sarcastic,
           count(*) FILTER (is_sarcastic = 1 AND compound_tone = 'positive') AS n_misread,
           100 * n_misread / nullif(n_sarcastic, 0) AS misread_pct
    FROM (SELECT DISTINCT source, row_id, term FROM tokens WHERE isfinite(valence) AND valence > 0 AND modifier IS NULL)
    JOIN scored USING (source, row_id) WHERE is_sarcastic IN (0, 1) GROUP BY source, term"""

POSITIVE_WORD_USE = rf"""
    WITH uses AS (
        SELECT is_sarcastic, unnest({list(POSITIVE_WORDS)}) AS word,
               regexp_extract_all(lower(headline), '[\pL\pN_]+') AS words
        FROM ({LABELLED_NEWS})
    )
    SELECT word, avg(100 * list_contains(words, word)::INTEGER) FILTER (is_sarcastic = 1) AS sarcastic_pct,
           avg(100 * list_contains(words, word)::INTEGER) FILTER (is_sarcastic = 0) AS normal_pct
    FROM uses GROUP BY word"""
