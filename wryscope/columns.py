"""Column names and values shared by the processed corpora of all domains."""

ROW_ID = "row_id"
SOURCE = "source"
TEXT = "headline"
CLEANED = "cleaned_headline"
LABEL = "is_sarcastic"

STYLE_MEASURES = (
    "char_count",
    "word_count",
    "avg_word_length",
    "quote_count",
    "exclamation_count",
    "question_mark_count",
)
CORPUS_COLUMNS = (ROW_ID, TEXT, CLEANED, *STYLE_MEASURES, LABEL)

# Row ids are only unique within a domain, so a combined corpus needs a composite key.
KEY = (SOURCE, ROW_ID)

NEWS = "news"
FORUM = "gen"
ALL = "all"

CLASS_NAMES = {0: "Normal", 1: "Sarcastic"}
