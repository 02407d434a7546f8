"""Defaults shared by the jobs.

Each value is a keyword-argument default somewhere in the library; callers
override them per call rather than through global state.
"""

# Sliding event-time windows: length, slide and watermark delay.
WINDOW_DURATION = "2 minutes"
SLIDE_DURATION = "1 minute"
WATERMARK_DELAY = "2 minutes"

# The entity labels the counts keep, exactly as the recognizer writes them.
ENTITY_TYPES = ("ORG", "PERSON", "GPE", "PRODUCT")

# Only the first this-many code points of an article feed name extraction.
TEXT_LIMIT = 1000

# How many names the leaderboard shows.
TOP_N = 10

# Topics of the article log and the count log.
ARTICLE_TOPIC = "raw-articles"
COUNT_TOPIC = "entity-counts"

# Value written as the article source by the feed ingest.
FEED_SOURCE = "finnhub"

# Category given to feed items whose category is missing or blank.
DEFAULT_CATEGORY = "general"

# Prefix of the daily index name, followed by the day as yyyy.MM.dd.
INDEX_PREFIX = "entity-counts-"
