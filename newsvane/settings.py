"""Default pipeline parameters."""

from datetime import datetime, timedelta, timezone

# Ingest: the start time for the first run, and settings for publishing articles to the topic.
FIRST_RUN_SINCE = datetime(2018, 8, 8, tzinfo=timezone.utc)
TOPIC = "news"
MESSAGE_KEY = "raw"
MESSAGES_PER_BATCH = 1000

# Extraction: Canada is excluded because its news is partly in French, for which there are no word lists.
EXCLUDED_REGIONS = ("canada",)
REGION_LANGUAGES = {"brazil": "pt", "united states": "en"}
DEFAULT_LANGUAGE = "es"

# Windowing and roll-up. Retention compares window start times, so it keeps the latest two windows.
WINDOW = timedelta(minutes=30)
LATENESS = timedelta(minutes=15)
RETENTION = timedelta(seconds=1800)
REFRESH_INTERVAL = timedelta(seconds=300)
