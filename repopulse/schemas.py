"""Column sets and declared schemas shared by sources, operators and jobs."""

from pyspark.sql import types as T

# The canonical flat table every analytic operator consumes: one repository sighting per row.
OBSERVATION_COLUMNS = ["seq", "observed_at", "language", "full_name", "pushed_at",
                       "stargazers_count", "description"]

OBSERVATION_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("language", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("pushed_at", T.TimestampType()),
    T.StructField("stargazers_count", T.LongType()),
    T.StructField("description", T.StringType()),
])

# Raw feed lines as the stream receiver lands them.
FEED_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("poll_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# The four repository fields the collector keeps from every search item.
REPO_FIELDS = ["full_name", "pushed_at", "stargazers_count", "description"]

SEARCH_ITEM_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("owner_login", T.StringType()),
    T.StructField("pushed_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("stargazers_count", T.LongType()),
    T.StructField("forks_count", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("fork", T.BooleanType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
])

SEARCH_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("language", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("total_count", T.LongType()),
    T.StructField("incomplete_results", T.BooleanType()),
    T.StructField("message", T.StringType()),
    T.StructField("items", T.ArrayType(SEARCH_ITEM_SCHEMA)),
])

WORD_COUNT = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
WORD_LIST = T.ArrayType(WORD_COUNT)

# Names of the result table's five columns, as the dashboard and the text report expect them.
RESULT_COLUMNS = ["LanguageName", "countrepository", "countoneminutepush", "AverageStar", "Toptenwords"]
