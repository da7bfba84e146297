"""DuckDB SQL fragments shared by the reference queries."""

WHITESPACE_PATTERN = r"[\s\p{Z}\x{0B}\x{85}]"


def stripped(expr: str) -> str:
    """Build SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def rounded(expr: str, scale: int) -> str:
    """Build SQL that rounds a double half up, based on its decimal representation."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), {scale})::DOUBLE"


def epoch_seconds(timestamp: str) -> str:
    """Build SQL that converts a timestamp to epoch seconds, rounding down."""
    return f"floor(epoch_us({timestamp}) / 1e6)::BIGINT"


def json_field(json_expr: str, name: str, sql_type: str) -> str:
    """Build SQL for a top-level JSON field, or null if its type does not match ``sql_type``."""
    json_types = {
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
        "VARCHAR": "'VARCHAR'",
    }[sql_type]
    return (
        f"CASE WHEN json_type({json_expr}, '$.{name}') IN ({json_types}) "
        f"THEN try_cast(json_extract_string({json_expr}, '$.{name}') AS {sql_type}) END"
    )


def json_object(expr: str) -> str:
    """Build SQL that returns ``expr`` if it is a valid JSON object, otherwise null."""
    return f"CASE WHEN json_valid({expr}) AND regexp_matches({expr}, '^\\s*[{{]') THEN {expr} END"


def dot(left: str, right: str) -> str:
    """Build SQL for the dot product of two feature vectors."""
    return f"list_dot_product({left}::DOUBLE[], {right}::DOUBLE[])"


COMPLETE_RATINGS = """
SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
"""

RATING_DATE = """
CASE WHEN rated_at BETWEEN 0 AND 253402300799 THEN make_timestamp(rated_at * 1000000) END
"""

MOVIE_GENRES = """
SELECT DISTINCT movie_id, genre
FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
WHERE genre NOT IN ('', '(no genres listed)')
"""

MESSAGES = f"""
SELECT *, CASE WHEN movie_id IS NULL THEN 'malformed'
               WHEN event_type = 'trending' OR source = 'wikipedia' THEN 'trending'
               WHEN user_id IS NOT NULL AND rating IS NOT NULL THEN 'rating'
               ELSE 'malformed' END AS kind
FROM (SELECT message_id, received_at, {epoch_seconds("received_at")} AS received_sec,
             {json_field("body", "userId", "BIGINT")} AS user_id,
             {json_field("body", "movieId", "BIGINT")} AS movie_id,
             {json_field("body", "rating", "DOUBLE")} AS rating,
             coalesce({json_field("body", "title", "VARCHAR")}, '') AS title,
             {json_field("body", "timestamp", "BIGINT")} AS event_sec,
             {json_field("body", "event_type", "VARCHAR")} AS event_type,
             {json_field("body", "source", "VARCHAR")} AS source
      FROM (SELECT *, {json_object("payload")} AS body FROM topic_messages))
"""

RATING_EVENTS = f"SELECT * FROM ({MESSAGES}) WHERE kind = 'rating'"

TREND_EVENTS = f"SELECT * FROM ({MESSAGES}) WHERE kind = 'trending'"

STORED_ENTRIES = f"""
SELECT row_key,
       row_number() OVER (PARTITION BY row_key ORDER BY name[5:]::HUGEINT, name)::INT AS rank_pos,
       {json_field("body", "movie_id", "BIGINT")} AS movie_id,
       {json_field("body", "title", "VARCHAR")} AS title,
       {json_field("body", "score", "DOUBLE")} AS score
FROM (SELECT row_key, cell.name, {json_object("cell.content")} AS body
      FROM (SELECT row_key, unnest(cells) AS cell FROM speed_rows))
WHERE regexp_full_match(name, 'rec:[0-9]+') AND body IS NOT NULL
"""

SHOWN_MOVIES = """
SELECT user_id, movie_id, min(rank_pos) AS rank_pos
FROM batch_lists WHERE rank_pos BETWEEN 1 AND 20 GROUP BY ALL
"""

RECOMMEND_REQUESTS = """
SELECT DISTINCT request_id, requested_at, user_id
FROM page_requests WHERE route IN ('/recommend', '/api/recommend') AND user_id IS NOT NULL
"""
