"""Explicit schemas for the input tables and serving views. Schema inference is never used."""

TABLE_SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "rating_lines": "line_id bigint, file_name string, line string",
    "movies": "movie_id bigint, title string, genres string, poster_url string",
    "movie_links": "line_no bigint, movie_id bigint, imdb_id string, tmdb_id string",
    "poster_replies": "reply_id bigint, tmdb_id string, status int, retry_after int, body string",
    "topic_messages": (
        "message_id bigint, received_at timestamp, message_key string, payload string"
    ),
    "feed_lines": "line_id bigint, received_at timestamp, line string",
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
    "batch_lists": (
        "user_id bigint, rank_pos int, movie_id bigint, score double, generated_at timestamp"
    ),
    "speed_rows": "row_key string, cells array<struct<name: string, content: string>>",
    "page_requests": (
        "request_id bigint, requested_at timestamp, route string, user_id bigint, keyword string"
    ),
}

VIEW_SCHEMAS = {
    "movies": (
        "movie_id bigint, title string, genres string, year int, avg_rating double, "
        "num_ratings bigint, poster_url string"
    ),
    "popular_movies": (
        "rank_pos int, movie_id bigint, title string, avg_rating double, num_ratings bigint, "
        "poster_url string"
    ),
    "user_recommendations": TABLE_SCHEMAS["batch_lists"],
    "stats": "metric_name string, metric_value string",
    "user_history": "user_id bigint, rank_pos int, movie_id bigint, rating double",
    "speed_rows": TABLE_SCHEMAS["speed_rows"],
}

# Wide enough for a message ID or a broker's ordering key (timestamp, partition and offset).
ARRIVAL_ID_TYPE = "decimal(38, 0)"

BATCH_VIEW_NAMES = ("movies", "popular_movies", "user_recommendations", "stats")
