"""Synthetic movies and ratings, small enough to compute expected results by hand."""

MOVIES = [
    (1, "Harbor Lights (1995)", "Comedy|Drama", "https://img.example/held/1.jpg"),
    (2, "Long Road, The (1999)", "Action|Drama", ""),
    (3, "Zero Hour (2001)", "Action|Sci-Fi", None),
    (4, "Long Road, The (2015)", "Drama", None),
    (5, "Untitled Reel", "(no genres listed)", None),
    (6, "Café Noir (1984) (2003)", "Comedy", None),
    (7, "Star Drift (2010)", "Action|Drama|Sci-Fi", None),
]

RATINGS = [
    (1, 1, 5.0, 1),
    (1, 2, 4.0, 2),
    (1, 3, 2.0, 3),
    (2, 1, 4.0, 4),
    (2, 2, 3.0, 5),
    (3, 1, 3.0, 6),
    (3, 5, 4.5, 7),
    (4, 3, 1.0, 8),
]
