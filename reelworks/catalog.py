"""Catalogue schema and the cleaning and validation rules shared by the jobs."""

COLUMNS = (
    "movie_id",
    "title",
    "original_title",
    "year",
    "rating_score",
    "rating_count",
    "collect_count",
    "genres",
    "countries",
    "directors",
    "summary",
)

# All non-key columns.
ATTRIBUTES = COLUMNS[1:]

NUMERIC_TYPES = {
    "movie_id": "int",
    "year": "int",
    "rating_score": "double",
    "rating_count": "int",
    "collect_count": "int",
}
COUNT_COLUMNS = ("rating_count", "collect_count")
MEASURES = ("year", "rating_score", *COUNT_COLUMNS)
MULTI_VALUE_COLUMNS = ("genres", "countries")

# Placeholders for missing values: "unknown" and "no synopsis yet".
PLACEHOLDERS = {
    "original_title": "未知",
    "genres": "未知",
    "countries": "未知",
    "directors": "未知",
    "summary": "暂无简介",
}

# Required columns for a valid film record, from least to most strict.
CLEANING_REQUIRED_COLUMNS = ("movie_id", "title", "year")
GENRE_REQUIRED_COLUMNS = (*CLEANING_REQUIRED_COLUMNS, "rating_score", "genres")
ANALYSIS_REQUIRED_COLUMNS = (*GENRE_REQUIRED_COLUMNS, "countries")

# Inclusive (min, max) bounds for each measure; None means unbounded.
VALID_RANGES = {
    "year": (1880, 2030),
    "rating_score": (0, 10),
    "rating_count": (0, None),
    "collect_count": (0, None),
}

# Sort keys that define source record order for export tables and CSV files.
EXPORT_ORDER = ("src_order",)
FILE_ORDER = ("file_id", "record_no")

# Name of the SQL view over the prepared films.
VIEW_NAME = "movies"
