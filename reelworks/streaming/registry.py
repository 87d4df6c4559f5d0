"""Registry mapping each streaming job name to its input schema name and start function."""

from reelworks.streaming import catalog, counters, pings

STREAMING_JOBS = {
    "ping-counter": ("ping_requests", pings.ping_counter),
    "ping-numbers": ("ping_requests", pings.ping_numbers),
    "minute-traffic": ("ping_requests", pings.minute_traffic),
    "daily-clients": ("ping_requests", pings.daily_clients),
    "word-counts": ("text_lines", counters.word_counts),
    "event-counts": ("events", counters.event_counts),
    "delivery-profile": ("movie_updates", counters.delivery_profile),
    "catalog-ingest": ("movie_updates", catalog.ingest),
    "genre-stats": ("movie_updates", catalog.genre_stats),
}
