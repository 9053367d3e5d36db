"""Structured Streaming jobs.

By default, each job processes all available files and then stops. Its checkpoint is stored alongside its output, so
rerunning it with the same ``output`` resumes exactly where it left off, even after a crash.
"""

from foresift.streaming.payments import fraud_stream_score, stream_score_summary
from foresift.streaming.ratings import stream_movie_rating_stats
from foresift.streaming.requests import stream_content_recommend

__all__ = [
    "fraud_stream_score",
    "stream_content_recommend",
    "stream_movie_rating_stats",
    "stream_score_summary",
]
