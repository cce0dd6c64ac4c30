"""Column-level functions: native Spark expressions, no Python UDFs."""

from trailstat.functions.geo import distance_m, haversine_distance, legacy_distance
from trailstat.functions.pace import format_pace, running_speed

__all__ = [
    "distance_m",
    "format_pace",
    "haversine_distance",
    "legacy_distance",
    "running_speed",
]
