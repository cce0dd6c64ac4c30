"""Pace and speed expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_pace(dist_m: Column, time_s: Column) -> Column:
    """Pace as ``m:ss`` per kilometre.

    s = time_s * 1000 / (dist_m + 0.001); minutes = floor(s / 60), seconds = floor(s mod 60) in
    two digits. The added millimetre avoids a division by zero, minutes never roll into hours,
    and both parts are truncated, so 1000 m in 300 s prints ``4:59``.
    """
    s = time_s.cast("double") * 1000.0 / (dist_m.cast("double") + 0.001)
    return F.format_string("%d:%02d", F.floor(s / 60.0), F.floor(s % 60.0))


def running_speed(tot_m: Column, tot_s: Column) -> Column:
    """Average speed so far in m/s; NULL where no time has passed."""
    return F.try_divide(tot_m.cast("double"), tot_s.cast("double"))
