"""Profiles on two time axes: when readings were taken, and when their file made them known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failcast import config
from failcast.functions.columns import file_hour
from failcast.operators.profiles import KEY, aggregate_profiles, early_window_readings, profile_columns
from failcast.operators.runtime import salted_job_join


def profiles_as_known_at(readings: DataFrame, pct: float = config.WINDOW_PCT) -> DataFrame:
    """Every version of each scoring job's profile, valid from ``known_from`` until before ``known_until``.

    A version begins with each file hour that delivers in-window readings of the
    job. A reading counts in that version and all later ones, of which a job has at most one for each hour of its
    window and for each late file. Readings of files without an hour in their name never become known.
    """
    inside = early_window_readings(readings, pct).withColumn("known", file_hour("source_file")).where("known is not null")
    hours = inside.groupBy(*KEY).agg(F.array_sort(F.collect_set("known")).alias("hours"))
    known = salted_job_join(inside, hours).withColumn("known_from", F.explode(F.filter("hours", lambda h: h >= F.col("known"))))
    versions = aggregate_profiles(known, labelled=False, extra_keys=("known_from",))
    until = F.lead("known_from").over(Window.partitionBy(*KEY).orderBy("known_from")).alias("known_until")
    return versions.select(*KEY, "known_from", until, *(c for c in profile_columns(False) if c not in KEY))
