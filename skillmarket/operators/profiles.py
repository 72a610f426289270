"""Skill profiles: the distinct sets of skills.

Many companies or jobs share each set, so analyses run once per profile and the results are joined back.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, to_json

from skillmarket.functions.text import fingerprint


def with_profile_id(df: DataFrame) -> DataFrame:
    """Add a ``profile_id`` column containing a fingerprint of the sorted ``skills`` array."""
    return df.withColumn("profile_id", fingerprint(to_json("skills")))


def skill_profiles(df: DataFrame) -> DataFrame:
    """Return each distinct sorted ``skills`` array with its row count (``members``) and ``profile_id``."""
    return with_profile_id(df.groupBy("skills").agg(count("*").alias("members")))
