"""Incremental warehouse refresh from a stream of snapshots."""

from pyspark.sql import DataFrame

from skillmarket.defaults import SKILLS
from skillmarket.operators.cleaning import clean_postings
from skillmarket.operators.tagging import Vocabulary
from skillmarket.plans.load import load_postings
from skillmarket.streaming.runner import catch_up


def refresh_from_stream(
    postings: DataFrame, folder: str, vocabulary: Vocabulary = SKILLS
) -> None:
    """Clean and load the snapshots added since the last run. Snapshots must arrive complete and in order.

    The warehouse is the only state. Deduplicating across batches would be incorrect, because a duplicate posting
    in a later snapshot can still add skills.
    """

    def load_batch(batch_df: DataFrame, _: int) -> None:
        load_postings(clean_postings(batch_df, vocabulary), folder)

    catch_up(postings, folder, "refresh", load_batch)
