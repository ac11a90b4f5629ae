"""Long histories regrouped into short per-business lists, so tasks can build co-ratings locally."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

LONG_RATERS_COL = "long_raters"


def group_by_business(long_ratings: DataFrame) -> DataFrame:
    """Collect sorted (``user_id``, ``stars``) structs into ``LONG_RATERS_COL`` per business."""
    raters = sort_array(collect_list(struct("user_id", "stars")))
    return long_ratings.groupBy("business_no").agg(raters.alias(LONG_RATERS_COL))


def index_by_rater(
    rater_lists: pa.ChunkedArray,
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Map each user in a ``LONG_RATERS_COL`` column to their row indices and ratings."""
    rater_lists = rater_lists.combine_chunks()
    sizes = pc.fill_null(rater_lists.value_lengths(), 0).to_numpy()
    users, stars = rater_lists.flatten().flatten()
    users, stars = users.dictionary_encode(), stars.to_numpy()
    user_codes = users.indices.to_numpy()
    row_indices = np.repeat(np.arange(len(rater_lists)), sizes)
    indices_by_user = np.split(
        np.argsort(user_codes, kind="stable"), np.cumsum(np.bincount(user_codes))
    )
    return {
        user: (row_indices[idx], stars[idx])
        for user, idx in zip(users.dictionary.to_pylist(), indices_by_user)
    }
