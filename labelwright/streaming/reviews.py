"""Apply a stream of manual reviews to the stored label table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from labelwright.operators import edits
from labelwright.operators.scaling import materialize
from labelwright.sources.stored import StoredTable
from labelwright.streaming.sinks import add_counts, once_per_batch


def apply_reviews(
    reviews: DataFrame, labels: StoredTable, class_counts: StoredTable
) -> DataStreamWriter:
    """Upsert reviews into ``labels`` (see ``reviewable_labels``) and update each scope's ``class_counts``.

    Each micro-batch reads only the buckets for its keys and writes only the changed rows and counts.
    Counts are written first: if the stream stops between the two writes, the replayed batch computes
    the same changes and skips the count update.
    """
    class_counts.start_with(lambda: edits.count_classes(labels.read()))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserts = materialize(
            edits.review_upserts(labels.read_around(batch_df), batch_df)
        )
        if not class_counts.has_batch(batch_id):
            add_counts(
                class_counts,
                edits.class_count_changes(upserts),
                edits.CLASS_COUNTS,
                batch_id,
            )
        labels.upsert(upserts.drop("stored"), batch_id)

    return once_per_batch(reviews, labels, write_batch)
