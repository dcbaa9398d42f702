from datetime import date

import pytest

import tableferry as ferry
from tests.helpers import to_multiset, create_df

MONTHLY_PARTITIONING = ferry.Partitioning("month", "day")
PARTITION_NAMES = [None, "M202312", "M202401", "M202402", "M202403"]


@pytest.mark.parametrize("stop_at", [0, 1, 2, 4])
def test_resume_skips_completed_partitions_without_data_loss_or_duplicates(
    spark, table, tmp_path, stop_at
):
    days = [
        date(2024, 3, 1),
        date(2024, 1, 1),
        None,
        date(2023, 12, 1),
        date(2024, 2, 1),
    ]
    source = ferry.View(
        create_df(spark, "id INT, day DATE", list(enumerate(days)) * 2),
        "s",
        MONTHLY_PARTITIONING,
    )
    target = table("t").create(source.schema, MONTHLY_PARTITIONING)

    def run_copy(**options):
        progress = ferry.Progress(spark, f"{tmp_path}/progress")
        return ferry.copy_resumable(
            source, table("t"), progress, partitions_per_write=2, **options
        )

    def interrupt_copy(partition):
        if partition.name == PARTITION_NAMES[stop_at]:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run_copy(on_written=interrupt_copy)
    assert target.count() == 2 * (stop_at + 1)
    assert run_copy() == PARTITION_NAMES[stop_at:]
    assert run_copy() == []
    assert to_multiset(target.read()) == to_multiset(source.read())
    completed_partitions = dict(
        ferry.Progress(spark, f"{tmp_path}/progress").finished().collect()
    )
    assert completed_partitions == {
        name: 1 if i < stop_at else 2 for i, name in enumerate(PARTITION_NAMES)
    }
