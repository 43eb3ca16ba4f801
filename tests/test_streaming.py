import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tablelearn.plans import recommend
from tablelearn.streaming import jobs
from tests.conftest import assert_same_as_sql, scale_dir


def _split_into_files(source: str, table: str, target: str, parts: int, redeliver: bool = False) -> list[str]:
    """Cut a table into ``parts`` files (plus one file of re-delivered copies) under ``target/<table>.parquet``."""
    data = pq.read_table(os.path.join(source, f"{table}.parquet"))
    folder = os.path.join(target, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-data.num_rows // parts)
    chunks = [data.slice(i * step, step) for i in range(parts)]
    if redeliver:
        # Rows of the first chunk whose key is a multiple of eight arrive again at the end, as late copies.
        first = chunks[0]
        chunks.append(first.filter(pc.equal(pc.bit_wise_and(pc.cast(first.column(0), "int64"), 7), 0)))
    staging = os.path.join(target, "staging")
    os.makedirs(staging, exist_ok=True)
    files = []
    for i, chunk in enumerate(chunks):
        name = f"part-{i:03d}.parquet"
        pq.write_table(chunk, os.path.join(staging, name))
        files.append((os.path.join(staging, name), os.path.join(folder, name)))
    return files


def _publish(files, upto):
    """Let the first ``upto`` files arrive in the source folder."""
    for staged, arrived in files[:upto]:
        if os.path.exists(staged):
            os.rename(staged, arrived)


def test_scores_survive_a_restart_without_double_counting(spark, tmp_path):
    data_dir = scale_dir("sf0.001")
    source = str(tmp_path / "source")
    files = _split_into_files(data_dir, "searches", source, 3, redeliver=True)
    checkpoint, table = str(tmp_path / "ck"), str(tmp_path / "scores")
    _publish(files, 2)
    jobs.run_cluster_scores(spark, source, checkpoint, table, files_per_batch=1)
    _publish(files, len(files))
    jobs.run_cluster_scores(spark, source, checkpoint, table, files_per_batch=1)
    assert_same_as_sql(jobs.current_scores(spark, table), recommend.WEIGHTED_CLUSTER_SCORES_SQL, data_dir)


@pytest.mark.parametrize("chosen", [None, "true"])
def test_scores_leave_state_rows_uncounted_unless_the_session_counts_them(spark, chosen):
    seen = {}

    class Writer:
        """Stands for a stream: notes the session's settings when it starts."""

        def trigger(self, availableNow):
            return self

        def start(self):
            seen.update({key: spark.conf.get(key, None) for key in keys})
            return self

        def awaitTermination(self):
            pass

        def exception(self):
            return None

    keys = [jobs.STATE_PROVIDER_KEY, jobs.COUNT_STATE_ROWS_KEY]
    if chosen:
        spark.conf.set(jobs.COUNT_STATE_ROWS_KEY, chosen)
    before = [spark.conf.get(key, None) for key in keys]
    try:
        jobs.run_with_disk_backed_state(spark, Writer())
        assert [seen[key] for key in keys] == [jobs.ROCKSDB_STATE, chosen or "false"]
        assert [spark.conf.get(key, None) for key in keys] == before
    finally:
        spark.conf.unset(jobs.COUNT_STATE_ROWS_KEY)
