import numpy as np

from corpusml.llm import __main__ as command_line
from corpusml.llm.token_store import TokenStore


def test_jobs_write_results_and_token_store(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    command_line.main(
        [
            "stored_tokens",
            small_data,
            f"{tmp_path}/report",
            "--store",
            f"{tmp_path}/shards",
        ]
    )
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert (
        report_df.count()
        == TokenStore(spark, f"{tmp_path}/shards").documents().count()
        > 0
    )

    np.array([7, 0, 0], "<u4").tofile(tmp_path / "ids.bin")
    command_line.main(
        [
            "count_tokens",
            f"{tmp_path}/ids.bin",
            f"{tmp_path}/counts",
            "--end-id=0",
            "--dtype=<u4",
        ]
    )
    assert sorted(
        row.n_tokens for row in spark.read.parquet(f"{tmp_path}/counts").collect()
    ) == [1, 2]
