"""Test that the CLI writes a job's result and never overwrites existing output."""

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tillstream.llm.__main__ import main
from tillstream.llm.quality_rules import host_quality_rules


def test_writes_result_and_refuses_to_overwrite(spark, odd_corpus, tmp_path):
    args = ["host_quality_rules", odd_corpus, str(tmp_path / "verdicts")]
    main(args, spark)
    with pytest.raises(FileExistsError):
        main(args, spark)
    assert_same_rows(
        spark.read.parquet(args[-1]),
        collect_rows(host_quality_rules(spark, odd_corpus)),
    )
